-- Department profile of rural records in groups A and B.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), r AS (SELECT c.*, mu.nom_departamento, cl.grupo_desc, z.tipo FROM cur c LEFT JOIN dim_municipio mu USING (municipio_sk)
  LEFT JOIN dim_clasificacion cl USING (clasificacion_sk) LEFT JOIN dim_zona z USING (zona_sk))
SELECT nom_departamento, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate
FROM r WHERE tipo = 'Rural' AND grupo_desc IN ('A – Pobreza extrema', 'B – Pobreza moderada') GROUP BY nom_departamento

-- Department profile over current records left-joined to dim_municipio.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT mu.nom_departamento, count(*)::BIGINT AS people, sum(c.es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN count(*) = 0 OR sum(es_pobre_ipm) IS NULL THEN NULL ELSE ((20000 * sum(es_pobre_ipm)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT / 100.0 END AS rate
FROM cur c LEFT JOIN dim_municipio mu USING (municipio_sk) GROUP BY mu.nom_departamento

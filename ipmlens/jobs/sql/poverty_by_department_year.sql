-- Department and year profile over current records left-joined to place and deduplicated time.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), t AS (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo)
SELECT mu.nom_departamento, t.anio, count(*)::BIGINT AS people, sum(c.es_pobre_ipm)::BIGINT AS poor,
  round(avg(c.ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score,
  CASE WHEN sum(c.es_pobre_ipm) IS NULL THEN NULL ELSE ((20000 * sum(c.es_pobre_ipm)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT / 100.0 END AS rate
FROM cur c LEFT JOIN dim_municipio mu USING (municipio_sk) LEFT JOIN t USING (tiempo_sk) GROUP BY ALL

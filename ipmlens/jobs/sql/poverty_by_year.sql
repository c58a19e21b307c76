-- Yearly profile; the time dimension is reduced to one row per key first.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), t AS (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo)
SELECT t.anio, count(*)::BIGINT AS people, sum(c.es_pobre_ipm)::BIGINT AS poor, CASE WHEN count(*) = 0 OR sum(es_pobre_ipm) IS NULL THEN NULL ELSE ((20000 * sum(es_pobre_ipm)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT / 100.0 END AS rate, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score
FROM cur c LEFT JOIN t USING (tiempo_sk) GROUP BY t.anio

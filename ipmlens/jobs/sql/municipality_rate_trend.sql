-- Rate per municipality and year, with the change from the previous year present.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), t AS (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo),
g AS (SELECT c.municipio_sk, t.anio, count(*)::BIGINT AS people, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate
  FROM cur c JOIN dim_municipio mu USING (municipio_sk) JOIN t USING (tiempo_sk) GROUP BY ALL)
SELECT *, round(rate - lag(rate) OVER (PARTITION BY municipio_sk ORDER BY anio), 2) AS change FROM g

-- Urban and rural rates per year over records matched to zone and (deduplicated) time.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), t AS (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo), r AS (SELECT c.*, z.tipo, t.anio FROM cur c JOIN dim_zona z USING (zona_sk) JOIN t USING (tiempo_sk)),
y AS (SELECT anio, CASE WHEN (count(*) FILTER (WHERE tipo = 'Urbano')) = 0 OR (sum(es_pobre_ipm) FILTER (WHERE tipo = 'Urbano')) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm) FILTER (WHERE tipo = 'Urbano'))::HUGEINT + (count(*) FILTER (WHERE tipo = 'Urbano'))) // (2 * (count(*) FILTER (WHERE tipo = 'Urbano'))))::BIGINT / 100.0 END AS urban_rate,
  CASE WHEN (count(*) FILTER (WHERE tipo = 'Rural')) = 0 OR (sum(es_pobre_ipm) FILTER (WHERE tipo = 'Rural')) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm) FILTER (WHERE tipo = 'Rural'))::HUGEINT + (count(*) FILTER (WHERE tipo = 'Rural'))) // (2 * (count(*) FILTER (WHERE tipo = 'Rural'))))::BIGINT / 100.0 END AS rural_rate FROM r GROUP BY anio)
SELECT anio, urban_rate, rural_rate, round(rural_rate - urban_rate, 2) AS gap FROM y

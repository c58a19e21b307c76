-- Profile per age band derived from edad (null band for missing, out-of-range or unmatched).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), r AS (SELECT c.*, CASE WHEN p.edad BETWEEN 0 AND 5 THEN '0-5' WHEN p.edad BETWEEN 6 AND 12 THEN '6-12' WHEN p.edad BETWEEN 13 AND 17 THEN '13-17'
  WHEN p.edad BETWEEN 18 AND 28 THEN '18-28' WHEN p.edad BETWEEN 29 AND 59 THEN '29-59' WHEN p.edad BETWEEN 60 AND 120 THEN '60+' END AS age_band
  FROM cur c LEFT JOIN dim_persona p USING (persona_sk))
SELECT age_band, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM r GROUP BY age_band

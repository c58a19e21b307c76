-- Per stored segment: size, mean score, share poor and the means of I1..I5 (stray flags as null).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT cluster_kmeans AS cluster, count(*)::BIGINT AS n, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS mean_score, CASE WHEN (count(es_pobre_ipm)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(es_pobre_ipm))) // (2 * (count(es_pobre_ipm))))::BIGINT / 100.0 END AS pct_poor,
  round(avg(CASE WHEN I1 IN (0, 1) THEN I1 END), 3) AS avg_I1, round(avg(CASE WHEN I2 IN (0, 1) THEN I2 END), 3) AS avg_I2,
  round(avg(CASE WHEN I3 IN (0, 1) THEN I3 END), 3) AS avg_I3, round(avg(CASE WHEN I4 IN (0, 1) THEN I4 END), 3) AS avg_I4,
  round(avg(CASE WHEN I5 IN (0, 1) THEN I5 END), 3) AS avg_I5
FROM cur WHERE cluster_kmeans IS NOT NULL GROUP BY cluster_kmeans

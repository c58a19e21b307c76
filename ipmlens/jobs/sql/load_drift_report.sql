-- Largest gap between the cumulative shares of a month's values and those of all earlier deliveries.
WITH d AS (SELECT DISTINCT *, (year(fecha_carga AT TIME ZONE 'UTC') * 100 + month(fecha_carga AT TIME ZONE 'UTC'))::INT AS m FROM fact_caracteristicas),
x AS (SELECT m, 'I1' AS variable, coalesce(I1::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I2' AS variable, coalesce(I2::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I3' AS variable, coalesce(I3::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I4' AS variable, coalesce(I4::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I5' AS variable, coalesce(I5::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I6' AS variable, coalesce(I6::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I7' AS variable, coalesce(I7::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I8' AS variable, coalesce(I8::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I9' AS variable, coalesce(I9::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I10' AS variable, coalesce(I10::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I11' AS variable, coalesce(I11::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I12' AS variable, coalesce(I12::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I13' AS variable, coalesce(I13::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I14' AS variable, coalesce(I14::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'I15' AS variable, coalesce(I15::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'ipm_score' AS variable, coalesce(ipm_score::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'es_pobre_ipm' AS variable, coalesce(es_pobre_ipm::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'cluster_kmeans' AS variable, coalesce(cluster_kmeans::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'clasificacion_sk' AS variable, coalesce(clasificacion_sk::DOUBLE, -1e9) AS v FROM d
UNION ALL SELECT m, 'zona_sk' AS variable, coalesce(zona_sk::DOUBLE, -1e9) AS v FROM d),
c AS (SELECT m, variable, v, count(*) AS n FROM x GROUP BY ALL),
g AS (SELECT months.m, k.variable, k.v, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT m FROM d) months CROSS JOIN (SELECT DISTINCT variable, v FROM c) k
  LEFT JOIN c ON c.m = months.m AND c.variable = k.variable AND c.v = k.v),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY variable, v ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
t AS (SELECT *, sum(n) OVER month AS total, sum(nb) OVER month AS total_before, sum(n) OVER upto AS cn, sum(nb) OVER upto AS cb FROM b
  WINDOW month AS (PARTITION BY m, variable), upto AS (PARTITION BY m, variable ORDER BY v)),
r AS (SELECT m, variable, total::BIGINT AS n, total_before::BIGINT AS n_before, max(abs(cn / total - cb / total_before)) AS distance FROM t WHERE total_before > 0 GROUP BY ALL)
SELECT m AS load_month, variable, n, n_before, distance, distance > 1.95 * sqrt((n + n_before) / (n::DOUBLE * n_before)) AS drifted FROM r

-- Every package of three indicators tried on every poor pattern.
WITH cur AS (SELECT * FROM fact_caracteristicas QUALIFY row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) = 1),
poor AS (SELECT municipio_sk, nom_municipio, [I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15] AS f, count(*) AS n FROM cur JOIN dim_municipio USING (municipio_sk)
  WHERE I1 IN (0, 1) AND I2 IN (0, 1) AND I3 IN (0, 1) AND I4 IN (0, 1) AND I5 IN (0, 1) AND I6 IN (0, 1) AND I7 IN (0, 1) AND I8 IN (0, 1) AND I9 IN (0, 1) AND I10 IN (0, 1) AND I11 IN (0, 1) AND I12 IN (0, 1) AND I13 IN (0, 1) AND I14 IN (0, 1) AND I15 IN (0, 1) AND I1 + I2 + I3 + I4 + I5 + I6 + I7 + I8 + I9 + I10 + I11 + I12 + I13 + I14 + I15 >= 5 GROUP BY ALL),
p AS (SELECT a.i AS a, b.i AS b, c.i AS c FROM range(1, 16) a(i), range(1, 16) b(i), range(1, 16) c(i) WHERE a.i < b.i AND b.i < c.i),
r AS (SELECT municipio_sk, nom_municipio, a, b, c, sum(n)::BIGINT AS poor, sum(n * (f[a] + f[b] + f[c])) AS flags,
  sum(CASE WHEN list_sum(f) - f[a] - f[b] - f[c] < 5 THEN n ELSE 0 END)::BIGINT AS lifted FROM poor, p GROUP BY ALL)
SELECT municipio_sk, nom_municipio, poor, 'I' || a || '+I' || b || '+I' || c AS package, lifted, ((20000 * lifted::HUGEINT + poor) // (2 * poor))::BIGINT / 100.0 AS lifted_pct
FROM r QUALIFY row_number() OVER (PARTITION BY municipio_sk ORDER BY lifted DESC, flags DESC, a, b, c) = 1

-- Pearson correlation of the 105 indicator pairs a < b within urban and within rural zones (3 dp).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1),
m AS (SELECT c.*, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk) WHERE z.tipo IN ('Urbano', 'Rural')),
r AS (SELECT row_number() OVER () AS rid, * FROM m),
u AS (SELECT rid, tipo, codigo, substr(codigo, 2)::INT AS num, CASE WHEN v IN (0, 1) THEN v END AS v FROM (FROM (SELECT rid, tipo, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM r)
  UNPIVOT INCLUDE NULLS (v FOR codigo IN (I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15)))),
pairs AS (SELECT a.tipo, a.codigo AS codigo_a, b.codigo AS codigo_b, count(*) AS n, sum(a.v) AS sa, sum(b.v) AS sb, sum(a.v * b.v) AS sab
  FROM u a JOIN u b ON a.rid = b.rid AND a.num < b.num WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL),
k AS (SELECT t.tipo, x.codigo AS codigo_a, y.codigo AS codigo_b FROM (SELECT DISTINCT tipo FROM m) t, cat_indicadores x, cat_indicadores y WHERE x.orden < y.orden)
SELECT k.tipo, k.codigo_a, k.codigo_b,
  CASE WHEN n >= 2 AND n * sa - sa * sa > 0 AND n * sb - sb * sb > 0
    THEN round(((n * sab - sa * sb) / sqrt((n * sa - sa * sa)::DOUBLE * (n * sb - sb * sb)))::VARCHAR::DECIMAL(38,12), 3)::DOUBLE END AS corr
FROM k LEFT JOIN pairs USING (tipo, codigo_a, codigo_b)

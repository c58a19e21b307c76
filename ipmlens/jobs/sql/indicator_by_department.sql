-- Prevalence (%, 1 dp) of each indicator within each department over matched records.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, mu.nom_departamento FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)),
u AS (FROM (SELECT nom_departamento, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM m) UNPIVOT INCLUDE NULLS (v FOR codigo IN (I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15)))
SELECT codigo, nom_departamento,
  CASE WHEN count(*) FILTER (WHERE v IN (0, 1)) = 0 THEN NULL ELSE ((2000 * (count(*) FILTER (WHERE v = 1))::HUGEINT + count(*) FILTER (WHERE v IN (0, 1))) // (2 * count(*) FILTER (WHERE v IN (0, 1))))::BIGINT / 10.0 END AS prevalence
FROM u GROUP BY ALL

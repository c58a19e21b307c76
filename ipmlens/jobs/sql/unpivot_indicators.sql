-- Fifteen rows per current record, stray flags as null.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT persona_fact_sk, codigo, CASE WHEN v IN (0, 1) THEN v END AS value FROM (FROM (SELECT persona_fact_sk, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM cur)
  UNPIVOT INCLUDE NULLS (v FOR codigo IN (I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15)))

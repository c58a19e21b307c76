-- Records per true label and the fixed rule's prediction.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), u AS (SELECT * FROM cur WHERE I1 IN (0,1) AND I2 IN (0,1) AND I3 IN (0,1) AND I4 IN (0,1) AND I5 IN (0,1) AND I6 IN (0,1) AND I7 IN (0,1) AND I8 IN (0,1) AND I9 IN (0,1) AND I10 IN (0,1) AND I11 IN (0,1) AND I12 IN (0,1) AND I13 IN (0,1) AND I14 IN (0,1) AND I15 IN (0,1))
SELECT es_pobre_ipm AS label, CASE WHEN (I1 + I2 + I3 + I4 + I5 + I6 + I7 + I8 + I9 + I10 + I11 + I12 + I13 + I14 + I15) >= 5 THEN 1 ELSE 0 END AS prediction, count(*)::BIGINT AS n FROM u WHERE es_pobre_ipm IS NOT NULL GROUP BY ALL

-- RMSE, R squared and MAE of the prediction 'number of flags equal to 1'.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), u AS (SELECT * FROM cur WHERE I1 IN (0,1) AND I2 IN (0,1) AND I3 IN (0,1) AND I4 IN (0,1) AND I5 IN (0,1) AND I6 IN (0,1) AND I7 IN (0,1) AND I8 IN (0,1) AND I9 IN (0,1) AND I10 IN (0,1) AND I11 IN (0,1) AND I12 IN (0,1) AND I13 IN (0,1) AND I14 IN (0,1) AND I15 IN (0,1)), p AS (SELECT ipm_score AS y, (I1 + I2 + I3 + I4 + I5 + I6 + I7 + I8 + I9 + I10 + I11 + I12 + I13 + I14 + I15)::DOUBLE AS yhat FROM u WHERE ipm_score IS NOT NULL)
SELECT round(sqrt(avg((yhat - y) ^ 2)), 4) AS rmse, round(1 - sum((yhat - y) ^ 2) / sum((y - (SELECT avg(y) FROM p)) ^ 2), 4) AS r2, round(avg(abs(yhat - y)), 4) AS mae FROM p

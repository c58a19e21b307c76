-- z-scores of the fifteen flags of usable records (sample standard deviation; 0 when it is 0).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), u AS (SELECT * FROM cur WHERE I1 IN (0,1) AND I2 IN (0,1) AND I3 IN (0,1) AND I4 IN (0,1) AND I5 IN (0,1) AND I6 IN (0,1) AND I7 IN (0,1) AND I8 IN (0,1) AND I9 IN (0,1) AND I10 IN (0,1) AND I11 IN (0,1) AND I12 IN (0,1) AND I13 IN (0,1) AND I14 IN (0,1) AND I15 IN (0,1)), s AS (SELECT avg(I1) AS m1, stddev_samp(I1) AS s1, avg(I2) AS m2, stddev_samp(I2) AS s2, avg(I3) AS m3, stddev_samp(I3) AS s3, avg(I4) AS m4, stddev_samp(I4) AS s4, avg(I5) AS m5, stddev_samp(I5) AS s5, avg(I6) AS m6, stddev_samp(I6) AS s6, avg(I7) AS m7, stddev_samp(I7) AS s7, avg(I8) AS m8, stddev_samp(I8) AS s8, avg(I9) AS m9, stddev_samp(I9) AS s9, avg(I10) AS m10, stddev_samp(I10) AS s10, avg(I11) AS m11, stddev_samp(I11) AS s11, avg(I12) AS m12, stddev_samp(I12) AS s12, avg(I13) AS m13, stddev_samp(I13) AS s13, avg(I14) AS m14, stddev_samp(I14) AS s14, avg(I15) AS m15, stddev_samp(I15) AS s15 FROM u)
SELECT persona_fact_sk, CASE WHEN s1 > 0 THEN (I1 - m1) / s1 ELSE 0.0 END AS z_I1, CASE WHEN s2 > 0 THEN (I2 - m2) / s2 ELSE 0.0 END AS z_I2, CASE WHEN s3 > 0 THEN (I3 - m3) / s3 ELSE 0.0 END AS z_I3, CASE WHEN s4 > 0 THEN (I4 - m4) / s4 ELSE 0.0 END AS z_I4, CASE WHEN s5 > 0 THEN (I5 - m5) / s5 ELSE 0.0 END AS z_I5, CASE WHEN s6 > 0 THEN (I6 - m6) / s6 ELSE 0.0 END AS z_I6, CASE WHEN s7 > 0 THEN (I7 - m7) / s7 ELSE 0.0 END AS z_I7, CASE WHEN s8 > 0 THEN (I8 - m8) / s8 ELSE 0.0 END AS z_I8, CASE WHEN s9 > 0 THEN (I9 - m9) / s9 ELSE 0.0 END AS z_I9, CASE WHEN s10 > 0 THEN (I10 - m10) / s10 ELSE 0.0 END AS z_I10, CASE WHEN s11 > 0 THEN (I11 - m11) / s11 ELSE 0.0 END AS z_I11, CASE WHEN s12 > 0 THEN (I12 - m12) / s12 ELSE 0.0 END AS z_I12, CASE WHEN s13 > 0 THEN (I13 - m13) / s13 ELSE 0.0 END AS z_I13, CASE WHEN s14 > 0 THEN (I14 - m14) / s14 ELSE 0.0 END AS z_I14, CASE WHEN s15 > 0 THEN (I15 - m15) / s15 ELSE 0.0 END AS z_I15 FROM u, s

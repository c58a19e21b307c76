-- Quartiles with linear interpolation, mean and clamped whiskers per official group.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), s AS (SELECT grupo_desc, quantile_cont(ipm_score, 0.25) AS q1, quantile_cont(ipm_score, 0.5) AS median,
  quantile_cont(ipm_score, 0.75) AS q3, avg(ipm_score) AS mean, min(ipm_score) AS lo, max(ipm_score) AS hi
  FROM m WHERE ipm_score IS NOT NULL GROUP BY grupo_desc)
SELECT grupo_desc, q1, median, q3, mean, greatest(lo, q1 - 1.5 * (q3 - q1)) AS whisker_low, least(hi, q3 + 1.5 * (q3 - q1)) AS whisker_high FROM s

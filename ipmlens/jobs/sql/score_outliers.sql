-- Records outside their group's 1.5 IQR fences.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), f AS (SELECT grupo_desc, quantile_cont(ipm_score, 0.25) AS q1, quantile_cont(ipm_score, 0.75) AS q3 FROM m WHERE ipm_score IS NOT NULL GROUP BY grupo_desc)
SELECT persona_fact_sk, grupo_desc, ipm_score, CASE WHEN ipm_score < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM m JOIN f USING (grupo_desc) WHERE ipm_score < q1 - 1.5 * (q3 - q1) OR ipm_score > q3 + 1.5 * (q3 - q1)

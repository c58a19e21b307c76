-- Fifteen names with the highest unrounded mean score; the mean is rounded after ranking.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), g AS (SELECT nom_municipio, avg(ipm_score) AS mean FROM m GROUP BY nom_municipio)
SELECT rank, nom_municipio, round(mean::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score FROM (
  SELECT row_number() OVER (ORDER BY mean DESC NULLS LAST, nom_municipio ASC NULLS LAST)::INTEGER AS rank, * FROM g) WHERE rank <= 15

-- People per official group in grupo_cod order; null for an empty group.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), d AS (SELECT DISTINCT grupo_cod, grupo_desc FROM dim_clasificacion), c AS (SELECT grupo_desc, count(*)::BIGINT AS people FROM m GROUP BY grupo_desc)
SELECT row_number() OVER (ORDER BY d.grupo_cod, d.grupo_desc)::INTEGER AS position, d.grupo_desc, c.people FROM d LEFT JOIN c USING (grupo_desc)

-- Records per zone present and each official group, zero-filled.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), zones AS (SELECT DISTINCT zona_desc FROM m), groups AS (SELECT DISTINCT grupo_desc FROM dim_clasificacion),
cnt AS (SELECT zona_desc, grupo_desc, count(*) AS n FROM m GROUP BY ALL)
SELECT zones.zona_desc, groups.grupo_desc, coalesce(cnt.n, 0)::BIGINT AS people
FROM zones, groups LEFT JOIN cnt ON cnt.zona_desc = zones.zona_desc AND cnt.grupo_desc = groups.grupo_desc

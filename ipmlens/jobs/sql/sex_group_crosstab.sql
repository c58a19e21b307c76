-- Records per normalised sex and each official group, zero-filled.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), r AS (SELECT CASE WHEN trim(sexo) <> '' THEN upper(substr(trim(sexo), 1, 1)) || lower(substr(trim(sexo), 2)) END AS sx, grupo_desc FROM m),
s AS (SELECT DISTINCT sx FROM r WHERE sx IS NOT NULL), g AS (SELECT DISTINCT grupo_desc FROM dim_clasificacion),
c AS (SELECT sx, grupo_desc, count(*) AS n FROM r WHERE sx IS NOT NULL GROUP BY ALL)
SELECT s.sx AS sexo, g.grupo_desc, coalesce(c.n, 0)::BIGINT AS people FROM s, g LEFT JOIN c ON c.sx = s.sx AND c.grupo_desc = g.grupo_desc

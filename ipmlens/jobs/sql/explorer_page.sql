-- Pages of 15 municipalities by rate, Spanish name order (case and accents ignored), then key.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), prof AS (SELECT municipio_sk, any_value(nom_municipio) AS nom_municipio, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor FROM m GROUP BY municipio_sk), pr AS (SELECT municipio_sk, nom_municipio, people, CASE WHEN (people) = 0 OR (poor) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (poor)::HUGEINT + (people)) // (2 * (people)))::BIGINT / 10.0 END AS rate FROM prof), o AS (SELECT *, row_number() OVER (ORDER BY rate DESC NULLS LAST, strip_accents(lower(nom_municipio)), municipio_sk)::BIGINT AS position FROM pr)
SELECT municipio_sk, nom_municipio, rate, position, ceil(position / 15)::BIGINT AS page, ceil((SELECT count(*) FROM pr) / 15)::BIGINT AS pages FROM o

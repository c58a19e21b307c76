-- Per municipality and group: coordinates, dense population rank, count and share (1 dp).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), c AS (SELECT municipio_sk, grupo_desc, count(*) AS people FROM m GROUP BY ALL), t AS (SELECT *, sum(people) OVER (PARTITION BY municipio_sk) AS total FROM c)
SELECT t.municipio_sk, t.grupo_desc, mu.longitud, mu.latitud, dense_rank() OVER (ORDER BY t.total DESC)::INTEGER AS pop_rank, t.people::BIGINT AS people,
  CASE WHEN (t.total) = 0 OR (t.people) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (t.people)::HUGEINT + (t.total)) // (2 * (t.total)))::BIGINT / 10.0 END AS share FROM t LEFT JOIN dim_municipio mu USING (municipio_sk)

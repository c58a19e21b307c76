-- Activity profile over matched records with a mean-based rate.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk))
SELECT actividad_economica, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor,
  CASE WHEN count(es_pobre_ipm) = 0 THEN NULL ELSE ((20000 * sum(es_pobre_ipm)::HUGEINT + count(es_pobre_ipm)) // (2 * count(es_pobre_ipm)))::BIGINT / 100.0 END AS rate
FROM m WHERE actividad_economica IS NOT NULL GROUP BY actividad_economica

-- Eight activities with most poor records, with poor and not-poor counts.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), g AS (SELECT actividad_economica, count(*) FILTER (WHERE es_pobre_ipm = 1)::BIGINT AS poor, count(*) FILTER (WHERE es_pobre_ipm = 0)::BIGINT AS not_poor
  FROM m WHERE actividad_economica IS NOT NULL GROUP BY actividad_economica)
SELECT * FROM (SELECT row_number() OVER (ORDER BY poor DESC, actividad_economica)::INTEGER AS rank, * FROM g) WHERE rank <= 8

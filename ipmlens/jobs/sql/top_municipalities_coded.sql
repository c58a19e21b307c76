-- Ten coded municipalities with the highest rounded mean score; the placeholder removed first.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), g AS (SELECT nom_municipio, nom_departamento, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score,
  CASE WHEN (count(es_pobre_ipm)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(es_pobre_ipm))) // (2 * (count(es_pobre_ipm))))::BIGINT / 100.0 END AS rate FROM m WHERE lower(trim(nom_municipio)) <> 'pendiente divipola' GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY avg_score DESC NULLS LAST, nom_municipio ASC NULLS LAST, nom_departamento ASC NULLS LAST)::INTEGER AS rank, * FROM g) WHERE rank <= 10

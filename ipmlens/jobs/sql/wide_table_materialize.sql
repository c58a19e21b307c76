-- Current records left-joined to all five dimensions (time deduplicated).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT c.persona_fact_sk, c.persona_sk, c.municipio_sk, mu.nom_municipio, mu.nom_departamento, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension,
  p.actividad_economica, cl.grupo_desc, cl.clasificacion_desc, z.zona_desc, t.anio, c.ipm_score, c.es_pobre_ipm, c.cluster_kmeans,
  c.I1, c.I2, c.I3, c.I4, c.I5, c.I6, c.I7, c.I8, c.I9, c.I10, c.I11, c.I12, c.I13, c.I14, c.I15
FROM cur c LEFT JOIN dim_municipio mu USING (municipio_sk) LEFT JOIN dim_persona p USING (persona_sk) LEFT JOIN dim_clasificacion cl USING (clasificacion_sk)
  LEFT JOIN dim_zona z USING (zona_sk) LEFT JOIN (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo) t USING (tiempo_sk)

-- One row of headline figures over matched records.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), u AS (UNPIVOT (SELECT I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM m) ON COLUMNS(*) INTO NAME codigo VALUE v),
t AS (SELECT codigo, count(*) FILTER (WHERE v = 1) AS total FROM u GROUP BY codigo),
top AS (SELECT k.etiqueta FROM cat_indicadores k JOIN t USING (codigo) ORDER BY t.total DESC, k.orden LIMIT 1)
SELECT count(*)::BIGINT AS records, count(*) FILTER (WHERE es_pobre_ipm = 1)::BIGINT AS poor,
  count(*) FILTER (WHERE es_pobre_ipm = 0)::BIGINT AS not_poor,
  ((2000 * sum(es_pobre_ipm)::HUGEINT + count(es_pobre_ipm)) // (2 * count(es_pobre_ipm)))::BIGINT / 10.0 AS pct_poor,
  round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS mean_score, count(DISTINCT nom_municipio)::BIGINT AS municipalities,
  count(DISTINCT cluster_kmeans)::BIGINT AS segments, (SELECT etiqueta FROM top) AS top_deprivation
FROM m

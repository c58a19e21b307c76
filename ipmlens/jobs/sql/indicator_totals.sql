-- Records with each indicator equal to 1, ranked by total then catalogue order.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), u AS (UNPIVOT (SELECT I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM m) ON COLUMNS(*) INTO NAME codigo VALUE v),
t AS (SELECT codigo, count(*) FILTER (WHERE v = 1) AS total FROM u GROUP BY codigo)
SELECT k.codigo, k.etiqueta, coalesce(t.total, 0)::BIGINT AS total, row_number() OVER (ORDER BY coalesce(t.total, 0) DESC, k.orden)::INTEGER AS rank
FROM cat_indicadores k LEFT JOIN t USING (codigo)

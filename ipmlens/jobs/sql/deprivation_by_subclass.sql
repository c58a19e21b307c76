-- Education and housing deprivation rates by subclass, group subtotal and total.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), r AS (SELECT grupo_desc, clasificacion_desc, (I1 = 1 OR I2 = 1 OR I3 = 1 OR I4 = 1) AS edu, (I11 = 1 OR I12 = 1 OR I13 = 1 OR I14 = 1 OR I15 = 1) AS housing FROM m)
SELECT CASE grouping(grupo_desc, clasificacion_desc) WHEN 0 THEN 'subclass' WHEN 1 THEN 'group' ELSE 'total' END AS level,
  grupo_desc, clasificacion_desc, count(*)::BIGINT AS people,
  CASE WHEN (count(*)) = 0 OR (count(*) FILTER (WHERE edu)) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (count(*) FILTER (WHERE edu))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 10.0 END AS edu_rate, CASE WHEN (count(*)) = 0 OR (count(*) FILTER (WHERE housing)) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (count(*) FILTER (WHERE housing))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 10.0 END AS housing_rate
FROM r GROUP BY ROLLUP (grupo_desc, clasificacion_desc)

-- Prevalence level of each indicator.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), u AS (FROM (SELECT tipo, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM m)
  UNPIVOT INCLUDE NULLS (v FOR codigo IN (I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15))),
s AS (SELECT codigo, count(*) FILTER (WHERE v = 1) AS a, count(*) FILTER (WHERE v IN (0, 1)) AS n,
  count(*) FILTER (WHERE v = 1 AND tipo = 'Urbano') AS au, count(*) FILTER (WHERE v IN (0, 1) AND tipo = 'Urbano') AS nu,
  count(*) FILTER (WHERE v = 1 AND tipo = 'Rural') AS ar, count(*) FILTER (WHERE v IN (0, 1) AND tipo = 'Rural') AS nr FROM u GROUP BY codigo),
ip AS (SELECT k.codigo, k.etiqueta, k.dimension, regexp_replace(translate(lower(k.dimension), 'óñ', 'on'), '\s+', '-', 'g') AS slug,
  coalesce(s.a, 0)::BIGINT AS affected, CASE WHEN (s.n) = 0 OR (s.a) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (s.a)::HUGEINT + (s.n)) // (2 * (s.n)))::BIGINT / 10.0 END AS prevalence, CASE WHEN (s.nu) = 0 OR (s.au) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (s.au)::HUGEINT + (s.nu)) // (2 * (s.nu)))::BIGINT / 10.0 END AS urban, CASE WHEN (s.nr) = 0 OR (s.ar) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (s.ar)::HUGEINT + (s.nr)) // (2 * (s.nr)))::BIGINT / 10.0 END AS rural
  FROM cat_indicadores k LEFT JOIN s USING (codigo))
SELECT codigo, dimension, prevalence, CASE WHEN prevalence > 50 THEN 'alta' WHEN prevalence > 20 THEN 'media' WHEN prevalence > 10 THEN 'baja'
  WHEN prevalence IS NOT NULL THEN 'muy baja' END AS level FROM ip

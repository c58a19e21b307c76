-- Per official group: size, share, zones, mean score, rate and commonest deprivation.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), u AS (UNPIVOT (SELECT grupo_desc, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM m) ON COLUMNS(* EXCLUDE (grupo_desc)) INTO NAME codigo VALUE v),
tops AS (SELECT grupo_desc, arg_max(codigo, (n, -substr(codigo, 2)::INT)) AS top_code, max(n) AS top_n FROM (SELECT grupo_desc, codigo, count(*) FILTER (WHERE v = 1) AS n FROM u GROUP BY ALL) GROUP BY grupo_desc),
g AS (SELECT grupo_desc, count(*)::BIGINT AS people, count(*) FILTER (WHERE tipo = 'Urbano')::BIGINT AS urban, count(*) FILTER (WHERE tipo = 'Rural')::BIGINT AS rural,
  round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(es_pobre_ipm)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (sum(es_pobre_ipm))::HUGEINT + (count(es_pobre_ipm))) // (2 * (count(es_pobre_ipm))))::BIGINT / 10.0 END AS rate FROM m GROUP BY grupo_desc)
SELECT g.grupo_desc,
  CASE WHEN strpos(g.grupo_desc, '–') > 0 THEN trim(split_part(g.grupo_desc, '–', 1)) END AS code,
  CASE WHEN strpos(g.grupo_desc, '–') > 0 THEN trim(substr(g.grupo_desc, strpos(g.grupo_desc, '–') + 1)) ELSE g.grupo_desc END AS name,
  g.people, CASE WHEN ((SELECT count(*) FROM m)) = 0 OR (g.people) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (g.people)::HUGEINT + ((SELECT count(*) FROM m))) // (2 * ((SELECT count(*) FROM m))))::BIGINT / 10.0 END AS share, g.urban, g.rural, g.avg_score, g.rate, tops.top_code,
  CASE WHEN (g.people) = 0 OR (tops.top_n) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (tops.top_n)::HUGEINT + (g.people)) // (2 * (g.people)))::BIGINT / 10.0 END AS top_pct
FROM g JOIN tops USING (grupo_desc)

-- The seven reports over the registry's records and the clean extract rows together.
WITH cur AS (SELECT * FROM fact_caracteristicas QUALIFY row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) = 1),
ext AS (SELECT *, replace(upper(trim(clasificacion)), '-', '') AS cls FROM (SELECT * FROM registro_plano QUALIFY row_number() OVER (PARTITION BY num_ficha ORDER BY fecha_extraccion DESC) = 1)
  WHERE regexp_full_match(num_ficha, '[0-9]{12}')),
book AS (SELECT DISTINCT variable, codigo, trim(descripcion) AS d FROM diccionario_codigos WHERE trim(descripcion) <> 'No informa'),
mu AS (SELECT * FROM dim_municipio QUALIFY row_number() OVER (PARTITION BY cod_mpio ORDER BY municipio_sk) = 1),
cl AS (SELECT * FROM dim_clasificacion QUALIFY row_number() OVER (PARTITION BY clasificacion_desc ORDER BY clasificacion_sk) = 1),
w AS (SELECT coalesce(es_pobre_ipm, 0) AS poor, ipm_score, m.nom_municipio, m.nom_departamento, p.nivel_educativo, p.actividad_economica, p.cotiza_pension, k.grupo_desc, k.clasificacion_desc, z.zona_desc, t.anio
  FROM cur c LEFT JOIN dim_municipio m USING (municipio_sk) LEFT JOIN dim_persona p USING (persona_sk) LEFT JOIN dim_clasificacion k USING (clasificacion_sk)
  LEFT JOIN dim_zona z USING (zona_sk) LEFT JOIN (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo) t USING (tiempo_sk)
UNION ALL SELECT CASE WHEN es_pobre_ipm = 1 THEN 1 ELSE 0 END, CASE WHEN ipm_score BETWEEN 0 AND 15 THEN ipm_score END, mu.nom_municipio, mu.nom_departamento, bn.d, ba.d, bc.d,
  cl.grupo_desc, cl.clasificacion_desc, bz.d, e.anio FROM ext e LEFT JOIN mu USING (cod_mpio) LEFT JOIN cl ON cl.clasificacion_desc = e.cls
  LEFT JOIN book bz ON bz.variable = 'zona' AND bz.codigo = e.zona_cod LEFT JOIN book bn ON bn.variable = 'nivel_educativo' AND bn.codigo = e.nivel_educativo_cod
  LEFT JOIN book bc ON bc.variable = 'cotiza_pension' AND bc.codigo = e.cotiza_pension_cod LEFT JOIN book ba ON ba.variable = 'actividad_economica' AND ba.codigo = e.actividad_cod),
g AS (SELECT 'by_department' AS report, nom_departamento AS key1, NULL::VARCHAR AS key2, poor, ipm_score FROM w
UNION ALL SELECT 'by_class' AS report, grupo_desc AS key1, clasificacion_desc AS key2, poor, ipm_score FROM w
UNION ALL SELECT 'by_zone' AS report, zona_desc AS key1, NULL AS key2, poor, ipm_score FROM w
UNION ALL SELECT 'by_education' AS report, nivel_educativo AS key1, NULL AS key2, poor, ipm_score FROM w
UNION ALL SELECT 'by_activity_pension' AS report, actividad_economica AS key1, cotiza_pension AS key2, poor, ipm_score FROM w
UNION ALL SELECT 'by_year' AS report, anio::VARCHAR AS key1, NULL AS key2, poor, ipm_score FROM w
UNION ALL SELECT 'top_municipalities' AS report, nom_municipio AS key1, nom_departamento AS key2, poor, ipm_score FROM w),
r AS (SELECT report, key1, key2, count(*)::BIGINT AS people, sum(poor)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score,
  ((20000 * sum(poor)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT / 100.0 AS rate FROM g GROUP BY ALL)
SELECT * FROM r QUALIFY report <> 'top_municipalities' OR row_number() OVER (PARTITION BY report ORDER BY avg_score DESC NULLS LAST, key1 ASC NULLS LAST, key2 ASC NULLS LAST) <= 10

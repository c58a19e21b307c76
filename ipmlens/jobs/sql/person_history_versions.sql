-- Versions of each person: the dimension row (0) and each update or insert, ending at the next change of any type.
WITH f AS (SELECT DISTINCT ON (novedad_id) * REPLACE (upper(trim(tipo_novedad)) AS tipo_novedad) FROM novedades_persona),
e AS (SELECT persona_sk, 0 AS kind, NULL::VARCHAR AS tipo_novedad, NULL::TIMESTAMPTZ AS fecha_novedad, NULL::BIGINT AS novedad_id, sexo, edad, alfabetismo, nivel_educativo, cotiza_pension, actividad_economica FROM dim_persona
  UNION ALL SELECT persona_sk, 1, tipo_novedad, fecha_novedad, novedad_id, sexo, edad, alfabetismo, nivel_educativo, cotiza_pension, actividad_economica FROM f),
w AS (SELECT *, lead(fecha_novedad) OVER (PARTITION BY persona_sk ORDER BY kind, fecha_novedad, novedad_id) AS valid_to,
  sum(CASE WHEN kind = 1 AND tipo_novedad IN ('ACTUALIZACION', 'INGRESO') THEN 1 ELSE 0 END) OVER (PARTITION BY persona_sk ORDER BY kind, fecha_novedad, novedad_id ROWS UNBOUNDED PRECEDING) AS v FROM e)
SELECT persona_sk, v::INTEGER AS version, sexo, edad, alfabetismo, nivel_educativo, cotiza_pension, actividad_economica, fecha_novedad AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM w WHERE kind = 0 OR tipo_novedad IN ('ACTUALIZACION', 'INGRESO')

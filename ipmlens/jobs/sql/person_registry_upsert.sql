-- The person dimension after the change feed: last change per person wins, RETIRO removes.
WITH f AS (SELECT DISTINCT ON (novedad_id) * REPLACE (upper(trim(tipo_novedad)) AS tipo_novedad) FROM novedades_persona),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY persona_sk ORDER BY fecha_novedad DESC, novedad_id DESC) AS rn FROM f) WHERE rn = 1)
SELECT coalesce(l.persona_sk, d.persona_sk) AS persona_sk,
  CASE WHEN l.persona_sk IS NULL THEN d.sexo ELSE l.sexo END AS sexo,
  CASE WHEN l.persona_sk IS NULL THEN d.edad ELSE l.edad END AS edad,
  CASE WHEN l.persona_sk IS NULL THEN d.alfabetismo ELSE l.alfabetismo END AS alfabetismo,
  CASE WHEN l.persona_sk IS NULL THEN d.nivel_educativo ELSE l.nivel_educativo END AS nivel_educativo,
  CASE WHEN l.persona_sk IS NULL THEN d.cotiza_pension ELSE l.cotiza_pension END AS cotiza_pension,
  CASE WHEN l.persona_sk IS NULL THEN d.actividad_economica ELSE l.actividad_economica END AS actividad_economica,
  l.fecha_novedad AS changed_at
FROM dim_persona d FULL OUTER JOIN l ON d.persona_sk = l.persona_sk
WHERE l.persona_sk IS NULL OR l.tipo_novedad IN ('ACTUALIZACION', 'INGRESO')

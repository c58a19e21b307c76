-- One row per distinct failing delivery and reason.
WITH d AS (SELECT DISTINCT * FROM fact_caracteristicas), t AS (SELECT DISTINCT tiempo_sk FROM dim_tiempo),
r AS (
  SELECT persona_fact_sk, fecha_carga, 'flag_range' AS reason,
    coalesce(CASE WHEN I1 NOT IN (0,1) THEN 'I1' END, CASE WHEN I2 NOT IN (0,1) THEN 'I2' END, CASE WHEN I3 NOT IN (0,1) THEN 'I3' END, CASE WHEN I4 NOT IN (0,1) THEN 'I4' END,
      CASE WHEN I5 NOT IN (0,1) THEN 'I5' END, CASE WHEN I6 NOT IN (0,1) THEN 'I6' END, CASE WHEN I7 NOT IN (0,1) THEN 'I7' END, CASE WHEN I8 NOT IN (0,1) THEN 'I8' END,
      CASE WHEN I9 NOT IN (0,1) THEN 'I9' END, CASE WHEN I10 NOT IN (0,1) THEN 'I10' END, CASE WHEN I11 NOT IN (0,1) THEN 'I11' END, CASE WHEN I12 NOT IN (0,1) THEN 'I12' END,
      CASE WHEN I13 NOT IN (0,1) THEN 'I13' END, CASE WHEN I14 NOT IN (0,1) THEN 'I14' END, CASE WHEN I15 NOT IN (0,1) THEN 'I15' END) AS column_name FROM d
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'score_range', 'ipm_score' FROM d WHERE ipm_score < 0 OR ipm_score > 15
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'poor_range', 'es_pobre_ipm' FROM d WHERE es_pobre_ipm NOT IN (0, 1)
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'orphan_municipio', 'municipio_sk' FROM d WHERE municipio_sk IS NOT NULL AND municipio_sk NOT IN (SELECT municipio_sk FROM dim_municipio)
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'orphan_persona', 'persona_sk' FROM d WHERE persona_sk IS NOT NULL AND persona_sk NOT IN (SELECT persona_sk FROM dim_persona)
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'orphan_clasificacion', 'clasificacion_sk' FROM d WHERE clasificacion_sk IS NOT NULL AND clasificacion_sk NOT IN (SELECT clasificacion_sk FROM dim_clasificacion)
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'orphan_zona', 'zona_sk' FROM d WHERE zona_sk IS NOT NULL AND zona_sk NOT IN (SELECT zona_sk FROM dim_zona)
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'orphan_tiempo', 'tiempo_sk' FROM d WHERE tiempo_sk IS NOT NULL AND tiempo_sk NOT IN (SELECT tiempo_sk FROM t)
  UNION ALL SELECT persona_fact_sk, fecha_carga, 'load_before_survey', 'fecha_carga' FROM d WHERE fecha_carga < fecha_encuesta)
SELECT DISTINCT persona_fact_sk, fecha_carga, reason, column_name FROM r WHERE column_name IS NOT NULL

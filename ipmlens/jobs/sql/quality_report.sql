-- Null, range, orphan, duplicate-key and repeated-row counts over the raw tables.
WITH t AS (SELECT DISTINCT tiempo_sk FROM dim_tiempo), f AS (SELECT * FROM fact_caracteristicas)
SELECT 'fact_caracteristicas' AS table_name, 'persona_fact_sk' AS column_name, 'null' AS check_name, count(*) FILTER (WHERE persona_fact_sk IS NULL)::BIGINT AS failing FROM f
UNION ALL SELECT 'fact_caracteristicas', 'municipio_sk', 'null', count(*) FILTER (WHERE municipio_sk IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'persona_sk', 'null', count(*) FILTER (WHERE persona_sk IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'clasificacion_sk', 'null', count(*) FILTER (WHERE clasificacion_sk IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'zona_sk', 'null', count(*) FILTER (WHERE zona_sk IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'tiempo_sk', 'null', count(*) FILTER (WHERE tiempo_sk IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I1', 'null', count(*) FILTER (WHERE I1 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I2', 'null', count(*) FILTER (WHERE I2 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I3', 'null', count(*) FILTER (WHERE I3 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I4', 'null', count(*) FILTER (WHERE I4 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I5', 'null', count(*) FILTER (WHERE I5 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I6', 'null', count(*) FILTER (WHERE I6 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I7', 'null', count(*) FILTER (WHERE I7 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I8', 'null', count(*) FILTER (WHERE I8 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I9', 'null', count(*) FILTER (WHERE I9 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I10', 'null', count(*) FILTER (WHERE I10 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I11', 'null', count(*) FILTER (WHERE I11 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I12', 'null', count(*) FILTER (WHERE I12 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I13', 'null', count(*) FILTER (WHERE I13 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I14', 'null', count(*) FILTER (WHERE I14 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I15', 'null', count(*) FILTER (WHERE I15 IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'ipm_score', 'null', count(*) FILTER (WHERE ipm_score IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'es_pobre_ipm', 'null', count(*) FILTER (WHERE es_pobre_ipm IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'cluster_kmeans', 'null', count(*) FILTER (WHERE cluster_kmeans IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'fecha_encuesta', 'null', count(*) FILTER (WHERE fecha_encuesta IS NULL)::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'fecha_carga', 'null', count(*) FILTER (WHERE fecha_carga IS NULL)::BIGINT FROM f
UNION ALL SELECT 'dim_persona', 'persona_sk', 'null', count(*) FILTER (WHERE persona_sk IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'sexo', 'null', count(*) FILTER (WHERE sexo IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'edad', 'null', count(*) FILTER (WHERE edad IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'grupo_edad', 'null', count(*) FILTER (WHERE grupo_edad IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'alfabetismo', 'null', count(*) FILTER (WHERE alfabetismo IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'nivel_educativo', 'null', count(*) FILTER (WHERE nivel_educativo IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'cotiza_pension', 'null', count(*) FILTER (WHERE cotiza_pension IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_persona', 'actividad_economica', 'null', count(*) FILTER (WHERE actividad_economica IS NULL)::BIGINT FROM dim_persona
UNION ALL SELECT 'fact_caracteristicas', 'I1', 'range', count(*) FILTER (WHERE I1 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I2', 'range', count(*) FILTER (WHERE I2 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I3', 'range', count(*) FILTER (WHERE I3 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I4', 'range', count(*) FILTER (WHERE I4 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I5', 'range', count(*) FILTER (WHERE I5 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I6', 'range', count(*) FILTER (WHERE I6 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I7', 'range', count(*) FILTER (WHERE I7 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I8', 'range', count(*) FILTER (WHERE I8 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I9', 'range', count(*) FILTER (WHERE I9 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I10', 'range', count(*) FILTER (WHERE I10 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I11', 'range', count(*) FILTER (WHERE I11 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I12', 'range', count(*) FILTER (WHERE I12 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I13', 'range', count(*) FILTER (WHERE I13 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I14', 'range', count(*) FILTER (WHERE I14 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'I15', 'range', count(*) FILTER (WHERE I15 NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'es_pobre_ipm', 'range', count(*) FILTER (WHERE es_pobre_ipm NOT IN (0, 1))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'ipm_score', 'range', count(*) FILTER (WHERE ipm_score < 0 OR ipm_score > 15)::BIGINT FROM f
UNION ALL SELECT 'dim_persona', 'edad', 'range', count(*) FILTER (WHERE edad < 0 OR edad > 120)::BIGINT FROM dim_persona
UNION ALL SELECT 'fact_caracteristicas', 'municipio_sk', 'orphan', count(*) FILTER (WHERE municipio_sk IS NOT NULL AND municipio_sk NOT IN (SELECT municipio_sk FROM dim_municipio))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'persona_sk', 'orphan', count(*) FILTER (WHERE persona_sk IS NOT NULL AND persona_sk NOT IN (SELECT persona_sk FROM dim_persona))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'clasificacion_sk', 'orphan', count(*) FILTER (WHERE clasificacion_sk IS NOT NULL AND clasificacion_sk NOT IN (SELECT clasificacion_sk FROM dim_clasificacion))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'zona_sk', 'orphan', count(*) FILTER (WHERE zona_sk IS NOT NULL AND zona_sk NOT IN (SELECT zona_sk FROM dim_zona))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'tiempo_sk', 'orphan', count(*) FILTER (WHERE tiempo_sk IS NOT NULL AND tiempo_sk NOT IN (SELECT tiempo_sk FROM t))::BIGINT FROM f
UNION ALL SELECT 'fact_caracteristicas', 'persona_fact_sk', 'duplicate_key', (count(*) - count(DISTINCT persona_fact_sk))::BIGINT FROM f
UNION ALL SELECT 'dim_persona', 'persona_sk', 'duplicate_key', (count(*) - count(DISTINCT persona_sk))::BIGINT FROM dim_persona
UNION ALL SELECT 'dim_municipio', 'municipio_sk', 'duplicate_key', (count(*) - count(DISTINCT municipio_sk))::BIGINT FROM dim_municipio
UNION ALL SELECT 'dim_clasificacion', 'clasificacion_sk', 'duplicate_key', (count(*) - count(DISTINCT clasificacion_sk))::BIGINT FROM dim_clasificacion
UNION ALL SELECT 'dim_zona', 'zona_sk', 'duplicate_key', (count(*) - count(DISTINCT zona_sk))::BIGINT FROM dim_zona
UNION ALL SELECT 'dim_tiempo', 'tiempo_sk', 'duplicate_key', (count(*) - count(DISTINCT tiempo_sk))::BIGINT FROM dim_tiempo
UNION ALL SELECT 'fact_caracteristicas', '*', 'repeated_row', ((SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f)))::BIGINT
UNION ALL SELECT 'dim_persona', '*', 'repeated_row', ((SELECT count(*) FROM dim_persona) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_persona)))::BIGINT
UNION ALL SELECT 'dim_municipio', '*', 'repeated_row', ((SELECT count(*) FROM dim_municipio) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_municipio)))::BIGINT
UNION ALL SELECT 'dim_clasificacion', '*', 'repeated_row', ((SELECT count(*) FROM dim_clasificacion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_clasificacion)))::BIGINT
UNION ALL SELECT 'dim_zona', '*', 'repeated_row', ((SELECT count(*) FROM dim_zona) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_zona)))::BIGINT
UNION ALL SELECT 'dim_tiempo', '*', 'repeated_row', ((SELECT count(*) FROM dim_tiempo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_tiempo)))::BIGINT

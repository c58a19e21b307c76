-- The seven standard reports in long form; only the ten top municipality groups are kept.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), w AS (SELECT c.*, mu.nom_municipio, mu.nom_departamento, p.nivel_educativo, p.actividad_economica, p.cotiza_pension, cl.grupo_desc, cl.clasificacion_desc, z.zona_desc, t.anio
  FROM cur c LEFT JOIN dim_municipio mu USING (municipio_sk) LEFT JOIN dim_persona p USING (persona_sk) LEFT JOIN dim_clasificacion cl USING (clasificacion_sk)
  LEFT JOIN dim_zona z USING (zona_sk) LEFT JOIN (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo) t USING (tiempo_sk)),
top AS (SELECT * FROM (SELECT 'top_municipalities' AS report, nom_municipio AS key1, nom_departamento AS key2, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL)
  QUALIFY row_number() OVER (ORDER BY avg_score DESC NULLS LAST, key1 ASC NULLS LAST, key2 ASC NULLS LAST) <= 10)
SELECT 'by_department' AS report, nom_departamento AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL
UNION ALL SELECT 'by_class', grupo_desc, clasificacion_desc, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL
UNION ALL SELECT 'by_zone', zona_desc, NULL, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL
UNION ALL SELECT 'by_education', nivel_educativo, NULL, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL
UNION ALL SELECT 'by_activity_pension', actividad_economica, cotiza_pension, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL
UNION ALL SELECT 'by_year', anio::VARCHAR, NULL, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM w GROUP BY ALL
UNION ALL SELECT * FROM top

-- Size, mean score and share poor per stored segment of matched records.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk))
SELECT cluster_kmeans AS cluster, count(*)::BIGINT AS people, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS mean_score,
  CASE WHEN count(es_pobre_ipm) = 0 THEN NULL ELSE ((2000 * sum(es_pobre_ipm)::HUGEINT + count(es_pobre_ipm)) // (2 * count(es_pobre_ipm)))::BIGINT / 10.0 END AS pct_poor
FROM m WHERE cluster_kmeans IS NOT NULL GROUP BY cluster_kmeans

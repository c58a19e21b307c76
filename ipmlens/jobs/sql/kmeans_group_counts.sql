-- Records per stored segment and group (null group kept).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT c.cluster_kmeans AS cluster, cl.grupo_desc, count(*)::BIGINT AS n FROM cur c LEFT JOIN dim_clasificacion cl USING (clasificacion_sk)
WHERE c.cluster_kmeans IS NOT NULL GROUP BY ALL

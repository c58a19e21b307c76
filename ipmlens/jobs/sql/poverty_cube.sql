-- Poverty measures on every subset of four dimensions.
WITH cur AS (SELECT * FROM fact_caracteristicas QUALIFY row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) = 1)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(zona_desc) = 0 THEN 'zone' END, CASE WHEN grouping(grupo_desc) = 0 THEN 'group' END,
                                 CASE WHEN grouping(cluster_kmeans) = 0 THEN 'segment' END, CASE WHEN grouping(municipio_sk) = 0 THEN 'municipality' END), ''), 'total') AS level,
       zona_desc, grupo_desc, cluster_kmeans, municipio_sk, count(*) AS people, coalesce(sum(es_pobre_ipm), 0)::BIGINT AS poor,
       round(sum(ipm_score::DECIMAL(18, 8))::DOUBLE / count(ipm_score) + 1e-9, 2) AS avg_score,
       ((coalesce(sum(es_pobre_ipm), 0)::HUGEINT * 20000 + count(*)) // (2 * count(*)))::BIGINT / 100.0 AS rate
FROM cur LEFT JOIN dim_clasificacion USING (clasificacion_sk) LEFT JOIN dim_zona USING (zona_sk)
GROUP BY CUBE (zona_desc, grupo_desc, cluster_kmeans, municipio_sk)

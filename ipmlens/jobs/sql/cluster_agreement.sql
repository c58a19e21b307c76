-- Majority official group and purity per stored segment.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), c AS (SELECT cluster_kmeans AS cluster, grupo_desc, count(*) AS n FROM m WHERE cluster_kmeans IS NOT NULL GROUP BY ALL)
SELECT cluster, sum(n)::BIGINT AS people, arg_min(grupo_desc, (-n, grupo_desc)) AS majority_group, CASE WHEN (sum(n)) = 0 OR (max(n)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (max(n))::HUGEINT + (sum(n))) // (2 * (sum(n))))::BIGINT / 100.0 END AS purity FROM c GROUP BY cluster

-- Records per official group and subclass, unresolved keys as a null pair.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT cl.grupo_desc, cl.clasificacion_desc, count(*)::BIGINT AS people
FROM cur c LEFT JOIN dim_clasificacion cl USING (clasificacion_sk) GROUP BY ALL

-- Mean of each valid flag per stored segment (3 dp).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), u AS (FROM (SELECT cluster_kmeans, I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15 FROM m WHERE cluster_kmeans IS NOT NULL)
  UNPIVOT INCLUDE NULLS (v FOR codigo IN (I1, I2, I3, I4, I5, I6, I7, I8, I9, I10, I11, I12, I13, I14, I15)))
SELECT cluster_kmeans AS cluster, codigo, round(avg(CASE WHEN v IN (0, 1) THEN v END)::VARCHAR::DECIMAL(38,12), 3)::DOUBLE AS mean FROM u GROUP BY ALL

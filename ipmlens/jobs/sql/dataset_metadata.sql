-- Records, distinct municipality names, year range and indicator count.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), t AS (SELECT DISTINCT tiempo_sk, anio FROM dim_tiempo), r AS (SELECT m.*, t.anio FROM m LEFT JOIN t USING (tiempo_sk))
SELECT count(*)::BIGINT AS records, count(DISTINCT nom_municipio)::BIGINT AS municipalities, min(anio)::INTEGER AS first_year,
  max(anio)::INTEGER AS last_year, (SELECT count(*) FROM cat_indicadores)::BIGINT AS indicators FROM r

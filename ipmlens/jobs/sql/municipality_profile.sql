-- Per municipality: people, poor, rate (1 dp), mean score, main zone and majority group (ties to the smaller label).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), g AS (SELECT municipio_sk, any_value(nom_municipio) AS nom_municipio, any_value(nom_departamento) AS nom_departamento,
  count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score FROM m GROUP BY municipio_sk),
zn AS (SELECT municipio_sk, arg_min(zona_desc, (-n, zona_desc)) AS main_zone FROM (SELECT municipio_sk, zona_desc, count(*) AS n FROM m GROUP BY ALL) GROUP BY municipio_sk),
gr AS (SELECT municipio_sk, arg_min(grupo_desc, (-n, grupo_desc)) AS majority_group FROM (SELECT municipio_sk, grupo_desc, count(*) AS n FROM m GROUP BY ALL) GROUP BY municipio_sk)
SELECT g.municipio_sk, g.nom_municipio, g.nom_departamento, g.people, g.poor, CASE WHEN (g.people) = 0 OR (g.poor) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (g.poor)::HUGEINT + (g.people)) // (2 * (g.people)))::BIGINT / 10.0 END AS rate, g.avg_score, zn.main_zone, gr.majority_group
FROM g JOIN zn USING (municipio_sk) JOIN gr USING (municipio_sk)

-- People, mean score and rate (1 dp) per zone type, with the rural-minus-urban gap.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), m AS (SELECT c.*, p.sexo, p.edad, p.alfabetismo, p.nivel_educativo, p.cotiza_pension, p.actividad_economica, mu.nom_municipio, mu.nom_departamento, mu.longitud, mu.latitud, cl.grupo_desc, cl.clasificacion_desc, cl.grupo_cod, z.zona_desc, z.tipo FROM cur c JOIN dim_persona p USING (persona_sk) JOIN dim_municipio mu USING (municipio_sk) JOIN dim_clasificacion cl USING (clasificacion_sk) JOIN dim_zona z USING (zona_sk)), z AS (SELECT tipo, count(*)::BIGINT AS people, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 10 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 10.0 END AS rate FROM m WHERE tipo IN ('Urbano', 'Rural') GROUP BY tipo)
SELECT *, round(max(rate) FILTER (WHERE tipo = 'Rural') OVER () - max(rate) FILTER (WHERE tipo = 'Urbano') OVER (), 1) AS rate_gap FROM z

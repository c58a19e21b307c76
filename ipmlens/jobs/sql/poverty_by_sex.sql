-- Profile per normalised sex (trimmed, capital first letter), unmatched persons as null.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), r AS (SELECT c.*, CASE WHEN trim(p.sexo) <> '' THEN upper(substr(trim(p.sexo), 1, 1)) || lower(substr(trim(p.sexo), 2)) END AS sx FROM cur c LEFT JOIN dim_persona p USING (persona_sk))
SELECT sx AS sexo, count(*)::BIGINT AS people, sum(es_pobre_ipm)::BIGINT AS poor, round(avg(ipm_score)::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS avg_score, CASE WHEN (count(*)) = 0 OR (sum(es_pobre_ipm)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (sum(es_pobre_ipm))::HUGEINT + (count(*))) // (2 * (count(*))))::BIGINT / 100.0 END AS rate FROM r GROUP BY sx

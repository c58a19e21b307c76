-- Distinct changes and persons per UTC day and normalised change type.
WITH f AS (SELECT DISTINCT novedad_id, persona_sk, upper(trim(tipo_novedad)) AS tipo_novedad, fecha_novedad FROM novedades_persona)
SELECT (fecha_novedad AT TIME ZONE 'UTC')::DATE AS day, tipo_novedad, count(DISTINCT novedad_id)::BIGINT AS changes, count(DISTINCT persona_sk)::BIGINT AS persons
FROM f GROUP BY ALL

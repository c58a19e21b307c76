-- The target after applying every load day: latest delivery per record and the UTC day that wrote it.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT *, (fecha_carga AT TIME ZONE 'UTC')::DATE AS load_day FROM cur

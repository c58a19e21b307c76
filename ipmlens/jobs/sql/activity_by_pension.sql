-- Records per activity and pension status, nulls kept.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT p.actividad_economica, p.cotiza_pension, count(*)::BIGINT AS people
FROM cur c LEFT JOIN dim_persona p USING (persona_sk) GROUP BY ALL

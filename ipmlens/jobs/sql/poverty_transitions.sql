-- Moves between consecutive surveys of a person, by years and poverty state.
WITH cur AS (SELECT * FROM fact_caracteristicas QUALIFY row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) = 1),
known AS (SELECT persona_sk, persona_fact_sk, fecha_encuesta, year(fecha_encuesta)::INT AS y, es_pobre_ipm AS p FROM cur WHERE es_pobre_ipm IN (0, 1)),
steps AS (SELECT y AS from_year, lead(y) OVER w AS to_year, p AS from_poor, lead(p) OVER w AS to_poor FROM known
          WINDOW w AS (PARTITION BY persona_sk ORDER BY fecha_encuesta, persona_fact_sk)),
counts AS (SELECT from_year, to_year, from_poor, to_poor, count(*) AS moves FROM steps WHERE to_year IS NOT NULL GROUP BY ALL)
SELECT from_year, to_year, from_poor, to_poor, moves, ((moves::HUGEINT * 20000 + total) // (2 * total))::BIGINT / 100.0 AS share FROM (
  SELECT *, (sum(moves) OVER (PARTITION BY from_year, to_year, from_poor))::BIGINT AS total FROM counts) AS t

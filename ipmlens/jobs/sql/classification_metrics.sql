-- Accuracy and support-weighted precision, recall and F1 of the rule 'at least 5 flags'.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1), u AS (SELECT * FROM cur WHERE I1 IN (0,1) AND I2 IN (0,1) AND I3 IN (0,1) AND I4 IN (0,1) AND I5 IN (0,1) AND I6 IN (0,1) AND I7 IN (0,1) AND I8 IN (0,1) AND I9 IN (0,1) AND I10 IN (0,1) AND I11 IN (0,1) AND I12 IN (0,1) AND I13 IN (0,1) AND I14 IN (0,1) AND I15 IN (0,1)), p AS (SELECT es_pobre_ipm AS label, CASE WHEN (I1 + I2 + I3 + I4 + I5 + I6 + I7 + I8 + I9 + I10 + I11 + I12 + I13 + I14 + I15) >= 5 THEN 1 ELSE 0 END AS prediction FROM u WHERE es_pobre_ipm IS NOT NULL),
c AS (SELECT label AS c, count(*) AS actual, count(*) FILTER (WHERE prediction = label) AS tp FROM p GROUP BY label),
q AS (SELECT prediction AS c, count(*) AS predicted FROM p GROUP BY prediction),
k AS (SELECT c.actual, c.tp, coalesce(c.tp / q.predicted, 0) AS pr, c.tp / c.actual AS re FROM c LEFT JOIN q USING (c)),
f AS (SELECT *, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM k)
SELECT ((20000 * sum(tp)::HUGEINT + sum(actual)::HUGEINT) // (2 * sum(actual)::HUGEINT))::BIGINT / 100.0 AS accuracy,
  round(round(sum(pr * actual) / sum(actual) * 100, 10)::DECIMAL(20,10), 2)::DOUBLE AS precision,
  ((20000 * sum(tp)::HUGEINT + sum(actual)::HUGEINT) // (2 * sum(actual)::HUGEINT))::BIGINT / 100.0 AS recall,
  round(round(sum(f1 * actual) / sum(actual) * 100, 10)::DECIMAL(20,10), 2)::DOUBLE AS f1 FROM f

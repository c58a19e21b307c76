-- Per survey month: distinct deliveries, late ones (past 60 days after the next month starts) and the longest delay.
WITH d AS (SELECT DISTINCT persona_fact_sk, fecha_carga, fecha_encuesta FROM fact_caracteristicas),
x AS (SELECT (year(fecha_encuesta AT TIME ZONE 'UTC') * 100 + month(fecha_encuesta AT TIME ZONE 'UTC'))::INTEGER AS month,
  fecha_carga > (date_trunc('month', fecha_encuesta AT TIME ZONE 'UTC') + INTERVAL 1 MONTH + INTERVAL 60 DAY) AT TIME ZONE 'UTC' AS late,
  (epoch_us(fecha_carga) - epoch_us(fecha_encuesta)) / 86400000000.0 AS delay FROM d)
SELECT month, count(*)::BIGINT AS deliveries, count(*) FILTER (WHERE late)::BIGINT AS late,
  ((20000 * count(*) FILTER (WHERE late)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT / 100.0 AS late_pct, max(delay) AS max_delay_days
FROM x GROUP BY month

-- Municipal poverty rates shrunk towards the department's by empirical Bayes.
WITH cur AS (SELECT * FROM fact_caracteristicas QUALIFY row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) = 1),
c AS (SELECT municipio_sk, cod_departamento, count(*) AS n, avg(es_pobre_ipm) AS r FROM cur JOIN dim_municipio USING (municipio_sk) WHERE es_pobre_ipm IN (0, 1) GROUP BY ALL),
m AS (SELECT cod_departamento, sum(n * r) / sum(n) AS m, sum(n) / count(*) AS per_place FROM c GROUP BY ALL),
a AS (SELECT cod_departamento, any_value(m) AS m, greatest(0, sum(n * power(r - m, 2)) / sum(n) - any_value(m * (1 - m) / per_place)) AS a FROM c JOIN m USING (cod_departamento) GROUP BY ALL),
w AS (SELECT *, CASE WHEN a > 0 THEN a / (a + m * (1 - m) / n) ELSE 0 END AS weight FROM c JOIN a USING (cod_departamento))
SELECT municipio_sk, n AS people, 100 * r AS rate, 100 * m AS department_rate, weight, 100 * (m + weight * (r - m)) AS smoothed_rate FROM w

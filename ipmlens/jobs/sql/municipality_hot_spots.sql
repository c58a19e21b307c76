-- Local Moran's I of municipal poverty rates over the five nearest places, by comparing all of them.
WITH cur AS (SELECT * FROM fact_caracteristicas QUALIFY row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) = 1),
r AS (SELECT municipio_sk, avg(es_pobre_ipm) * 100 AS rate FROM cur WHERE es_pobre_ipm IN (0, 1) GROUP BY ALL),
p AS (SELECT municipio_sk, rate, radians(latitud) AS la, radians(longitud) AS lo FROM r JOIN dim_municipio USING (municipio_sk)
  WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND trim(nom_municipio) <> 'Pendiente DIVIPOLA'),
s AS (SELECT *, (rate - avg(rate) OVER ()) / nullif(stddev_pop(rate) OVER (), 0) AS z, avg(rate) OVER () AS m FROM p),
near AS (SELECT a.municipio_sk, b.rate, b.z FROM s a JOIN s b ON a.municipio_sk <> b.municipio_sk
  QUALIFY row_number() OVER (PARTITION BY a.municipio_sk ORDER BY power(sin((a.la - b.la) / 2), 2) + cos(a.la) * cos(b.la) * power(sin((a.lo - b.lo) / 2), 2), b.municipio_sk) <= 5),
around AS (SELECT municipio_sk, avg(rate) AS neighbour_rate, avg(z) AS nz FROM near GROUP BY ALL)
SELECT municipio_sk, rate, neighbour_rate, z * nz AS local_moran, avg(z * nz) OVER () AS moran,
  CASE WHEN rate > m THEN 'high' ELSE 'low' END || '-' || CASE WHEN neighbour_rate > m THEN 'high' ELSE 'low' END AS pattern
FROM s LEFT JOIN around USING (municipio_sk)

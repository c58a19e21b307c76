-- Age band from edad and a poor / not-poor label per current record.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1)
SELECT c.persona_fact_sk, p.edad,
  CASE WHEN p.edad BETWEEN 0 AND 5 THEN '0-5' WHEN p.edad BETWEEN 6 AND 12 THEN '6-12' WHEN p.edad BETWEEN 13 AND 17 THEN '13-17'
       WHEN p.edad BETWEEN 18 AND 28 THEN '18-28' WHEN p.edad BETWEEN 29 AND 59 THEN '29-59' WHEN p.edad BETWEEN 60 AND 120 THEN '60+' END AS age_band,
  CASE c.es_pobre_ipm WHEN 1 THEN 'Pobre' WHEN 0 THEN 'No pobre' END AS estado_pobreza
FROM cur c LEFT JOIN dim_persona p USING (persona_sk)

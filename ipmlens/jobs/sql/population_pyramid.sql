-- Persons by normalised sex and age band.
WITH p AS (SELECT upper(substr(trim(sexo), 1, 1)) || lower(substr(trim(sexo), 2)) AS sexo,
  CASE WHEN edad BETWEEN 0 AND 5 THEN '0-5' WHEN edad BETWEEN 6 AND 12 THEN '6-12' WHEN edad BETWEEN 13 AND 17 THEN '13-17'
       WHEN edad BETWEEN 18 AND 28 THEN '18-28' WHEN edad BETWEEN 29 AND 59 THEN '29-59' WHEN edad BETWEEN 60 AND 120 THEN '60+' END AS age_band
  FROM dim_persona)
SELECT sexo, age_band, count(*)::BIGINT AS people FROM p WHERE sexo IS NOT NULL AND sexo <> '' AND age_band IS NOT NULL GROUP BY ALL

-- Nearest place of the same department by edit distance, for every clean name of the extract.
WITH n AS (SELECT cod_departamento, upper(nfc_normalize(trim(regexp_replace(nom_municipio, '\s+', ' ', 'g')))) AS nom_municipio, num_ficha, cod_mpio FROM registro_plano),
per AS (SELECT cod_departamento, nom_municipio, num_ficha, max(CASE WHEN cod_mpio IS NULL OR cod_mpio NOT IN (SELECT cod_mpio FROM dim_municipio) THEN 1 ELSE 0 END) AS u FROM n GROUP BY ALL),
names AS (SELECT cod_departamento, nom_municipio, count(*) AS records, sum(u)::BIGINT AS uncoded FROM per GROUP BY ALL),
places AS (SELECT DISTINCT cod_departamento, strip_accents(upper(nfc_normalize(trim(regexp_replace(nom_municipio, '\s+', ' ', 'g'))))) AS place, cod_mpio
  FROM dim_municipio WHERE upper(trim(nom_municipio)) <> 'PENDIENTE DIVIPOLA'),
pairs AS (SELECT names.*, levenshtein(strip_accents(nom_municipio), place) AS d, places.cod_mpio FROM names LEFT JOIN places USING (cod_departamento)),
near AS (SELECT * FROM pairs QUALIFY d IS NULL OR d = min(d) OVER (PARTITION BY cod_departamento, nom_municipio)),
agg AS (SELECT cod_departamento, nom_municipio, any_value(records) AS records, any_value(uncoded) AS uncoded, min(d)::INT AS distance, count(DISTINCT cod_mpio) AS codes, min(cod_mpio) AS code FROM near GROUP BY ALL)
SELECT cod_departamento, nom_municipio, records, uncoded, distance,
  CASE WHEN distance IS NULL OR codes <> 1 OR distance * 5 > length(nom_municipio) THEN 'open' WHEN distance = 0 THEN 'exact' ELSE 'corrected' END AS status,
  CASE WHEN codes = 1 AND distance * 5 <= length(nom_municipio) THEN code END AS cod_mpio
FROM agg

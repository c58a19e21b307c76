-- Current extract rows with a 12-digit id, normalised and decoded through the code book.
WITH cur AS (SELECT * FROM registro_plano QUALIFY row_number() OVER (PARTITION BY num_ficha ORDER BY fecha_extraccion DESC) = 1),
v AS (SELECT * FROM cur WHERE regexp_full_match(num_ficha, '[0-9]{12}')),
book AS (SELECT DISTINCT variable, codigo, CASE WHEN trim(descripcion) <> 'No informa' THEN trim(descripcion) END AS d FROM diccionario_codigos),
c AS (SELECT v.*, upper(nfc_normalize(trim(regexp_replace(nom_municipio, '\s+', ' ', 'g')))) AS nom,
  CASE WHEN regexp_full_match(replace(upper(trim(clasificacion)), '-', ''), '[A-D][1-9]') THEN replace(upper(trim(clasificacion)), '-', '') END AS cls FROM v)
SELECT num_ficha, cod_mpio, nom AS nom_municipio, bz.d AS zona, substr(cls, 1, 1) AS grupo, cls AS clasificacion, bs.d AS sexo,
  CASE WHEN edad BETWEEN 0 AND 120 THEN edad END AS edad, ba.d AS alfabetismo, bn.d AS nivel_educativo, bc.d AS cotiza_pension, bt.d AS actividad_economica,
  anio, mes, CASE WHEN I1 IN (0, 1) THEN I1 END AS I1, CASE WHEN I2 IN (0, 1) THEN I2 END AS I2, CASE WHEN I3 IN (0, 1) THEN I3 END AS I3, CASE WHEN I4 IN (0, 1) THEN I4 END AS I4, CASE WHEN I5 IN (0, 1) THEN I5 END AS I5, CASE WHEN I6 IN (0, 1) THEN I6 END AS I6, CASE WHEN I7 IN (0, 1) THEN I7 END AS I7, CASE WHEN I8 IN (0, 1) THEN I8 END AS I8, CASE WHEN I9 IN (0, 1) THEN I9 END AS I9, CASE WHEN I10 IN (0, 1) THEN I10 END AS I10, CASE WHEN I11 IN (0, 1) THEN I11 END AS I11, CASE WHEN I12 IN (0, 1) THEN I12 END AS I12, CASE WHEN I13 IN (0, 1) THEN I13 END AS I13, CASE WHEN I14 IN (0, 1) THEN I14 END AS I14, CASE WHEN I15 IN (0, 1) THEN I15 END AS I15,  CASE WHEN ipm_score BETWEEN 0 AND 15 THEN ipm_score END AS ipm_score, es_pobre_ipm
FROM c
LEFT JOIN book bz ON bz.variable = 'zona' AND bz.codigo = c.zona_cod
LEFT JOIN book bs ON bs.variable = 'sexo' AND bs.codigo = c.sexo_cod
LEFT JOIN book ba ON ba.variable = 'alfabetismo' AND ba.codigo = c.alfabetismo_cod
LEFT JOIN book bn ON bn.variable = 'nivel_educativo' AND bn.codigo = c.nivel_educativo_cod
LEFT JOIN book bc ON bc.variable = 'cotiza_pension' AND bc.codigo = c.cotiza_pension_cod
LEFT JOIN book bt ON bt.variable = 'actividad_economica' AND bt.codigo = c.actividad_cod

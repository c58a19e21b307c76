-- Rows written per table when the clean current extract is split into a star.
WITH cur AS (SELECT * FROM registro_plano QUALIFY row_number() OVER (PARTITION BY num_ficha ORDER BY fecha_extraccion DESC) = 1),
v AS (SELECT * FROM cur WHERE regexp_full_match(num_ficha, '[0-9]{12}')),
book AS (SELECT DISTINCT variable, codigo, CASE WHEN trim(descripcion) <> 'No informa' THEN trim(descripcion) END AS d FROM diccionario_codigos),
c AS (SELECT v.*, bz.d AS zona,
  CASE WHEN regexp_full_match(replace(upper(trim(clasificacion)), '-', ''), '[A-D][1-9]') THEN replace(upper(trim(clasificacion)), '-', '') END AS cls
  FROM v LEFT JOIN book bz ON bz.variable = 'zona' AND bz.codigo = v.zona_cod)
SELECT 'municipio' AS table_name, count(DISTINCT cod_mpio)::BIGINT AS rows FROM c
UNION ALL SELECT 'clasificacion', count(DISTINCT cls)::BIGINT FROM c
UNION ALL SELECT 'zona', count(DISTINCT zona)::BIGINT FROM c
UNION ALL SELECT 'tiempo', count(DISTINCT anio * 100 + mes)::BIGINT FROM c
UNION ALL SELECT 'persona', count(*)::BIGINT FROM c
UNION ALL SELECT 'fact', count(*)::BIGINT FROM c

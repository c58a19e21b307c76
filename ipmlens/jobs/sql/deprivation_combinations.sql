-- Sets of two or more indicators, as bit masks, that at least 5% of the usable records share.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY persona_fact_sk ORDER BY fecha_carga DESC) AS rn FROM fact_caracteristicas) WHERE rn = 1),
patterns AS (SELECT (I1::BIGINT * 1 + I2::BIGINT * 2 + I3::BIGINT * 4 + I4::BIGINT * 8 + I5::BIGINT * 16 + I6::BIGINT * 32 + I7::BIGINT * 64 + I8::BIGINT * 128 + I9::BIGINT * 256 + I10::BIGINT * 512 + I11::BIGINT * 1024 + I12::BIGINT * 2048 + I13::BIGINT * 4096 + I14::BIGINT * 8192 + I15::BIGINT * 16384) AS mask, count(*) AS w
             FROM cur WHERE I1 IN (0, 1) AND I2 IN (0, 1) AND I3 IN (0, 1) AND I4 IN (0, 1) AND I5 IN (0, 1) AND I6 IN (0, 1) AND I7 IN (0, 1) AND I8 IN (0, 1) AND I9 IN (0, 1) AND I10 IN (0, 1) AND I11 IN (0, 1) AND I12 IN (0, 1) AND I13 IN (0, 1) AND I14 IN (0, 1) AND I15 IN (0, 1) GROUP BY ALL),
n AS (SELECT sum(w)::BIGINT AS n FROM patterns),
single AS (SELECT j, sum(w) / any_value(n) AS share FROM patterns, n, range(1, 16) AS r(j) WHERE mask & (1 << (j - 1)) > 0 GROUP BY j),
sets AS (SELECT s, sum(w)::BIGINT AS people FROM range(1, 32768) AS r(s), patterns WHERE mask & s = s AND bit_count(s) > 1 GROUP BY s)
SELECT string_agg('I' || j, '+' ORDER BY j) AS combination, count(*)::INTEGER AS size, people,
       ((20000 * people::HUGEINT + n) // (2 * n))::BIGINT / 100.0 AS support, people / n / product(share) AS lift
FROM sets, n, single WHERE people * 20 >= n AND s & (1 << (j - 1)) > 0 GROUP BY s, people, n

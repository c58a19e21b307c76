-- Ten-year age bins 0..110 (120 in the last bin) with shares, empty bins as 0.
WITH b AS (SELECT range::INTEGER AS bin_start FROM range(0, 120, 10)),
p AS (SELECT least(edad // 10 * 10, 110)::INTEGER AS bin_start FROM dim_persona WHERE edad BETWEEN 0 AND 120),
c AS (SELECT bin_start, count(*) AS n FROM p GROUP BY bin_start)
SELECT b.bin_start, coalesce(c.n, 0)::BIGINT AS people, CASE WHEN ((SELECT count(*) FROM p)) = 0 OR (coalesce(c.n, 0)) IS NULL THEN NULL ELSE ((2 * 100 * 100 * (coalesce(c.n, 0))::HUGEINT + ((SELECT count(*) FROM p))) // (2 * ((SELECT count(*) FROM p))))::BIGINT / 100.0 END AS share FROM b LEFT JOIN c USING (bin_start)

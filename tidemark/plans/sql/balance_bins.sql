-- First m records per bin by record_id, m being the smallest bin.
WITH s AS (SELECT record_id, TRY_CAST(trim(compound) AS DOUBLE) AS c FROM scored_comments),
f AS (SELECT record_id, CASE WHEN c <= -0.333 THEN -1 WHEN c < 0.333 THEN 0 ELSE 1 END::INTEGER AS bin
      FROM s WHERE c IS NOT NULL AND isfinite(c)),
r AS (SELECT *, row_number() OVER (PARTITION BY bin ORDER BY record_id) AS rn FROM f),
m AS (SELECT min(n) AS m FROM (SELECT bin, COUNT(*) AS n FROM f GROUP BY bin))
SELECT record_id, bin FROM r, m WHERE rn <= m.m

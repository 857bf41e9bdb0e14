-- Records per (bin, label) over finite parsed compounds.
WITH s AS (SELECT TRY_CAST(trim(compound) AS DOUBLE) AS c FROM scored_comments),
f AS (SELECT c FROM s WHERE c IS NOT NULL AND isfinite(c))
SELECT CASE WHEN c <= -0.333 THEN -1 WHEN c < 0.333 THEN 0 ELSE 1 END::INTEGER AS bin,
       CASE WHEN c >= -1 AND c <= -0.5 THEN 0 WHEN c > 0.5 AND c <= 1 THEN 1 ELSE 2 END::INTEGER AS label,
       COUNT(*)::BIGINT AS n
FROM f GROUP BY 1, 2

-- Classifier label code of each record's parsed compound score.
WITH s AS (SELECT record_id, TRY_CAST(trim(compound) AS DOUBLE) AS compound FROM scored_comments)
SELECT record_id, compound,
  CASE WHEN compound >= -1 AND compound <= -0.5 AND NOT isnan(compound) THEN 0
       WHEN compound > 0.5 AND compound <= 1 AND NOT isnan(compound) THEN 1 ELSE 2 END::INTEGER AS label
FROM s

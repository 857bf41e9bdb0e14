-- Prepare-job bin of each record's parsed compound score.
WITH s AS (SELECT record_id, TRY_CAST(trim(compound) AS DOUBLE) AS compound FROM scored_comments)
SELECT record_id, compound,
  CASE WHEN compound IS NULL OR isnan(compound) THEN NULL
       WHEN compound <= -0.333 THEN -1 WHEN compound < 0.333 THEN 0 ELSE 1 END::INTEGER AS bin
FROM s

-- Class name of each record's parsed compound score; none outside [-1, 1].
WITH s AS (SELECT record_id, TRY_CAST(trim(compound) AS DOUBLE) AS compound FROM scored_comments)
SELECT record_id, compound,
  CASE WHEN isnan(compound) THEN NULL
       WHEN compound >= -1 AND compound <= -0.5 THEN 'Negative'
       WHEN compound > -0.5 AND compound <= 0.5 THEN 'Neutral'
       WHEN compound > 0.5 AND compound <= 1 THEN 'Positive' END AS "class"
FROM s

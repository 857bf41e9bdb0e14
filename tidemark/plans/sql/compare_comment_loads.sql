-- Each comment of two loads: added, removed, edited or the same.
WITH loads AS (
  SELECT *, 'old' AS load FROM forum_comments WHERE NOT edited AND ingested_at < TIMESTAMPTZ '2021-03-15 00:00:00+00'
  UNION ALL
  SELECT *, 'new' AS load FROM forum_comments WHERE ingested_at >= TIMESTAMPTZ '2021-01-18 00:00:00+00'
), latest AS (
  SELECT *, count(*) OVER (PARTITION BY load, comment_id) AS n FROM loads
  QUALIFY row_number() OVER (PARTITION BY load, comment_id ORDER BY ingested_at DESC, body DESC NULLS LAST,
                             gildings DESC NULLS LAST, subreddit DESC NULLS LAST) = 1
)
SELECT comment_id,
  CASE WHEN o.load IS NULL THEN 'added' WHEN n.load IS NULL THEN 'removed'
       WHEN o.body IS NOT DISTINCT FROM n.body AND o.gildings IS NOT DISTINCT FROM n.gildings
        AND o.subreddit IS NOT DISTINCT FROM n.subreddit THEN 'same' ELSE 'edited' END AS change,
  coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows, o.body AS old_body, n.body AS new_body
FROM (SELECT * FROM latest WHERE load = 'old') o FULL JOIN (SELECT * FROM latest WHERE load = 'new') n USING (comment_id)

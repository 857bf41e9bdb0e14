-- Validated raw comments with normalised forum name and UTC day.
SELECT comment_id, link_id, parent_id, author, lower(regexp_replace(subreddit, '^\s+|\s+$', '', 'g')) AS subreddit,
  created_utc, ingested_at, score, edited, gildings, body, CAST(make_timestamp(epoch_us(created_utc)) AS DATE) AS day
FROM forum_comments
WHERE comment_id IS NOT NULL AND link_id IS NOT NULL AND created_utc IS NOT NULL
  AND ingested_at IS NOT NULL AND body IS NOT NULL

-- Latest version of each comment and its number of versions.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id
              ORDER BY ingested_at DESC NULLS LAST, body COLLATE C DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY comment_id) AS versions
  FROM forum_comments
)
SELECT comment_id, link_id, parent_id, author, subreddit, created_utc, ingested_at, score, edited, gildings, body,
  versions::BIGINT AS versions
FROM r WHERE rn = 1

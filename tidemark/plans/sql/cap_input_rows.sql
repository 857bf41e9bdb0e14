-- First 510000 raw rows in file order.
SELECT comment_id, ingested_at, body FROM forum_comments
ORDER BY ingested_at ASC NULLS FIRST, comment_id ASC NULLS FIRST, body COLLATE C ASC NULLS FIRST
LIMIT 510000

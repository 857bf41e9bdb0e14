-- Root and depth of each comment, found from the roots downwards; what is never reached is in a loop.
WITH RECURSIVE parents AS (
  SELECT comment_id, parent_id FROM forum_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC, parent_id DESC NULLS LAST) = 1
), reached AS (
  SELECT comment_id, comment_id AS root_id, 0::BIGINT AS depth, parent_id IS NULL AS complete FROM parents
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM parents)
  UNION ALL
  SELECT p.comment_id, r.root_id, r.depth + 1, r.complete FROM parents p JOIN reached r ON p.parent_id = r.comment_id
)
SELECT comment_id, root_id, depth, complete FROM parents LEFT JOIN reached USING (comment_id)

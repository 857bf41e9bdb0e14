-- Plain lexicon valence sum and compound of each long-enough comment.
WITH src AS (
  SELECT row_number() OVER () AS rk, comment_id, body FROM forum_comments
  WHERE body IS NOT NULL AND length(body) >= 16
), toks AS (
  SELECT rk, regexp_replace(translate(unnest(regexp_split_to_array(body, '[\t\n\x0B\f\r\x{85}\p{Z}]+')),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS t
  FROM src
), agg AS (
  SELECT k.rk, COUNT(*) AS tokens, COUNT(x.valence) AS hits, coalesce(sum(x.valence::DECIMAL(4,1)), 0) AS s
  FROM toks k LEFT JOIN sentiment_lexicon x ON x.token = k.t WHERE k.t <> '' GROUP BY k.rk
)
SELECT src.comment_id, coalesce(agg.tokens, 0)::BIGINT AS tokens, coalesce(agg.hits, 0)::BIGINT AS hits,
  coalesce(agg.s, 0)::DECIMAL(18,1) AS valence_sum,
  round((coalesce(agg.s, 0)::DOUBLE / sqrt(coalesce(agg.s, 0)::DOUBLE * coalesce(agg.s, 0)::DOUBLE + 15))::VARCHAR::DECIMAL(38,18), 4)::DOUBLE AS compound
FROM src LEFT JOIN agg USING (rk)

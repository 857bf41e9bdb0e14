-- Comments holding each lexicon token, and its occurrences.
WITH src AS (SELECT row_number() OVER () AS rk, body FROM forum_comments WHERE body IS NOT NULL),
toks AS (
  SELECT rk, regexp_replace(translate(unnest(regexp_split_to_array(body, '[\t\n\x0B\f\r\x{85}\p{Z}]+')),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS t
  FROM src
)
SELECT t AS token, COUNT(DISTINCT rk)::BIGINT AS comments, COUNT(*)::BIGINT AS occurrences
FROM toks WHERE t IN (SELECT token FROM sentiment_lexicon) GROUP BY t

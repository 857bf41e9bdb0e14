-- Neighbouring words with a log-likelihood ratio that chance seldom gives.
WITH toks AS (
  SELECT rk, i, regexp_replace(translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS t
  FROM (
    SELECT rk, unnest(parts) AS t, generate_subscripts(parts, 1) AS i
    FROM (SELECT row_number() OVER () AS rk, regexp_split_to_array(body, '[\t\n\x0B\f\r\x{85}\p{Z}]+') AS parts
          FROM forum_comments WHERE body IS NOT NULL)
  )
), places AS (
  SELECT t AS first, lead(t) OVER (PARTITION BY rk ORDER BY i) AS second FROM toks WHERE t <> ''
), pairs AS (
  SELECT first, second, count(*) AS n FROM places WHERE second IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT first, second, n, (sum(n) OVER (PARTITION BY first))::DOUBLE AS a,
         (sum(n) OVER (PARTITION BY second))::DOUBLE AS b, (sum(n) OVER ())::DOUBLE AS total
  FROM pairs
), tables AS (
  SELECT first, second, n, a * b / total AS chance,
    unnest([n, a - n, b - n, total - a - b + n]) AS observed,
    unnest([a * b / total, a * (total - b) / total, (total - a) * b / total, (total - a) * (total - b) / total]) AS expected
  FROM counts
)
SELECT first, second, n, 2 * sum(CASE WHEN observed > 0 THEN observed * ln(observed / expected) ELSE 0 END) AS llr
FROM tables GROUP BY first, second, n, chance HAVING n > chance AND llr >= 10.83

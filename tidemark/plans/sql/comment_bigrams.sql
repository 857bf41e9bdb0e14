-- Adjacent token pairs of each comment.
WITH s AS (
  SELECT *, TRY_CAST(trim(compound) AS DOUBLE) AS c FROM scored_comments
), ok AS (
  SELECT record_id, c, body FROM s
  WHERE extra IS NULL AND bin IS NOT NULL
    AND NOT coalesce(body = 'body' AND gildings = 'gildings' AND subreddit = 'subreddit' AND neg = 'neg'
             AND neu = 'neu' AND pos = 'pos' AND compound = 'compound' AND bin = 'bin', false)
    AND starts_with(gildings, '{') AND body IS NOT NULL
    AND c IS NOT NULL AND isfinite(c)
), lab AS (
  SELECT record_id,
    CASE WHEN c >= -1 AND c <= -0.5 THEN 0 WHEN c > 0.5 AND c <= 1 THEN 1 ELSE 2 END::INTEGER AS label,
    array_to_string(list_filter(string_split(rtrim(regexp_replace(body, '[^A-Za-z0-9 ]', '', 'g'), ' '), ' '),
                                lambda t: length(t) <= 15), ' ') AS comment
  FROM ok
), train AS (
  SELECT record_id, label, comment FROM lab WHERE label <> 2 AND length(comment) > 10
), tok AS (
  SELECT record_id, label,
    CASE WHEN rtrim(lower(comment), ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(lower(comment), ' '), ' ') END AS tokens
  FROM train
)
SELECT record_id, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS bigrams FROM tok

-- Scored records dropped by the classify job, counted by the first reason that applies.
WITH s AS (
  SELECT *, TRY_CAST(trim(compound) AS DOUBLE) AS c,
    array_to_string(list_filter(string_split(rtrim(regexp_replace(body, '[^A-Za-z0-9 ]', '', 'g'), ' '), ' '),
                                lambda t: length(t) <= 15), ' ') AS comment
  FROM scored_comments
), r AS (
  SELECT CASE
    WHEN extra IS NOT NULL THEN 'nine_fields'
    WHEN bin IS NULL THEN 'seven_fields'
    WHEN coalesce(body = 'body' AND gildings = 'gildings' AND subreddit = 'subreddit' AND neg = 'neg'
                  AND neu = 'neu' AND pos = 'pos' AND compound = 'compound' AND bin = 'bin', false) THEN 'header_copy'
    WHEN NOT coalesce(starts_with(gildings, '{'), false) THEN 'bad_gildings'
    WHEN body IS NULL THEN 'null_body'
    WHEN c IS NULL OR NOT isfinite(c) THEN 'bad_compound'
    WHEN NOT (c >= -1 AND c <= -0.5) AND NOT (c > 0.5 AND c <= 1) THEN 'neutral_label'
    WHEN length(comment) <= 10 THEN 'short_comment'
  END AS reason FROM s
)
SELECT reason, COUNT(*)::BIGINT AS records FROM r WHERE reason IS NOT NULL GROUP BY reason

WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failed AS (
    SELECT t.part,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            t.doc_id > min(t.doc_id) OVER (PARTITION BY text)] AS fails,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM texts t LEFT JOIN labels l USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, step, ascii(filter_order[step]) - 64 AS own,
           [ascii(x) - 64 FOR x IN string_split(filter_order[:step - 1], '') IF x <> ''] AS before
    FROM orders, range(1, 6) s(step)
), grouped AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE toxic) AS toxic
    FROM failed GROUP BY ALL
), judged AS (
    SELECT *, fails[own] AS hit, len([x FOR x IN before IF fails[x]]) > 0 AS gone,
           len([x FOR x IN fails IF x]) = 1 AS alone
    FROM grouped, steps
), counted AS (
    SELECT part, filter_order, step, own,
           sum(n) FILTER (WHERE NOT gone AND NOT hit) AS kept,
           sum(n) FILTER (WHERE NOT gone AND hit) AS removed,
           sum(n) FILTER (WHERE gone AND hit) AS redundant,
           sum(n) FILTER (WHERE hit AND alone) AS unique_fails,
           sum(good) FILTER (WHERE NOT gone AND hit) AS good_lost,
           sum(toxic) FILTER (WHERE NOT gone AND hit) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step,
       coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::BIGINT AS shapley
FROM counted

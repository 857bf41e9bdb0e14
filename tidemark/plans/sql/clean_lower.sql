-- Stripped bodies in lower case.
SELECT record_id, lower(regexp_replace(body, '[^A-Za-z0-9 ]', '', 'g')) AS cleaned
FROM scored_comments WHERE body IS NOT NULL

-- Bodies with everything but ASCII letters, digits and the space deleted.
SELECT record_id, regexp_replace(body, '[^A-Za-z0-9 ]', '', 'g') AS cleaned
FROM scored_comments WHERE body IS NOT NULL

-- Non-open rows with a finite price.
WITH s AS (SELECT file_id, line_no, TRY_CAST(trim(price_text) AS DOUBLE) AS price, event
           FROM price_points WHERE event <> 'Events')
SELECT file_id, line_no, price, event FROM s
WHERE event <> 'open' AND price IS NOT NULL AND isfinite(price)

-- First close of each file's first copy.
WITH h AS (SELECT file_id, min(line_no) AS hl FROM price_points WHERE event = 'Events' GROUP BY file_id),
s AS (SELECT p.file_id, p.line_no, p.date_label, TRY_CAST(trim(p.price_text) AS DOUBLE) AS price, p.event
      FROM price_points p LEFT JOIN h ON p.file_id = h.file_id
      WHERE p.event <> 'Events' AND (h.hl IS NULL OR p.line_no < h.hl)),
c AS (SELECT * FROM s WHERE event <> 'open' AND price IS NOT NULL AND isfinite(price)),
x AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INTEGER AS x,
             first_value(price) OVER (PARTITION BY file_id ORDER BY line_no) AS start FROM c)
SELECT file_id, line_no AS start_line, price AS start FROM x WHERE x = 1

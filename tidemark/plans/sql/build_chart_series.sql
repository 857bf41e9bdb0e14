-- Chart table of each described file's closes.
WITH h AS (SELECT file_id, min(line_no) AS hl FROM price_points WHERE event = 'Events' GROUP BY file_id),
s AS (SELECT p.file_id, p.line_no, p.date_label, TRY_CAST(trim(p.price_text) AS DOUBLE) AS price, p.event
      FROM price_points p LEFT JOIN h ON p.file_id = h.file_id
      WHERE p.event <> 'Events' AND (h.hl IS NULL OR p.line_no < h.hl)),
c AS (SELECT * FROM s WHERE event <> 'open' AND price IS NOT NULL AND isfinite(price)),
x AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INTEGER AS x,
             first_value(price) OVER (PARTITION BY file_id ORDER BY line_no) AS start FROM c), ch AS (
  SELECT *, CASE WHEN start = 0 THEN NULL ELSE round((price / start)::VARCHAR::DECIMAL(38,18) - 1, 4) END AS r FROM x
)
, d AS (SELECT DISTINCT file_id, upper(trim(symbol)) AS symbol, "range" FROM chart_descriptors)
SELECT ch.file_id, d.symbol, ch.x, ch.date_label, ch.price, (ch.r * 100)::DECIMAL(18,4) AS change,
  ch.date_label || ' : ' || CAST(round(ch.r * 100, 2)::DECIMAL(20,2) AS VARCHAR) || '%' AS label,
  'past ' || d."range" AS x_title, d.symbol || ' price (USD)' AS y_title,
  d.symbol || ' price history' AS title, d.symbol || ' chart' AS name
FROM ch JOIN d ON ch.file_id = d.file_id

-- Typed price rows without repeated header lines.
SELECT file_id, line_no, row_idx, date_label,
  CASE WHEN isfinite(TRY_CAST(trim(price_text) AS DOUBLE)) THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price,
  event
FROM price_points WHERE event <> 'Events'

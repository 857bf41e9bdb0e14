-- Per symbol, first and last daily close and the change between them.
WITH j AS (
  SELECT fetch_id, upper(trim(symbol)) AS symbol, "range", "interval", fetched_at,
    CASE WHEN json_valid(payload) THEN CAST(json_extract(payload, '$.chart.result[0].timestamp') AS BIGINT[]) END AS ts,
    CASE WHEN json_valid(payload) THEN CAST(json_extract(payload, '$.chart.result[0].indicators.quote[0].open') AS DOUBLE[]) END AS op,
    CASE WHEN json_valid(payload) THEN CAST(json_extract(payload, '$.chart.result[0].indicators.quote[0].close') AS DOUBLE[]) END AS cl
  FROM chart_payloads WHERE payload IS NOT NULL
), p AS (
  SELECT fetch_id, symbol, "range", "interval", fetched_at, ts, op, cl, len(ts) AS n, unnest(range(len(ts))) AS pos
  FROM j WHERE ts IS NOT NULL
), pts AS (
  SELECT fetch_id, symbol, "range", "interval", fetched_at, n, pos::INTEGER AS pos, ts[pos + 1] AS epoch,
    CASE WHEN pos < len(op) THEN op[pos + 1] END AS open,
    CASE WHEN pos < len(cl) THEN cl[pos + 1] END AS close
  FROM p
), k AS (
  SELECT symbol, "interval", make_timestamp(epoch * 1000000) AS ts, open, close, fetch_id, fetched_at FROM pts WHERE epoch IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval", ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
    COUNT(*) OVER (PARTITION BY symbol, "interval", ts) AS fetches
  FROM k
), hist AS (SELECT symbol, "interval", ts, open, close, fetch_id, fetches::BIGINT AS fetches FROM r WHERE rn = 1)
, d AS (SELECT * FROM hist WHERE "interval" = '1d' AND close IS NOT NULL),
e AS (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, arg_min(close, ts) AS first_close, arg_max(close, ts) AS last_close, COUNT(*)::BIGINT AS points FROM d GROUP BY symbol)
SELECT symbol, first_ts, last_ts, first_close, last_close,
  CASE WHEN first_close = 0 THEN NULL ELSE round(((last_close / first_close)::VARCHAR::DECIMAL(38,18) - 1) * 100, 2)::DOUBLE END AS change_pct,
  points FROM e

-- UTC date label of each point.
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
)
SELECT fetch_id, pos, make_timestamp(epoch * 1000000) AS ts, strftime(make_timestamp(epoch * 1000000), '%m/%d/%Y') AS date_label FROM pts

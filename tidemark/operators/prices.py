"""Price jobs: flatten stored chart responses and build chart tables.

Two inputs feed them.  Stored chart payloads (one JSON response per fetch) are
parsed with ``from_json`` against an explicit schema and exploded by position,
so every fetch is flattened inside its own task; no payload passes through the
driver.  Long-form price files (n opens, then n closes, sometimes written
twice after a repeated header line) are typed and reduced to their closes.

Positions within a price file are ranked per fixed-width block of lines, not
per whole file, so one very large file still spreads over many tasks; the
history merge is keyed by (symbol, interval, ts).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import epoch_date_label, epoch_to_ts
from tidemark.functions.thresholds import is_finite

QUOTE = T.StructType(
    [
        T.StructField("open", T.ArrayType(T.DoubleType())),
        T.StructField("close", T.ArrayType(T.DoubleType())),
    ]
)
CHART_RESPONSE = T.StructType(
    [
        T.StructField(
            "chart",
            T.StructType(
                [
                    T.StructField(
                        "result",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("timestamp", T.ArrayType(T.LongType())),
                                    T.StructField(
                                        "indicators",
                                        T.StructType([T.StructField("quote", T.ArrayType(QUOTE))]),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

OPEN, CLOSE, HEADER_EVENT = "open", "close", "Events"


def clean_symbol(symbol: Column) -> Column:
    """Request symbol trimmed and upper-cased."""
    return F.upper(F.trim(symbol))


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal, null when ``den`` is 0 or null.

    The quotient of the doubles is correctly rounded and its shortest text
    form is taken as the decimal, so rounding it half up afterwards is exact
    save for quotients within one unit in the last place of a tie.  (A
    decimal-by-decimal division would be cut to 6 places first, and the
    second rounding could move a value across a tie.)
    """
    return F.try_divide(num, den).cast("decimal(38,18)")


# ---------------------------------------------------------------- payloads


def parse_chart_json(payloads: DataFrame, extra_cols: tuple = ()) -> DataFrame:
    """One row per timestamp position of ``result[0]``.

    Returns ``fetch_id, symbol, pos, epoch, open, close`` plus ``extra_cols``.
    Null, ``null`` and malformed payloads and empty results explode to nothing;
    ``get`` gives null where open or close is shorter than the timestamps.
    The lenient struct parser would keep points of a payload that is cut off,
    holds a malformed value or goes on after its closing brace, so a payload
    counts only if it parses as the one element of an array.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    is_json = F.try_variant_get(as_array, "$[0]", "variant").isNotNull() & F.try_variant_get(as_array, "$[1]", "variant").isNull()
    parsed = payloads.select(
        "fetch_id",
        clean_symbol(F.col("symbol")).alias("symbol"),
        *extra_cols,
        F.get(
            F.from_json(F.when(is_json, F.col("payload")), CHART_RESPONSE, {"mode": "PERMISSIVE"})["chart"]["result"], 0
        ).alias("r"),
    )
    quote = F.get(F.col("r")["indicators"]["quote"], 0)
    points = parsed.select(
        "fetch_id",
        "symbol",
        *extra_cols,
        F.col("r")["timestamp"].alias("ts_arr"),
        quote["open"].alias("open_arr"),
        quote["close"].alias("close_arr"),
    )
    exploded = points.select(
        "fetch_id",
        "symbol",
        *extra_cols,
        "open_arr",
        "close_arr",
        F.size("ts_arr").alias("n"),
        F.posexplode_outer("ts_arr").alias("pos", "epoch"),
    ).where(F.col("pos").isNotNull())
    return exploded.select(
        "fetch_id",
        "symbol",
        *extra_cols,
        F.col("pos").cast("int").alias("pos"),
        F.col("epoch").cast("long").alias("epoch"),
        F.get("open_arr", F.col("pos")).alias("open"),
        F.get("close_arr", F.col("pos")).alias("close"),
        F.col("n").cast("long").alias("n"),
    )


def unpivot_open_close(points: DataFrame, keep: tuple = ()) -> DataFrame:
    """Long rows: opens at ``row_idx = pos``, closes at ``row_idx = n + pos``.

    ``points`` carries ``n`` (points in the fetch).  A narrow ``unpivot``:
    each input row gives its two output rows in the same task.
    """
    long = points.unpivot(
        ["fetch_id", "pos", "epoch", "n", *keep], [OPEN, CLOSE], "event", "price"
    )
    row_idx = F.when(F.col("event") == OPEN, F.col("pos")).otherwise(F.col("n") + F.col("pos"))
    return long.select(
        "fetch_id",
        *keep,
        row_idx.cast("long").alias("row_idx"),
        "epoch",
        "event",
        F.col("price").cast("double"),
    )


def epoch_dates(points: DataFrame) -> DataFrame:
    """``fetch_id, pos, ts, date_label`` (UTC) of each point."""
    return points.select(
        "fetch_id",
        "pos",
        epoch_to_ts(F.col("epoch")).alias("ts"),
        epoch_date_label(F.col("epoch")).alias("date_label"),
    )


def flatten_chart_payloads(payloads: DataFrame) -> DataFrame:
    """Long price table: per fetch, n opens then n closes.

    Columns ``fetch_id, symbol, range, row_idx, ts, date_label, event, price``.
    Points whose timestamp is null are dropped; positions keep their index.
    """
    points = parse_chart_json(payloads, extra_cols=("range",)).where(F.col("epoch").isNotNull())
    long = unpivot_open_close(points, keep=("symbol", "range"))
    return long.select(
        "fetch_id",
        "symbol",
        "range",
        "row_idx",
        epoch_to_ts(F.col("epoch")).alias("ts"),
        epoch_date_label(F.col("epoch")).alias("date_label"),
        "event",
        "price",
    )


def fetch_descriptors(payloads: DataFrame) -> DataFrame:
    """One descriptor (symbol, range) per fetch."""
    return payloads.select("fetch_id", clean_symbol(F.col("symbol")).alias("symbol"), "range")


def empty_payload_count(payloads: DataFrame) -> DataFrame:
    """Fetches whose payload gives no price rows, by status."""
    parsed = F.get(F.from_json("payload", CHART_RESPONSE)["chart"]["result"], 0)
    n_points = F.coalesce(F.size(F.filter(parsed["timestamp"], lambda t: t.isNotNull())), F.lit(0))
    return (
        payloads.where(F.coalesce(n_points, F.lit(0)) <= 0)
        .groupBy("http_status")
        .agg(F.count(F.lit(1)).alias("fetches"))
    )


def price_points_of_fetches(payloads: DataFrame) -> DataFrame:
    """Points of every fetch with the fetch's interval and time."""
    return parse_chart_json(payloads, extra_cols=("interval", "fetched_at")).where(
        F.col("epoch").isNotNull()
    ).select(
        "symbol",
        "interval",
        epoch_to_ts(F.col("epoch")).alias("ts"),
        "open",
        "close",
        "fetch_id",
        "fetched_at",
    )


def _winner(df: DataFrame) -> Column:
    return F.max_by(
        F.struct("open", "close", "fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")
    )


HISTORY_KEY = ["symbol", "interval", "ts"]


def upsert_price_history(points: DataFrame) -> DataFrame:
    """One row per (symbol, interval, ts): values of the latest fetch.

    ``max_by`` and ``count`` both combine partially, so each task sends at
    most one row per key of its own input to the shuffle, however many
    overlapping fetches repeat the point.  Output keeps ``fetched_at`` of the
    winner so later merges can compare against it.
    """
    agg = points.groupBy(*HISTORY_KEY).agg(
        _winner(points).alias("w"), F.count(F.lit(1)).alias("fetches")
    )
    return agg.select(
        *HISTORY_KEY,
        F.col("w.open").alias("open"),
        F.col("w.close").alias("close"),
        F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("fetches").cast("long"),
    )


def merge_price_history(history: DataFrame, points: DataFrame) -> DataFrame:
    """Merge the points of fetches that ``history`` does not hold yet into it."""
    return combine_price_histories(history.unionByName(upsert_price_history(points)))


def combine_price_histories(parts: DataFrame) -> DataFrame:
    """One history from the rows of several that share no fetch; fetch counts add up."""
    agg = parts.groupBy(*HISTORY_KEY).agg(
        _winner(parts).alias("w"), F.sum("fetches").cast("long").alias("fetches")
    )
    return agg.select(
        *HISTORY_KEY,
        F.col("w.open").alias("open"),
        F.col("w.close").alias("close"),
        F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        "fetches",
    )


def symbol_change_summary(history: DataFrame, interval: str = "1d") -> DataFrame:
    """Per symbol: first and last daily close and the change between them.

    ``min_by``/``max_by`` over the time give both ends in one aggregate, with
    partial aggregation, so a hot symbol costs one row per task in the shuffle.
    """
    d = history.where((F.col("interval") == F.lit(interval)) & F.col("close").isNotNull())
    agg = d.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("close", "ts").alias("first_close"),
        F.max_by("close", "ts").alias("last_close"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )
    change = F.round((exact_ratio(F.col("last_close"), F.col("first_close")) - F.lit(1)) * F.lit(100), 2).cast(
        "double"
    )
    return agg.select(
        "symbol",
        "first_ts",
        "last_ts",
        "first_close",
        "last_close",
        F.when(F.col("first_close") == 0, F.lit(None).cast("double")).otherwise(change).alias("change_pct"),
        "points",
    )


# ---------------------------------------------------------------- price files


def parse_price(text: Column) -> Column:
    """Decimal text as a double; empty, 'nan' and junk give null."""
    v = F.trim(text).try_cast("double")
    return F.when(is_finite(v), v)


def scan_price_files(points: DataFrame) -> DataFrame:
    """Typed price rows with repeated header lines dropped."""
    return points.where(F.col("event") != F.lit(HEADER_EVENT)).select(
        "file_id",
        "line_no",
        "row_idx",
        "date_label",
        parse_price(F.col("price_text")).alias("price"),
        "event",
    )


def filter_close_prices(scanned: DataFrame) -> DataFrame:
    """Every non-open row with a finite price."""
    return scanned.where((F.col("event") != F.lit(OPEN)) & is_finite(F.col("price")))


def first_copy_closes(points: DataFrame) -> DataFrame:
    """Close rows of each file before its first repeated header line.

    The header position per file is a small aggregate joined back on
    ``file_id``; both sides are grouped by the same key, so the join reuses
    the aggregate's partitioning.
    """
    headers = (
        points.where(F.col("event") == F.lit(HEADER_EVENT))
        .groupBy("file_id")
        .agg(F.min("line_no").alias("_header_line"))
    )
    closes = filter_close_prices(scan_price_files(points))
    return (
        closes.join(headers, "file_id", "left")
        .where(F.col("_header_line").isNull() | (F.col("line_no") < F.col("_header_line")))
        .drop("_header_line")
    )


# Lines per block when ranking positions within a file.  (file_id, line_no) is
# unique, so a block holds at most this many rows.
POSITION_BLOCK_LINES = 1_000_000


def with_position(closes: DataFrame, block_lines: int = POSITION_BLOCK_LINES) -> DataFrame:
    """Closes with ``x`` (1-based position in the file) and ``start`` (its first close).

    A window over whole files would rank a very large file in one task.  The
    lines of each file are cut into fixed-width blocks instead.  A small table
    of row counts and first prices per (file, block) is prefix-summed per file
    and joined back; only the rows of one block are ranked together.  The join
    and the ranking window share one hash partitioning on (file_id, block).
    """
    width = max(int(block_lines), 1)
    d = closes.withColumn("_block", F.floor((F.col("line_no") - F.lit(1)) / F.lit(width)).cast("long"))
    per_block = d.groupBy("file_id", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("price", "line_no").alias("_first")
    )
    by_file = Window.partitionBy("file_id").orderBy("_block")
    offsets = per_block.select(
        "file_id",
        "_block",
        F.coalesce(F.sum("_n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before"
        ),
        F.first("_first").over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("start"),
    )
    in_block = Window.partitionBy("file_id", "_block").orderBy("line_no")
    return (
        d.join(offsets, ["file_id", "_block"], "inner")
        .withColumn("x", (F.col("_before") + F.row_number().over(in_block)).cast("int"))
        .drop("_block", "_before")
    )


def point_index(closes: DataFrame) -> DataFrame:
    """1-based position ``x`` of each close in its file."""
    return with_position(closes).drop("start")


def baseline_price(closes: DataFrame) -> DataFrame:
    """Per file the first close: ``file_id, start_line, start``.

    An aggregate (``min_by``), not a window: it combines partially.
    """
    return closes.groupBy("file_id").agg(
        F.min("line_no").alias("start_line"), F.min_by("price", "line_no").alias("start")
    )


def change_from_baseline(
    price: Column, start: Column, factor: Decimal = Decimal("100"), scale: int = 4
) -> Column:
    """round(price / start - 1, 4) half up, times ``factor``; null if start is 0."""
    rounded = F.round(exact_ratio(price, start) - F.lit(1), 4)
    return F.when(start == 0, F.lit(None)).otherwise(
        (rounded * F.lit(factor)).cast(f"decimal(18,{scale})")
    ).cast(f"decimal(18,{scale})")


def point_label(date_label: Column, change: Column, decimals: int = 2) -> Column:
    """'<date> : <change>%' with the change to ``decimals`` places, half up."""
    shown = F.round(change, decimals).cast(f"decimal(20,{decimals})").cast("string")
    return F.concat(date_label, F.lit(" : "), shown, F.lit("%"))


def with_change(closes: DataFrame, compat: bool = False) -> DataFrame:
    """Closes with ``x``, ``start``, ``change`` and ``label``.

    The position and the first price come from one pass of
    :func:`with_position`.  ``compat=True`` scales the rounded ratio by 10 and
    shows five decimals.
    """
    d = with_position(closes)
    if compat:
        change = change_from_baseline(F.col("price"), F.col("start"), Decimal("10"), 5)
        label = point_label(F.col("date_label"), change, 5)
    else:
        change = change_from_baseline(F.col("price"), F.col("start"), Decimal("100"), 4)
        label = point_label(F.col("date_label"), change, 2)
    return d.withColumn("change", change).withColumn("label", label)


def series_descriptor(descriptors: DataFrame) -> DataFrame:
    """One descriptor per file: symbol trimmed and upper-cased, range kept."""
    return (
        descriptors.select("file_id", clean_symbol(F.col("symbol")).alias("symbol"), "range")
        .groupBy("file_id")
        .agg(F.min("symbol").alias("symbol"), F.min("range").alias("range"))
    )


def build_chart_series(points: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Chart table of each described file's closes.

    The descriptor side is one row per file, aggregated by ``file_id``, and
    joined to the positioned closes on ``file_id``.
    """
    series = with_change(first_copy_closes(points))
    desc = series_descriptor(descriptors)
    joined = series.join(desc, "file_id", "inner")
    sym = F.col("symbol")
    return joined.select(
        "file_id",
        "symbol",
        "x",
        "date_label",
        "price",
        "change",
        "label",
        F.concat(F.lit("past "), F.col("range")).alias("x_title"),
        F.concat(sym, F.lit(" price (USD)")).alias("y_title"),
        F.concat(sym, F.lit(" price history")).alias("title"),
        F.concat(sym, F.lit(" chart")).alias("name"),
    )


def chart_fetches(prices: DataFrame) -> DataFrame:
    """Chart table of each fetch in ``prices``, the long price table of the fetch job.

    Every fetch is a series of its own, numbered in ``row_idx`` order.
    """
    closes = filter_close_prices(prices.withColumns({"file_id": F.col("fetch_id"), "line_no": F.col("row_idx")}))
    return with_change(closes).select(
        "fetch_id",
        "symbol",
        "x",
        "date_label",
        "price",
        F.col("change").cast("decimal(18,4)").alias("change"),
        "label",
        F.concat(F.lit("past "), "range").alias("x_title"),
        F.concat("symbol", F.lit(" price (USD)")).alias("y_title"),
        F.concat("symbol", F.lit(" price history")).alias("title"),
        F.concat("symbol", F.lit(" chart")).alias("name"),
    )

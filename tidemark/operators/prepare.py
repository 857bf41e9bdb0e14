"""The prepare job: filter raw comments, score them, bin and balance them.

Steps, in order: optional input cap (file order, before any filter), keep the
three used columns, drop rows with a null in any of them, keep bodies of at
least ``min_len`` code points, score, bin, and optionally keep the first m
rows of each bin, m being the smallest bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.thresholds import sentiment_bin
from tidemark.operators.scoring import score_comments
from tidemark.operators.selection import keep_first_rows
from tidemark.settings import materialize

USED_COLUMNS = ["body", "gildings", "subreddit"]
OUTPUT_COLUMNS = [
    "comment_id",
    "body",
    "gildings",
    "subreddit",
    "neg",
    "neu",
    "pos",
    "compound",
    "bin",
]
# File order of raw comments: ingestion time, then id, then text.
INPUT_ORDER = ["ingested_at", "comment_id", "body"]
DEFAULT_CAP = 510_000
DEFAULT_MIN_LEN = 16


def _input_order() -> list:
    return [F.col(c).asc_nulls_first() for c in INPUT_ORDER]


def _order_micros() -> Column:
    return F.unix_micros(F.col("ingested_at"))


def project_comments(df: DataFrame) -> DataFrame:
    """Keep the id and the three columns the prepare job uses."""
    return df.select("comment_id", *USED_COLUMNS)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null body, gildings or subreddit; empty strings stay."""
    return df.dropna(subset=USED_COLUMNS)


def filter_min_length(df: DataFrame, min_len: int = DEFAULT_MIN_LEN) -> DataFrame:
    """Keep rows whose body has at least ``min_len`` code points, untrimmed."""
    return df.where(F.col("body").isNotNull() & (F.char_length("body") >= F.lit(min_len)))


def cap_input_rows(df: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """First ``n`` rows in file order (ingested_at, comment_id, body, nulls first).

    A global top-n would send up to n rows from every partition into one task;
    the bucketed selection keeps the work spread out for any n.  The raw
    input is a deterministic file scan, so it is scanned again for the count,
    the sketch and the selection rather than copied to the checkpoint folder.
    """
    return keep_first_rows(
        df.withColumn("_all", F.lit(0)),
        n,
        ["_all"],
        _input_order(),
        _order_micros(),
    ).drop("_all")


def score_and_bin(filtered: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Score filtered comments and add the prepare job's bin."""
    scored = score_comments(filtered, lexicon, modifiers)
    return scored.withColumn("bin", sentiment_bin(F.col("compound")))


def prepare_scored(
    raw: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    min_len: int = DEFAULT_MIN_LEN,
    cap: int | None = None,
    keep_order_columns: bool = False,
    carry: tuple = (),
) -> DataFrame:
    """Prepare job without balancing: every kept input row gives one scored row.

    ``carry`` names further raw columns to keep beside the output (for
    example ``created_utc`` for sentiment over time); they ride along the
    scoring, so no join back to the raw table is needed.
    """
    d = raw
    if cap is not None:
        # The capped rows come out of shuffles; the scorer needs a stable order.
        d = materialize(cap_input_rows(d, cap))
    extra = [c for c in (["ingested_at"] if keep_order_columns else []) + list(carry) if c not in OUTPUT_COLUMNS]
    extra = list(dict.fromkeys(extra))
    d = d.select("comment_id", *USED_COLUMNS, *[c for c in extra + ["ingested_at"] if c not in USED_COLUMNS])
    d = filter_min_length(drop_incomplete(d), min_len)
    out = score_and_bin(d, lexicon, modifiers)
    return out.select(*OUTPUT_COLUMNS, *extra)


def bin_counts(scored: DataFrame) -> DataFrame:
    """Rows with a non-null compound per bin that occurs."""
    return (
        scored.where(F.col("compound").isNotNull() & F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count("compound").alias("n"))
    )


def smallest_bin(scored: DataFrame) -> DataFrame:
    """One row: the least bin count and the number of bins that occur."""
    return bin_counts(scored).agg(
        F.min("n").cast("long").alias("min_count"), F.count(F.lit(1)).cast("long").alias("bins")
    )


def balance_first_rows(
    scored: DataFrame,
    order_cols: list,
    order_key: Column,
    bin_col: str = "bin",
) -> DataFrame:
    """Keep the first m rows of each bin in ``order_cols`` order (m = smallest bin).

    ``scored`` is materialised once because it is read for the counts, the
    bucket sketch and the selection.
    """
    table = materialize(scored.where(F.col(bin_col).isNotNull()))
    counts = [r["n"] for r in table.groupBy(bin_col).agg(F.count(F.lit(1)).alias("n")).collect()]
    if not counts:
        return table
    return keep_first_rows(table, min(counts), [bin_col], order_cols, order_key, total_rows=sum(counts))


def prepare_balanced(
    raw: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    min_len: int = DEFAULT_MIN_LEN,
    cap: int | None = None,
) -> DataFrame:
    """Prepare job: scored rows cut to the first m rows of every bin."""
    scored = prepare_scored(raw, lexicon, modifiers, min_len, cap, keep_order_columns=True)
    order = _input_order() + [F.col(c).asc_nulls_first() for c in ("gildings", "subreddit")]
    kept = balance_first_rows(scored, order, _order_micros())
    return kept.select(*OUTPUT_COLUMNS)


def sample_per_bin(scored: DataFrame, seed: int = 42, id_cols: list | None = None) -> DataFrame:
    """Uniform sample of exactly m rows per bin, without replacement.

    Each row gets a number, stored so that a lost task cannot change it, and
    a pseudo-random key from a seeded hash of that number and its columns.  The
    first m rows per bin in key order are a uniform sample; equal rows are
    drawn independently of each other.
    """
    cols = id_cols or [c for c in scored.columns]
    numbered = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    key = F.xxhash64(F.lit(seed), "_row", *[F.col(c) for c in cols])
    keyed = numbered.withColumn("_rkey", key).drop("_row")
    return balance_first_rows(keyed, [F.col("_rkey")] + [F.col(c) for c in cols], F.col("_rkey")).drop("_rkey")

"""Raw comment tables: validation with a quarantine, de-duplication, and the
aggregate reports built on scored comments.

All reports are one ``groupBy`` whose aggregates combine partially (count,
sum, avg, min, max, HyperLogLog, quantile sketches), so a hot key such as the
daily-discussion thread or the busy bot account sends one row per task to the
shuffle instead of all of its comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.files import batch_path, gathered_by, write_batch
from tidemark.functions.dates import utc_day
from tidemark.functions.text import TOKEN_EDGES, ascii_lower, whitespace_tokens
from tidemark.settings import broadcast_if_small, spread_input

RAW_COLUMNS = [
    "comment_id",
    "link_id",
    "parent_id",
    "author",
    "subreddit",
    "created_utc",
    "ingested_at",
    "score",
    "edited",
    "gildings",
    "body",
]
REQUIRED = ["comment_id", "link_id", "created_utc", "ingested_at", "body"]


def clean_subreddit(subreddit: Column) -> Column:
    """Forum name trimmed of edge white space and lower-cased."""
    return F.lower(F.regexp_replace(subreddit, r"^\s+|\s+$", ""))


# ---------------------------------------------------------------- ingest


def rejection_reason(required: list = REQUIRED) -> Column:
    """First required column that is null, as ``missing_<name>``; else null."""
    expr = None
    for c in required:
        cond = F.col(c).isNull()
        reason = F.lit(f"missing_{c}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.otherwise(F.lit(None).cast("string"))


def validate_comments(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column (null for rows that pass)."""
    return raw.select(*RAW_COLUMNS, rejection_reason().alias("reason"))


def accepted_comments(validated: DataFrame) -> DataFrame:
    """Rows that pass: subreddit normalised and the UTC ``day`` added."""
    return validated.where(F.col("reason").isNull()).select(
        *[clean_subreddit(F.col(c)).alias(c) if c == "subreddit" else F.col(c) for c in RAW_COLUMNS],
        utc_day(F.col("created_utc")).alias("day"),
    )


def quarantined_comments(validated: DataFrame) -> DataFrame:
    """Rows that fail, unchanged, with their reason."""
    return validated.where(F.col("reason").isNotNull())


def write_ingested(validated: DataFrame, accepted_path: str, quarantine_path: str, batch_id: int = 0) -> None:
    """Write one batch's accepted rows, partitioned by day, and its quarantine.

    Each batch has a folder of its own in both tables and overwrites only
    that, so a rerun leaves the same tables and batches may share days.
    """
    by_day = gathered_by(accepted_comments(validated), "day", "comment_id")
    by_day.write.mode("overwrite").partitionBy("day").parquet(batch_path(accepted_path, batch_id))
    write_batch(quarantined_comments(validated), quarantine_path, batch_id)


# ---------------------------------------------------------------- dedupe


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per comment_id: the row with the greatest (ingested_at, body).

    A single aggregate: ``max`` of a struct led by the ordering fields picks
    the whole winning row and combines partially, so every comment's versions
    are reduced inside their tasks before the shuffle on comment_id.
    """
    others = [c for c in RAW_COLUMNS if c not in ("comment_id", "ingested_at", "body")]
    agg = raw.groupBy("comment_id").agg(
        F.max(F.struct("ingested_at", "body", *others)).alias("w"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        *[F.col("comment_id") if c == "comment_id" else F.col(f"w.{c}").alias(c) for c in RAW_COLUMNS],
        F.col("versions").cast("long"),
    )


def merge_latest(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge raw rows that ``table`` does not hold yet into it, by comment_id."""
    return combine_latest(table.select(*RAW_COLUMNS, "versions").unionByName(latest_versions(updates)))


def combine_latest(both: DataFrame) -> DataFrame:
    """One de-duplicated table from the rows of several; version counts add up."""
    others = [c for c in RAW_COLUMNS if c not in ("comment_id", "ingested_at", "body")]
    agg = both.groupBy("comment_id").agg(
        F.max(F.struct("ingested_at", "body", *others)).alias("w"),
        F.sum("versions").cast("long").alias("versions"),
    )
    return agg.select(
        *[F.col("comment_id") if c == "comment_id" else F.col(f"w.{c}").alias(c) for c in RAW_COLUMNS],
        "versions",
    )


# ---------------------------------------------------------------- reports


def _sentiment_aggs() -> list:
    return [
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("compound").alias("mean_compound"),
        F.count(F.when(F.col("bin") == -1, True)).cast("long").alias("n_neg"),
        F.count(F.when(F.col("bin") == 0, True)).cast("long").alias("n_neu"),
        F.count(F.when(F.col("bin") == 1, True)).cast("long").alias("n_pos"),
    ]


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Per (clean subreddit, UTC day of created_utc): counts and mean compound."""
    d = scored.select(
        clean_subreddit(F.col("subreddit")).alias("subreddit"),
        utc_day(F.col("created_utc")).alias("day"),
        "compound",
        "bin",
    )
    return d.groupBy("subreddit", "day").agg(*_sentiment_aggs())


def subreddit_sentiment(scored: DataFrame) -> DataFrame:
    d = scored.select(clean_subreddit(F.col("subreddit")).alias("subreddit"), "compound", "bin")
    return d.groupBy("subreddit").agg(*_sentiment_aggs())


def thread_sentiment(scored: DataFrame) -> DataFrame:
    return scored.groupBy("link_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("compound").alias("mean_compound"),
        F.min("created_utc").alias("first_at"),
        F.max("created_utc").alias("last_at"),
    )


def author_activity(scored: DataFrame) -> DataFrame:
    return (
        scored.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
            F.avg("compound").alias("mean_compound"),
        )
    )


def reply_sentiment(scored: DataFrame) -> DataFrame:
    """Sentiment of replies grouped by the sentiment bin of their parent.

    ``scored`` holds one row per comment: ``comment_id, parent_id, compound,
    bin``.  Replies are first reduced to one row per parent (count, compound
    sum, count per bin); that aggregate combines partially, so a parent with
    a huge share of all replies is summed inside the tasks before any
    shuffle.  Only then is it joined to the parents' single rows, a one-to-one
    join, and rolled up per parent bin.  Replies whose parent is not in
    ``scored`` are left out.
    """
    replies = (
        scored.where(F.col("parent_id").isNotNull())
        .groupBy("parent_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("compound").alias("_s"),
            F.count(F.when(F.col("bin") == -1, True)).alias("_neg"),
            F.count(F.when(F.col("bin") == 0, True)).alias("_neu"),
            F.count(F.when(F.col("bin") == 1, True)).alias("_pos"),
        )
    )
    parents = scored.select(F.col("comment_id").alias("parent_id"), F.col("bin").alias("parent_bin"))
    return (
        replies.join(parents, "parent_id", "inner")
        .groupBy("parent_bin")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_parents"),
            F.sum("_n").cast("long").alias("n_replies"),
            (F.sum("_s") / F.sum("_n")).alias("mean_reply_compound"),
            F.sum("_neg").cast("long").alias("n_reply_neg"),
            F.sum("_neu").cast("long").alias("n_reply_neu"),
            F.sum("_pos").cast("long").alias("n_reply_pos"),
        )
    )


def compound_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of compound per clean subreddit.

    ``percentile_approx`` keeps a bounded sketch per group and task; the rank
    error is at most n / ``accuracy``.
    """
    d = scored.select(clean_subreddit(F.col("subreddit")).alias("subreddit"), "compound")
    q = d.groupBy("subreddit").agg(
        F.percentile_approx("compound", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select("subreddit", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def body_tokens(body: Column) -> Column:
    """Tokens of the lexicon sum: white-space split, ASCII lower case, edge
    ASCII punctuation trimmed, empty tokens dropped."""
    return whitespace_tokens(F.regexp_replace(ascii_lower(body), TOKEN_EDGES, ""))


def lexicon_coverage(raw: DataFrame, lexicon: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per lexicon token found in some body: comments holding it and occurrences.

    Two explodes of the same token lists, all tokens (occurrences) and the
    distinct tokens of each comment (comments), are stacked and summed per
    token in one aggregate.  Only lexicon hits survive the broadcast semi
    join, and the partial aggregate leaves one row per token and task, so a
    very common token costs no more shuffle than a rare one.
    """
    lex = broadcast_if_small(lexicon.select(F.col("token").alias("_lex")), max_broadcast_rows)
    rows = spread_input(raw.where(F.col("body").isNotNull())).select(body_tokens(F.col("body")).alias("_toks"))
    occurrences = rows.select(F.explode_outer("_toks").alias("token"), F.lit(1).alias("_o"), F.lit(0).alias("_c"))
    holders = rows.select(
        F.explode_outer(F.array_distinct("_toks")).alias("token"), F.lit(0).alias("_o"), F.lit(1).alias("_c")
    )
    stacked = occurrences.unionByName(holders).where(F.col("token").isNotNull())
    hits = stacked.join(lex, F.col("token") == F.col("_lex"), "left_semi")
    return hits.groupBy("token").agg(
        F.sum("_c").cast("long").alias("comments"), F.sum("_o").cast("long").alias("occurrences")
    )


def lexicon_candidates(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Per token that ``known`` (token) lacks: comments holding it, and their mean compound."""
    rows = scored.select("compound", F.explode(F.array_distinct(body_tokens(F.col("body")))).alias("token"))
    per_token = rows.groupBy("token").agg(F.count("*").alias("comments"), F.avg("compound").alias("mean_compound"))
    return per_token.join(known, "token", "left_anti")


def predicted_over_time(predicted: DataFrame) -> DataFrame:
    """Per (clean subreddit, UTC day): comments, those predicted positive, and their share."""
    day = utc_day(F.col("created_utc")).alias("day")
    counts = predicted.groupBy(clean_subreddit(F.col("subreddit")).alias("subreddit"), day).agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == 1).alias("positive")
    )
    return counts.withColumn("positive_share", F.col("positive") / F.col("n"))


def approx_vocabulary_size(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct lower-cased white-space tokens of all bodies.

    HyperLogLog++ sketches merge across tasks; ``rsd`` 0.02 keeps the error
    within 5% with about 98% probability.
    """
    toks = raw.where(F.col("body").isNotNull()).select(
        F.explode_outer(whitespace_tokens(F.lower(F.col("body")))).alias("t")
    ).where(F.col("t").isNotNull())
    return toks.agg(F.approx_count_distinct("t", rsd).cast("long").alias("n_approx"))

"""Runnable comment jobs: each takes a session and the folder holding the
input tables and returns its result as a DataFrame.

Jobs that produce files write them to a new folder under the session's shared
checkpoint folder and return what they wrote, read back with its schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import comments as C
from tidemark.operators import prepare as P
from tidemark.operators.scoring import lexicon_sum_scores as sum_scores
from tidemark.operators.scoring import score_comments
from tidemark.settings import materialize
from tidemark.sources import files
from tidemark.sources import tables

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("gildings", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("neg", T.DoubleType()),
        T.StructField("neu", T.DoubleType()),
        T.StructField("pos", T.DoubleType()),
        T.StructField("compound", T.DoubleType()),
        T.StructField("bin", T.IntegerType()),
    ]
)


def _inputs(spark: SparkSession, base: str):
    return (
        tables.forum_comments(spark, base),
        tables.sentiment_lexicon(spark, base),
        tables.lexicon_modifiers(spark, base),
    )


def scored_dataset(spark: SparkSession, base: str, carry: tuple = ()) -> DataFrame:
    raw, lex, mods = _inputs(spark, base)
    return P.prepare_scored(raw, lex, mods, carry=carry)


def prepare_scored_dataset(spark: SparkSession, base: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Scored, binned comments of the input, written as one batch of the table at ``out``.

    A rerun under the same ``batch_id`` replaces its batch; by default the
    table is a new one.  Returns the whole table.
    """
    out = out or files.run_folder(spark, "prepared-scored")
    files.write_batch(scored_dataset(spark, base), out, batch_id)
    return spark.read.schema(PREPARED_SCHEMA).parquet(out).select(*PREPARED_SCHEMA.names)


def prepare_balanced_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Balanced prepare output, written as Parquet and as headed CSV."""
    raw, lex, mods = _inputs(spark, base)
    balanced = P.prepare_balanced(raw, lex, mods)
    out = files.run_folder(spark, "prepared-balanced")
    balanced.write.mode("overwrite").parquet(os.path.join(out, "parquet"))
    table = spark.read.schema(PREPARED_SCHEMA).parquet(os.path.join(out, "parquet"))
    files.write_csv(table, os.path.join(out, "csv"))
    return table


def lexicon_sentiment_scores(spark: SparkSession, base: str) -> DataFrame:
    raw, lex, mods = _inputs(spark, base)
    rows = raw.where(F.col("body").isNotNull()).select("comment_id", "body")
    return score_comments(rows, lex, mods).select("comment_id", "neg", "neu", "pos", "compound")


def lexicon_sum_scores(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.forum_comments(spark, base)
    rows = P.filter_min_length(raw.select("comment_id", "body"))
    return sum_scores(rows, tables.sentiment_lexicon(spark, base))


def bin_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.bin_counts(scored_dataset(spark, base))


def smallest_bin(spark: SparkSession, base: str) -> DataFrame:
    return P.smallest_bin(scored_dataset(spark, base))


def cap_input_rows(spark: SparkSession, base: str, n: int = P.DEFAULT_CAP) -> DataFrame:
    raw = tables.forum_comments(spark, base).select("comment_id", "ingested_at", "body")
    return P.cap_input_rows(raw, n)


def drop_incomplete_comments(spark: SparkSession, base: str) -> DataFrame:
    return P.drop_incomplete(P.project_comments(tables.forum_comments(spark, base)))


def filter_min_length(spark: SparkSession, base: str) -> DataFrame:
    return P.filter_min_length(tables.forum_comments(spark, base).select("comment_id", "body"))


def sample_comments_per_bin(spark: SparkSession, base: str) -> DataFrame:
    scored = scored_dataset(spark, base).select("comment_id", "body", "bin")
    return P.sample_per_bin(scored).select("comment_id", "bin")


def comment_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Scored rows written as headed CSV in two writes and read back."""
    scored = materialize(scored_dataset(spark, base))
    out = files.run_folder(spark, "scored-csv")
    first = scored.where(F.col("bin") <= 0)
    later = scored.where(F.col("bin") > 0)
    files.write_csv(first, out, mode="overwrite")
    files.write_csv(later, out, mode="append")
    return files.read_csv(spark, out, PREPARED_SCHEMA)


def _scored_with(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return scored_dataset(spark, base, carry=cols)


def daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return C.daily_sentiment(_scored_with(spark, base, "created_utc"))


def subreddit_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return C.subreddit_sentiment(scored_dataset(spark, base))


def thread_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return C.thread_sentiment(_scored_with(spark, base, "link_id", "created_utc"))


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    return C.author_activity(_scored_with(spark, base, "author", "score"))


def comment_reply_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Mean sentiment of replies per sentiment bin of the parent comment.

    Each comment counts once, in its latest version; comments without an id
    or a body are left out.  The de-duplicated comments are materialised so
    the scorer reads a stable table.
    """
    raw, lex, mods = _inputs(spark, base)
    latest = C.latest_versions(raw.where(F.col("comment_id").isNotNull()))
    rows = materialize(latest.where(F.col("body").isNotNull()).select("comment_id", "parent_id", "body"))
    return C.reply_sentiment(P.score_and_bin(rows, lex, mods))


def approx_compound_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return C.compound_quantiles(scored_dataset(spark, base))


def lexicon_coverage(spark: SparkSession, base: str) -> DataFrame:
    return C.lexicon_coverage(
        tables.forum_comments(spark, base).select("body"), tables.sentiment_lexicon(spark, base)
    )


def lexicon_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Tokens that the lexicon lacks, with the sentiment of the comments around them."""
    raw, lex, mods = _inputs(spark, base)
    scored = score_comments(raw.where(F.col("body").isNotNull()).select("comment_id", "body"), lex, mods)
    return C.lexicon_candidates(scored, lex.select("token").unionByName(mods.select("token")))


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    return C.approx_vocabulary_size(tables.forum_comments(spark, base).select("body"))


def ingest_forum_comments(spark: SparkSession, base: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Validate raw comments and write them by day, with a quarantine, as one batch of the table at ``out``.

    A rerun under the same ``batch_id`` replaces its batch; by default the
    table is a new one.  Returns the whole table.
    """
    out = out or files.run_folder(spark, "ingested-comments")
    accepted = os.path.join(out, "accepted")
    validated = C.validate_comments(tables.forum_comments(spark, base))
    C.write_ingested(validated, accepted, os.path.join(out, "quarantine"), batch_id)
    schema = T.StructType(list(tables.FORUM_COMMENTS.fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(accepted).select(*[f.name for f in schema.fields])


def dedupe_forum_comments(spark: SparkSession, base: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the input into the table of latest comments at ``out``, as one batch.

    Each batch keeps its own latest versions, and the table is their
    combination, so a rerun under the same ``batch_id`` changes nothing.
    """
    out = out or files.run_folder(spark, "comments-latest")
    latest = C.latest_versions(tables.forum_comments(spark, base))
    files.write_batch(latest, out, batch_id)
    return C.combine_latest(spark.read.schema(latest.schema).parquet(out))

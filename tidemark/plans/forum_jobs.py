"""Runnable jobs on how the forum talks: threads, replies, phrases, trends, and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import language, reports, slang, threads
from tidemark.operators.comments import body_tokens
from tidemark.operators.prepare import score_and_bin
from tidemark.plans.prepare_jobs import scored_dataset
from tidemark.sources import files, tables


def discussion_bursts(spark: SparkSession, base: str) -> DataFrame:
    """When threads flare up, and in what mood."""
    return threads.discussion_bursts(scored_dataset(spark, base, carry=("link_id", "created_utc")))


def reply_trees(spark: SparkSession, base: str) -> DataFrame:
    """The comment that each chain of replies began with, and how deep each comment stands below it."""
    return threads.reply_trees(threads.comment_parents(tables.forum_comments(spark, base)))


def forum_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of neighbouring words that stand together far more often than chance explains."""
    return language.forum_phrases(tables.forum_comments(spark, base).select("body"))


def trending_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each day's frequent tokens beside their share in the week before, from stored daily summaries."""
    comments = tables.forum_comments(spark, base).select("created_utc", "body")
    return language.trending_tokens(files.stored(language.daily_summaries(comments), "daily-tokens"))


def rolling_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Mean sentiment of the last seven days per subreddit, for every calendar day."""
    return reports.rolling_sentiment(scored_dataset(spark, base, carry=("created_utc",)))


def sentiment_cube(spark: SparkSession, base: str) -> DataFrame:
    """Comments and authors by subreddit, day and sentiment, with all totals."""
    comments = tables.forum_comments(spark, base).where(F.col("body").isNotNull())
    rows = comments.select("subreddit", "created_utc", "author", "body")
    return reports.sentiment_cube(score_and_bin(rows, tables.sentiment_lexicon(spark, base), tables.lexicon_modifiers(spark, base)))


def compare_comment_loads(
    spark: SparkSession, base: str, old_until: str = "2021-03-15", new_from: str = "2021-01-18"
) -> DataFrame:
    """What changed between two loads of the forum.

    The older load is what had been scraped before ``old_until`` without the
    edited comments, the newer one what was scraped from ``new_from`` on (UTC dates).
    """
    rows = tables.forum_comments(spark, base).select("comment_id", "ingested_at", "edited", *reports.CONTENT)
    scraped = F.unix_micros("ingested_at")

    def start(day: str):
        return F.unix_date(F.lit(day).cast("date")).cast("long") * 86_400_000_000

    old = rows.where((scraped < start(old_until)) & ~F.col("edited")).drop("edited")
    return reports.compare_comment_loads(old, rows.where(scraped >= start(new_from)).drop("edited"))


def slang_valences(spark: SparkSession, base: str, vectors_path: str | None = None) -> DataFrame:
    """A valence for each token that the lexicon lacks, from the lexicon word used most alike.

    The vector of every token is saved at ``vectors_path``, by default a new folder.
    """
    comments = tables.forum_comments(spark, base).select("body")
    path = vectors_path or files.run_folder(spark, "token-vectors")
    slang.token_vectors(comments).write.mode("overwrite").parquet(path)
    vectors = spark.read.parquet(path)
    used = comments.where(F.col("body").isNotNull()).select(F.explode(body_tokens(F.col("body"))).alias("token")).distinct()
    used = files.stored(used, "used-tokens")
    lexicon, modifiers = tables.sentiment_lexicon(spark, base), tables.lexicon_modifiers(spark, base)
    known = lexicon.select("token").unionByName(modifiers.select("token"))
    return slang.slang_valences(used.join(known, "token", "left_anti"), vectors, lexicon.select("token", "valence").join(used, "token", "left_semi"))

"""Explicit schemas of the input tables and their Parquet readers.

Every reader passes its schema to ``spark.read`` so that no job infers types
from data, and column selection and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORUM_COMMENTS = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("link_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("score", T.LongType()),
        T.StructField("edited", T.BooleanType()),
        T.StructField("gildings", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCORED_COMMENTS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("gildings", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("neg", T.StringType()),
        T.StructField("neu", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("compound", T.StringType()),
        T.StructField("bin", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]
)

CHART_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("range", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRICE_POINTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("date_label", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("event", T.StringType()),
    ]
)

CHART_DESCRIPTORS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("range", T.StringType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("valence_sd", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.LongType())),
    ]
)

LEXICON_MODIFIERS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "forum_comments": FORUM_COMMENTS,
    "scored_comments": SCORED_COMMENTS,
    "chart_payloads": CHART_PAYLOADS,
    "price_points": PRICE_POINTS,
    "chart_descriptors": CHART_DESCRIPTORS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "lexicon_modifiers": LEXICON_MODIFIERS,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def forum_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forum_comments")


def scored_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scored_comments")


def chart_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chart_payloads")


def price_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_points")


def chart_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chart_descriptors")


def sentiment_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_lexicon")


def lexicon_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon_modifiers")

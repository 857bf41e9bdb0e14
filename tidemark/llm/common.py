"""Helpers shared by the corpus operators: tables kept between steps, batches of
texts inside tasks, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import join_spread
from tidemark.sources.files import stored as written

__all__ = ["ROWS_AT_ONCE", "WORD", "components", "join_spread", "read_table", "text_rows", "written"]

# Words are runs of anything but space, tab, newline, vertical tab, form feed
# and carriage return; bytes.split() cuts at exactly these six.
WORD = r"[^\x20\x09-\x0D]+"

# Texts that a task turns into Python strings at once.
ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """(ids, texts) of a few hundred rows at a time; columns: id, text.  A null text is empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, root) per linked node.

    ``root`` is the smallest node of the component.  Each round hangs every
    node's larger neighbours, then its smaller ones, under its smallest
    neighbour; the number of rounds grows with the logarithm of the longest
    path.  Self links and nulls are ignored.
    """
    stars = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == before or mark[0] == 0:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                stars.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        before = mark
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = written(small.unionByName(least.withColumnRenamed("m", "lo")).distinct(), "links")

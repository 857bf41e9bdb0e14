"""File sinks and sources of the jobs: headed CSV that round-trips any text,
and idempotent batch folders.

Every writer is safe to rerun: a batch is written to a folder named after its
batch id with overwrite, so a job restarted after a stop rewrites the same
folders.
"""

from __future__ import annotations

import csv
import os
import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.settings import checkpoint_dir

# CSV options under which quotes, commas, newlines, tabs, edge spaces, empty
# strings and non-ASCII text read back exactly as written.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

ROWS_PER_FILE = 1_000_000


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run's outputs, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder of this run.

    The rows are computed once, later steps read only the columns they use,
    and nothing is lost with an executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered_by(rows: DataFrame, key: str, row_id: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``rows`` dealt out for a table partitioned by ``key``, so that its number of files follows the data.

    All rows of a key go to one task, unless there are over ``rows_per_file``; then
    they are split over as many tasks as needed, by ``row_id``.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / rows_per_file).cast("int").alias("_parts"))
    # There are fewer of these keys than files.
    large = F.broadcast(counts.where("_parts > 1").withColumnRenamed(key, "_key"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(large, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("_part", F.pmod(F.xxhash64(row_id), parts))
    return dealt.repartition(key, "_part").drop("_key", "_parts", "_part")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple = ()) -> None:
    """Headed CSV; ``mode`` 'overwrite' for a first write, 'append' after."""
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    # Text that is the null marker itself, or an escaped one, gets one more backslash.
    df = df.withColumns(
        {n: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c) for n, c in texts.items() if n not in partition_by}
    )
    w = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with an explicit schema."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    texts = {f.name: F.col(f"`{f.name}`") for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns({n: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for n, c in texts.items()})


# What the prepare job needs of a raw comment file.
COMMENT_CSV = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("gildings", T.StringType()),
        T.StructField("subreddit", T.StringType()),
    ]
)


def csv_headers(spark: SparkSession, path: str) -> dict[tuple, list[str]]:
    """Files under ``path`` by the column names in their first line; files without any line are left out.

    Tasks look up the first lines, so a million files take no longer than their share of the cluster.
    """
    start = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), start.alias("start"), "value")
    # A file's first block is read by one task from the top, so the first line stays the first.
    first = lines.where("start").groupBy("file").agg(F.first("value").alias("line"))
    layouts = defaultdict(list)
    for line, names in first.groupBy("line").agg(F.sort_array(F.collect_list("file"))).collect():
        header = tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))
        layouts[header] += [unquote(name) for name in names]
    return layouts


def read_comment_csv(spark: SparkSession, path: str, schema: T.StructType = COMMENT_CSV) -> DataFrame:
    """The columns of ``schema`` from the headed CSV files under ``path``, each taken by its name.

    Files may order their columns differently and hold others; those with
    equal headers are read in one scan.  A file that lacks a column is an
    error.  Empty fields are null, and any other text stays as it is.  Files
    without any line are left out.
    """
    found = spark.createDataFrame([], schema)
    for header, names in csv_headers(spark, path).items():
        missing = [c for c in schema.names if c not in header]
        if missing and header:
            raise ValueError(f"{names[0]} has no column {', '.join(missing)}")
        if missing:
            continue
        # The first column of each name counts; others get a name of their own.
        columns = [c if c in schema.names and header.index(c) == n else f"_other{n}" for n, c in enumerate(header)]
        texts = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        rows = spark.read.schema(texts).options(**CSV_READ_OPTIONS | {"nullValue": ""}).csv(names)
        found = found.unionByName(
            rows.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema])
        )
    return found


# ---------------------------------------------------------------- batches


def batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={int(batch_id)}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt.

    A batch that is re-run after a failure overwrites the same folder, so
    each input row lands in the table exactly once.
    """
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))

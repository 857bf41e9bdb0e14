"""Removal of lines that many documents share, such as menus, footers and licence notes.

Lines are known by two 64-bit hashes.  How many documents hold each one is kept
in runs: tables bucketed and sorted by hash, so that Spark merges them without
dealing their rows out again.  A new batch of documents is counted, loses the
lines that the runs already know as frequent in a merge anti-join, and becomes a
run itself.  Two runs of a level are merged into one of the next level, so the
number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import ascii_lower
from tidemark.llm.common import join_spread, written
from tidemark.sources.files import run_folder

MIN_DOCUMENTS = 10
# A table that comes as a whole is counted in so many batches.
BATCHES = 8
WHITE_SPACE = " \t\n\x0b\f\r"
HASH = ["hash", "check"]


class LineRuns:
    """The number of documents that hold each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.min_documents = spark, min_documents
        self.runs: dict[int, str] = {}  # level: table

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``lines`` (hash, check) has each line of a document once."""
        counts = lines.groupBy(*HASH).agg(F.count("*").alias("documents"))
        for name in self.runs.values():
            frequent = self.spark.table(name).where(F.col("documents") >= self.min_documents).select(*HASH)
            counts = counts.join(frequent.hint("merge"), HASH, "left_anti")
        self.store(self.sorted_run(counts), 0)

    def sorted_run(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows = counts.write.bucketBy(buckets, *HASH).sortBy(*HASH)
        rows.option("path", run_folder(self.spark, "line-run")).saveAsTable(name)
        return name

    def store(self, name: str, level: int) -> None:
        while level in self.runs:
            name, level = self.merged(self.runs.pop(level), name), level + 1
        self.runs[level] = name

    def merged(self, one: str, other: str) -> str:
        """One run from two, which are merged where they lie and then forgotten."""
        left = self.spark.table(one)
        right = self.spark.table(other).withColumnRenamed("documents", "more")
        counts = left.join(right.hint("merge"), HASH, "full").select(
            *HASH, (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents")
        )
        name = self.sorted_run(counts)
        for merged in (one, other):
            self.spark.sql(f"DROP TABLE {merged}")
        return name

    def frequent(self) -> DataFrame:
        """(hash, check, n) of the lines that at least ``min_documents`` documents hold, once no batch is to follow.

        ``n`` stops growing when a line is known as frequent.
        """
        if not self.runs:
            return self.spark.createDataFrame([], "hash long, check long, n long")
        while len(self.runs) > 1:
            low, level = sorted(self.runs)[:2]
            self.store(self.runs.pop(low), level)
        (name,) = self.runs.values()
        counts = self.spark.table(name).where(F.col("documents") >= self.min_documents)
        found = written(counts.withColumnRenamed("documents", "n"), "frequent-lines")
        self.spark.sql(f"DROP TABLE {name}")
        self.runs.clear()
        return found


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc, at, hash, check, first) of every line of ``docs`` (doc, text) that isn't blank.

    ``at`` is the line's place in the text, and ``first`` marks one line among
    those that are alike within a document.
    """
    bare = F.transform(F.split("text", "\n"), lambda line: ascii_lower(F.btrim(line, F.lit(WHITE_SPACE))))
    hashes = F.transform(
        bare, lambda k, at: F.when(k != "", F.struct(F.xxhash64(k).alias("hash"), F.xxhash64(F.lit(1), k).alias("check"), at.alias("at")))
    )
    # The explode of a single element keeps the sorted list from being made anew for each of its lines.
    lists = docs.select("doc", F.explode(F.array(F.array_sort(F.array_compact(hashes)))).alias("lines"))
    lines = lists.select("doc", "lines", F.posexplode("lines").alias("n", "line"))
    before = F.get("lines", F.col("n") - 1)
    alike = (before["hash"] == F.col("line.hash")) & (before["check"] == F.col("line.check"))
    return lines.select("doc", "line.*", (~F.coalesce(alike, F.lit(False))).alias("first"))


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_text) of every document of ``docs`` (doc_id, text).

    Lines are cut at newlines and compared without white space at their ends and
    without regard to the case of A-Z.  One that at least ``min_documents``
    documents hold goes wherever it stands; the others are joined by newlines.
    Blank lines always stay.  A null or empty text is one empty line.  Each row
    counts as a document of its own, rows with an equal or null doc_id too.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.struct("doc_id", F.xxhash64(text).alias("content")).alias("doc"))
    path = run_folder(spark, "lines")
    batch = F.pmod(F.xxhash64("doc"), F.lit(batches)).alias("batch")
    hashed_lines(docs).select("*", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc struct<doc_id: long, content: long>, at int, hash long, check long, first boolean, batch int").parquet(path)

    runs = LineRuns(spark, min_documents)
    for n in range(batches):
        runs.add(lines.where((F.col("batch") == n) & F.col("first")))

    dropped = join_spread(lines.select("doc", "at", *HASH), runs.frequent(), HASH).groupBy("doc").agg(F.collect_set("at").alias("dropped"))
    found = docs.select("doc_id", "doc", F.split("text", "\n").alias("lines")).join(dropped.hint("shuffle_merge"), "doc", "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return found.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n").alias("kept_text"),
    )

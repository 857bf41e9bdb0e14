"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by the ordered list of its nearest reference points
(pivots).  Inverted lists, one per pivot, bring vectors together; two of them
are compared by cosine only if their descriptions share enough pivots.  Exact
copies are indexed once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import components, written

MIN_COSINE = 0.93
# Pivots each vector is described by, and how many of them near vectors must share.
DESCRIBED_BY = 10
SHARED_PIVOTS = 2
# More pivots as the table grows keep the inverted lists short; the bound keeps them a small broadcast.
PIVOTS_PER_ROOT = 4
MAX_PIVOTS = 16_384
# Pivots are less alike than this.
PIVOT_COSINE = 0.7
# Vectors of an inverted list compared in one step; longer lists are cut up.
LIST_ROWS = 2048


def unit_rows(column: pa.Array) -> np.ndarray:
    """A matrix of the vectors in ``column``, in double precision and of length 1."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lengths), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """Reference points: a sample of the vectors by hash, its size following the square root of ``rows``.

    A sampled vector close to one already chosen is passed over: a crowd of
    near copies would otherwise be described by pivots that barely differ.
    """
    count = int(min(MAX_PIVOTS, max(DESCRIBED_BY, PIVOTS_PER_ROOT * rows**0.5)))
    picked = vectors.orderBy(F.xxhash64("vec_id", F.lit("pivot"))).limit(count).select("embedding").toArrow()
    if not picked.num_rows:
        return np.zeros((0, 1))
    sample = unit_rows(picked.column(0).combine_chunks())
    chosen, n = np.empty_like(sample), 0
    for vector in sample:
        if not n or (chosen[:n] @ vector).max() < PIVOT_COSINE:
            chosen[n] = vector
            n += 1
    return chosen[:n]


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, label, copies, embedding) with ``near``, their nearest pivots in order."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                cosines = unit_rows(part.column(3)) @ shared.value.T
                near = np.argsort(-cosines, axis=1, kind="stable")[:, :DESCRIBED_BY].astype(np.int32)
                offsets = np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "near"])

    schema = "vec_id long, label string, copies long, embedding array<double>, near array<int>"
    return vectors.select("vec_id", "label", "copies", "embedding").mapInArrow(run, schema)


def compare_list(group: pa.Table, min_cosine: float) -> pa.Table:
    """Rows (vec_id, other, links) of one part of an inverted list.

    Each pair that is near is counted in the list of its lowest shared pivot
    only.  ``links`` is how many vectors a vector is linked to here; ``other``
    is set instead on rows that connect linked vectors, one less than there are.
    """
    ids, copies, part = (group.column(n).to_numpy() for n in ("vec_id", "copies", "part"))
    pivot = group.column("pivot")[0].as_py()
    between = group.column("lo")[0].as_py() != group.column("hi")[0].as_py()
    near = group.column("near").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    rows = unit_rows(group.column("embedding").combine_chunks())
    names, codes = np.unique(near, return_inverse=True)
    described = np.zeros((len(ids), len(names)), np.float32)
    np.put_along_axis(described, codes.reshape(near.shape), 1, axis=1)
    lower = described[:, names < pivot]

    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    connecting: list[tuple[int, int]] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for at in range(0, len(ids), 256):
        some = slice(at, at + 256)
        linked = described[some] @ described.T >= min(SHARED_PIVOTS, near.shape[1])
        linked &= lower[some] @ lower.T == 0
        linked &= rows[some] @ rows.T >= min_cosine
        linked &= ids[some, None] != ids
        if between:
            linked &= part[some, None] != part
        links[some] += linked @ copies
        for i in np.flatnonzero(linked.any(axis=1)):
            others = np.flatnonzero(linked[i])
            for j in others[root[others] != root[at + i]]:
                a, b = find(at + i), find(j)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    connecting.append((ids[a], ids[b]))
            root[others] = root[at + i] = find(at + i)
    counted = np.flatnonzero(links)
    pairs = np.array(connecting, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "vec_id": np.concatenate([ids[counted], pairs[:, 0]]),
            "other": pa.array([None] * len(counted) + pairs[:, 1].tolist(), pa.int64()),
            "links": np.concatenate([links[counted], np.zeros(len(pairs), np.int64)]),
        }
    )


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label are linked at a cosine of ``min_cosine`` or more.
    ``component_id`` is the smallest vec_id reachable over links, and ``kept``
    marks that vector.  A null or zero vector, one with a null or non-finite
    component, and one without a label link with nothing.  Vectors must be
    equally long.  Repeated rows link with each other; other columns are ignored.
    """
    usable = F.expr(
        """label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0)
           AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    )
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    content = F.when(F.col("usable"), F.struct("label", "embedding"))
    distinct = (
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    distinct = written(distinct, "vectors")
    found = written(index_links(distinct, min_cosine), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(found.where("other IS NOT NULL").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    classes = distinct.join(links, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    classes = classes.select(
        F.struct("label", "embedding").alias("content"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
    )
    return (
        rows.select("vec_id", content.alias("content"))
        .join(classes, "content", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def index_links(distinct: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link counts and connecting pairs (vec_id, other, links) of distinct vectors (vec_id, label, copies, embedding)."""
    described = written(describe(distinct, choose_pivots(distinct, distinct.count())), "described-vectors")
    entries = described.withColumn("pivot", F.explode("near"))
    lengths = entries.groupBy("label", "pivot").count().where("count > 1")
    parts = F.ceil(F.col("count") / LIST_ROWS).cast("int")
    return (
        entries.join(lengths, ["label", "pivot"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("lo", F.least("part", "other_part"))
        .withColumn("hi", F.greatest("part", "other_part"))
        .drop("count", "other_part")
        .groupBy("label", "pivot", "lo", "hi")
        .applyInArrow(lambda group: compare_list(group, min_cosine), "vec_id long, other long, links long")
    )

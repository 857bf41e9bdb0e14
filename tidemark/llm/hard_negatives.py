"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Each positive of an anchor opens a window of scores that ends at the positive's
own score.  The windows overlap, but their upper limits cut the scores into
disjoint slots.  Tasks keep the best few vectors of each slot only, and one pass
over the slots from the lowest upwards merges them into the answers of all
windows.  Anchors are compared with all vectors in blocks: a bounded block
of anchors is sent to every task, and the vectors stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import written

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive's score.
LOWEST_PERCENT = 80
# Anchors of a block, and vectors compared with them in one step.
ANCHORS_AT_ONCE = 4096
VECTORS_AT_ONCE = 256
# New candidates that are gathered before the best are picked out again.
MAX_WAITING = 200_000
ANY_SCORE = np.iinfo(np.int64).max
BEST = "anchor_id long, slot int, score long, vec_id long"


@dataclass
class Block:
    """Anchors and the upper limits of their slots, highest first, with the lowest score of use."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray
    lowest: np.ndarray


def matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles are exact, and much faster, as long as sums stay below 2**53."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


class BestOfSlots:
    """The ``keep`` best vectors of each slot of each anchor: highest score first, ties by smaller vec_id."""

    def __init__(self, block: Block, same_label: bool, keep: int):
        self.block, self.same_label, self.keep = block, same_label, keep
        self.slots = block.limits.shape[1]
        self.found = [np.zeros(0, np.int64)] * 3  # slot number over all anchors, score, vec_id
        self.waiting: list[tuple] = []
        self.enough = np.full(len(block.ids) * self.slots, np.iinfo(np.int64).min)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        block = self.block
        scores = inner_products(block.vectors, vectors)
        use = (block.labels[:, None] == labels) == self.same_label
        use &= (block.ids[:, None] != ids) & (scores <= block.limits[:, :1]) & (scores >= block.lowest[:, None])
        anchor, row = np.nonzero(use)
        score = scores[anchor, row]
        slot = anchor * self.slots + (score[:, None] <= block.limits[anchor]).sum(axis=1) - 1
        good = score >= self.enough[slot]
        self.waiting.append((slot[good], score[good], ids[row[good]]))
        if sum(len(new[0]) for new in self.waiting) > MAX_WAITING:
            self.pick()

    def pick(self) -> None:
        found = [np.concatenate(columns) for columns in zip(self.found, *self.waiting)]
        self.waiting = []
        slot, score, ids = (column[np.lexsort((found[2], -found[1], found[0]))] for column in found)
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        rank = np.arange(len(slot)) - np.repeat(starts, np.diff(starts, append=len(slot)))
        self.found = [column[rank < self.keep] for column in (slot, score, ids)]
        last = rank == self.keep - 1
        self.enough[slot[last]] = score[last]

    def batch(self) -> pa.RecordBatch:
        self.pick()
        slot, score, ids = self.found
        columns = [self.block.ids[slot // self.slots], (slot % self.slots).astype(np.int32), score, ids]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "vec_id"])


def best_of_slots(vectors: DataFrame, block: Block, same_label: bool, keep: int) -> DataFrame:
    """(anchor_id, slot, score, vec_id): at most ``keep`` rows for each slot from every task."""
    shared = vectors.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestOfSlots(shared.value, same_label, keep)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(at, VECTORS_AT_ONCE)
                best.add(part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(2)))
        yield best.batch()

    rows = vectors.select("vec_id", "label", "vector").mapInArrow(run, BEST)
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("place") <= keep)


def window_answers(positives: DataFrame, slots: DataFrame, keep: int, lowest_percent: int) -> DataFrame:
    """For each positive, the best of its slot and of all lower ones, as far as they lie in its window."""
    tops = slots.groupBy("anchor_id", "slot").agg(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")).alias("tops"))
    upwards = Window.partitionBy("anchor_id").orderBy(F.desc("slot"))
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("tops").over(upwards))), 1, keep)
    answers = positives.join(tops, ["anchor_id", "slot"], "left").withColumn("best", merged)
    # As decimals, since 100 times a score can exceed a long.
    lowest = F.col("positive_score").cast("decimal(20,0)") * lowest_percent
    near = F.filter("best", lambda x: (-x["below"]).cast("decimal(20,0)") * 100 >= lowest)
    near = F.filter(near, lambda x: -x["below"] <= F.col("positive_score"))
    return answers.select("anchor_id", "positive_id", "positive_score", F.posexplode(near).alias("place", "x")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("x.vec_id").alias("negative_id"),
        "positive_score", (-F.col("x.below")).alias("negative_score"),
    )


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_percent: int = LOWEST_PERCENT,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    ``vectors`` has vec_id, label and vector, a list of whole numbers; scores
    are inner products.  An anchor's positives are the ``positives`` other
    vectors of its label with the highest scores.  Each gets the ``negatives``
    best vectors of other labels that score at most as high as it does and at least
    ``lowest_percent`` percent of that.  Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null in the vector, take
    no part.  An anchor that lacks positives or negatives has fewer rows, or none.
    Of rows that repeat an anchor's vec_id one is the anchor; as positives and
    negatives repeated rows each take a place of their own.  Vectors must be
    equally long.  Other columns are ignored.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", F.isnull) & F.col("vec_id").isNotNull()
    rows = vectors.where(usable & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), F.col("vector").cast("array<long>"), is_anchor.alias("is_anchor")
    )
    rows = written(rows, "vectors")
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
    anchors = written(anchors.select("vec_id", "a.*"), "anchors")
    blocks = -(-anchors.count() // anchors_at_once)
    found = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for n in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).orderBy("vec_id").toArrow().combine_chunks()
        if part.num_rows:
            found = found.unionByName(written(mine_block(rows, part, positives, negatives, lowest_percent), "hard-negatives"))
    return found


def mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, lowest_percent: int) -> DataFrame:
    """The rows of ``mine`` for one block of anchors (vec_id, label, vector)."""
    ids, labels = anchors.column(0).to_numpy(), anchors.column(1).to_numpy()
    vectors = matrix(anchors.column(2).combine_chunks())
    open_slot = np.full((len(ids), 1), ANY_SCORE)
    block = Block(ids, labels, vectors, open_slot, np.full(len(ids), np.iinfo(np.int64).min))
    alike = best_of_slots(rows, block, True, positives).select(
        "anchor_id", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    alike = written(alike, "positives")

    # Slots of positives that an anchor lacks stay below all scores; windows of negative scores are empty.
    limits = np.full((len(ids), positives), np.iinfo(np.int64).min)
    scores = alike.select("anchor_id", "slot", "positive_score").toArrow()
    at = np.searchsorted(ids, scores.column(0).to_numpy())
    limits[at, scores.column(1).to_numpy()] = scores.column(2).to_numpy()
    least = np.where(limits >= 0, limits, ANY_SCORE).min(axis=1)
    lowest = np.where(least < ANY_SCORE, least // 100 * lowest_percent, ANY_SCORE)
    best = best_of_slots(rows, Block(ids, labels, vectors, limits, lowest), False, negatives)
    return window_answers(alike, best, negatives, lowest_percent)

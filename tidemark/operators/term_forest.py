"""Random forest over sparse term weights.

Spark ML's forest writes out every row as wide as the vocabulary.  A comment
holds a few dozen of these terms, so here rows keep only the terms they have; a
term's missing weights are what is left of the node's total.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.settings import spread_input

# Tasks carry this module's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_AT_ONCE = 4096
# Chances that a bootstrap sample holds a row at most 0, 1, 2, ... times.
POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])


def entries(features: str) -> tuple[Column, Column]:
    """The places that a vector names, and the weights there."""
    vector = F.unwrap_udt(features)
    return F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, n: n)), vector["values"]


def term_steps(rows: DataFrame, max_bins: int) -> DataFrame:
    """(place, step): the weights at which a term may split rows.

    These are all its different weights, or, from ``max_bins`` on, the upper ends of
    ranges that hold about equally many rows.
    """
    pairs = rows.select(F.explode(F.arrays_zip(F.col("places").alias("place"), F.col("weights").alias("weight"))).alias("e")).select("e.*")
    counts = pairs.where("weight > 0").groupBy("place", "weight").agg(F.count("*").alias("n"))
    term = Window.partitionBy("place")
    share = F.sum("n").over(term.orderBy("weight")) / F.sum("n").over(term)
    step = F.when(F.count("*").over(term) < max_bins, F.col("weight")).otherwise(F.ceil(share * (max_bins - 1)).cast("double"))
    return counts.withColumn("range", step).groupBy("place", "range").agg(F.max("weight").alias("step")).select("place", "step")


def times_drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often the tree's bootstrap sample holds each row, by the row's key alone."""
    mixed = keys + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return np.searchsorted(POISSON, (mixed >> np.uint64(11)) * 2.0**-53, side="right")


def flat(lists: pa.ListArray, values: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, value) of every entry."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy(), values.flatten().to_numpy()


def nodes_reached(count: int, row: np.ndarray, place: np.ndarray, value: np.ndarray, terms: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The node at which each row ends in each tree.

    ``terms`` and ``cuts`` have a line for each tree: the term that a node asks for, -1
    at a leaf, and the highest value that goes left.  Node n leads to 2n + 1 and 2n + 2.
    """
    asked = np.unique(terms[terms >= 0])
    nodes = np.zeros((count, len(terms)), np.int64)
    if not len(asked):
        return nodes
    column = np.searchsorted(asked, place).clip(max=len(asked) - 1)
    known = asked[column] == place
    table = np.zeros((count, len(asked)), value.dtype)
    table[row[known], column[known]] = value[known]
    columns, tree, rows = np.searchsorted(asked, terms), np.arange(len(terms)), np.arange(count)[:, None]
    while True:
        inner = terms[tree, nodes] >= 0
        if not inner.any():
            return nodes
        right = table[rows, columns[tree, nodes].clip(max=len(asked) - 1)] > cuts[tree, nodes]
        nodes = np.where(inner, 2 * nodes + 1 + right, nodes)


class TermForest(Estimator):
    """Random forest with Gini impurity; each node chooses among the square root of all terms.

    A row's part in each tree follows from ``id_col``, so the same rows give the
    same forest however they are partitioned.  Labels are whole numbers from 0.
    """

    def __init__(self, num_trees: int, max_depth: int, max_bins: int, seed: int, features_col: str = "features", label_col: str = "label", id_col: str = "record_id"):
        super().__init__()
        self.num_trees, self.max_depth, self.max_bins, self.seed = num_trees, max_depth, max_bins, seed
        self.features_col, self.label_col, self.id_col = features_col, label_col, id_col

    def _fit(self, dataset: DataFrame) -> TermForestModel:
        places, weights = entries(self.features_col)
        key = F.xxhash64(F.lit(self.seed), self.id_col)
        rows = spread_input(dataset.select(key.alias("key"), F.col(self.label_col).cast("int").alias("label"), places.alias("places"), weights.alias("weights"))).persist()
        last = rows.agg(F.max("label")).first()[0]
        if last is None:
            raise ValueError("there are no rows to learn from")
        found = term_steps(rows, self.max_bins).orderBy("place", "step").toArrow()
        place, steps = (found.column(n).to_numpy() for n in ("place", "step"))
        known, starts, sizes = np.unique(place, return_index=True, return_counts=True)
        binned = binned_rows(rows, known, starts, sizes, steps).persist()
        terms, cuts, shares = self._grow(binned, len(known), int(sizes.max(initial=1)), max(last + 1, 2))
        binned.unpersist()
        rows.unpersist()
        # From numbers of terms and steps to places and weights.
        inner = terms >= 0
        weights_at = np.zeros(cuts.shape)
        above = inner & (cuts > 0)
        weights_at[above] = steps[starts[terms[above]] + cuts[above] - 1]
        terms[inner] = known[terms[inner]]
        return TermForestModel()._set(terms=terms.tolist(), cuts=weights_at.tolist(), shares=shares.tolist(), featuresCol=self.features_col)

    def _grow(self, rows: DataFrame, known: int, bins: int, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms, cuts (as numbers of steps) and class shares of all nodes, one pass over the rows for each level."""
        rng = np.random.default_rng(self.seed)
        shape = self.num_trees, 2 ** (self.max_depth + 1) - 1
        terms, cuts, shares = np.full(shape, -1), np.zeros(shape, np.int64), np.zeros((*shape, classes))
        choices = math.ceil(math.sqrt(known))
        unsplit = [(tree, 0) for tree in range(self.num_trees)]
        for _ in range(self.max_depth):
            drawn = {node: np.sort(rng.choice(known, choices, replace=False)) for node in unsplit}
            unsplit = []
            for r in best_splits(rows, terms, cuts, drawn, known, bins, classes).collect():
                shares[r.tree, r.node] = np.array(r.left) + r.right
                if r.gain > 1e-9:
                    terms[r.tree, r.node], cuts[r.tree, r.node] = drawn[r.tree, r.node][r.choice], r.cut
                    shares[r.tree, 2 * r.node + 1], shares[r.tree, 2 * r.node + 2] = r.left, r.right
                    # A node of one class stays a leaf.
                    unsplit += [(r.tree, 2 * r.node + n) for n, side in ((1, r.left), (2, r.right)) if np.count_nonzero(side) > 1]
            unsplit.sort()
            if not unsplit:
                break
        return terms, cuts, shares / shares.sum(axis=2, keepdims=True).clip(min=1)


def binned_rows(rows: DataFrame, known: np.ndarray, starts: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> DataFrame:
    """``rows`` with terms numbered as in ``known`` and each weight as the number, from 1, of the step that it falls under."""
    shared = rows.sparkSession.sparkContext.broadcast((known, starts, sizes, steps))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, starts, sizes, steps = shared.value
        for batch in batches:
            row, place, weight = flat(batch.column(2), batch.column(3))
            used = weight > 0
            row, weight, term = row[used], weight[used], np.searchsorted(known, place[used])
            step = np.ones(len(row), np.int16)
            for n in range(sizes.max(initial=1) - 1):
                more = np.flatnonzero(sizes[term] > n + 1)
                step[more] += weight[more] > steps[starts[term[more]] + n]
            ends = np.concatenate([[0], np.bincount(row, minlength=batch.num_rows).cumsum()]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(a)) for a in (term.astype(np.int32), step)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["key", "label", "terms", "steps"])

    return rows.mapInArrow(run, "key long, label int, terms array<int>, steps array<smallint>")


def best_splits(rows: DataFrame, terms: np.ndarray, cuts: np.ndarray, drawn: dict[tuple[int, int], np.ndarray], known: int, bins: int, classes: int) -> DataFrame:
    """For each node in ``drawn`` the best split by one of the terms drawn for it, with the class counts on both sides."""
    choices = len(next(iter(drawn.values())))
    cells = choices * bins * classes
    wanted = {}
    for tree in sorted({tree for tree, _ in drawn}):
        nodes = np.array([node for t, node in drawn if t == tree])
        # Pairs of node and term, in order.
        wanted[tree] = nodes, np.concatenate([n * known + drawn[tree, node] for n, node in enumerate(nodes)])
    shared = rows.sparkSession.sparkContext.broadcast((terms, cuts, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, cuts, wanted = shared.value
        sums = {tree: (np.zeros(len(pairs) * bins * classes), np.zeros(len(nodes) * classes)) for tree, (nodes, pairs) in wanted.items()}
        asked = {tree: np.isin(np.arange(known), pairs % max(known, 1)) for tree, (_, pairs) in wanted.items()}
        for part in (b.slice(n, ROWS_AT_ONCE) for b in batches for n in range(0, b.num_rows, ROWS_AT_ONCE)):
            keys, label = part.column(0).to_numpy().view(np.uint64), part.column(1).to_numpy()
            row, term, step = flat(part.column(2), part.column(3))
            reached = nodes_reached(len(label), row, term, step, terms, cuts)
            for tree, (nodes, pairs) in wanted.items():
                times = times_drawn(keys, tree)
                node = np.searchsorted(nodes, reached[:, tree]).clip(max=len(nodes) - 1)
                times[nodes[node] != reached[:, tree]] = 0
                by_term, by_node = sums[tree]
                by_node += np.bincount(node * classes + label, times, len(by_node))
                used = np.flatnonzero(asked[tree][term])
                used = used[times[row[used]] > 0]
                pair = node[row[used]] * known + term[used]
                at = np.searchsorted(pairs, pair).clip(max=max(len(pairs) - 1, 0))
                hit = pairs[at] == pair
                used, at = used[hit], at[hit]
                by_term += np.bincount((at * bins + step[used] - 1) * classes + label[row[used]], times[row[used]], len(by_term))
        for tree, (nodes, _) in wanted.items():
            by_term, by_node = (s.reshape(len(nodes), -1) for s in sums[tree])
            lines = [np.concatenate(pair) for pair in zip(by_term, by_node)]
            filled = [np.flatnonzero(line) for line in lines]
            columns = [[tree] * len(nodes), nodes, filled, [line[at] for line, at in zip(lines, filled)]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "node", "cells", "sums"])

    def impurity(counts: np.ndarray) -> np.ndarray:
        size = counts.sum(axis=-1)
        return size - (counts**2).sum(axis=-1) / size.clip(min=1)

    def choose(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, cell, value = flat(*(group.column(n).combine_chunks() for n in ("cells", "sums")))
        sums = np.bincount(cell, value, cells + classes)
        total, by_step = sums[cells:], sums[:cells].reshape(choices, bins, classes)
        # Rows without the term go left at every step.
        without = total - by_step.sum(axis=1)
        left = np.concatenate([without[:, None], by_step[:, :-1]], axis=1).cumsum(axis=1)
        gain = impurity(total) - impurity(left) - impurity(total - left)
        choice, cut = np.unravel_index(gain.argmax(), gain.shape) if gain.size else (0, 0)
        side = left[choice, cut] if gain.size else total
        best = {"tree": key[0].as_py(), "node": key[1].as_py(), "choice": int(choice), "cut": int(cut)}
        best |= {"gain": float(gain.max(initial=0)), "left": side.tolist(), "right": (total - side).tolist()}
        schema = [(n, pa.int32()) for n in ("tree", "node", "choice", "cut")] + [("gain", pa.float64())]
        return pa.Table.from_pylist([best], pa.schema(schema + [(n, pa.list_(pa.float64())) for n in ("left", "right")]))

    counted = rows.mapInArrow(count, "tree int, node int, cells array<int>, sums array<double>")
    return counted.groupBy("tree", "node").applyInArrow(choose, "tree int, node int, choice int, cut int, gain double, left array<double>, right array<double>")


class TermForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``rawPrediction``, ``probability`` and ``prediction``; can be saved as part of a pipeline."""

    terms = Param(Params._dummy(), "terms", "for each tree, the place that each node asks for; -1 at leaves")
    cuts = Param(Params._dummy(), "cuts", "for each tree, the highest weight that goes left at each node")
    shares = Param(Params._dummy(), "shares", "for each tree, the share of each class at each node")
    featuresCol = Param(Params._dummy(), "featuresCol", "the column of sparse vectors")

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault("terms"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms, cuts, shares = (np.array(self.getOrDefault(n)) for n in ("terms", "cuts", "shares"))

        @F.arrow_udf("array<double>")
        def votes(places: pa.Array, weights: pa.Array) -> pa.Array:
            found = [np.zeros((0, shares.shape[2]))]
            for n in range(0, len(places), ROWS_AT_ONCE):
                part = places.slice(n, ROWS_AT_ONCE)
                nodes = nodes_reached(len(part), *flat(part, weights.slice(n, ROWS_AT_ONCE)), terms, cuts)
                found.append(shares[np.arange(len(terms)), nodes].sum(axis=1))
            summed = np.concatenate(found)
            return pa.ListArray.from_arrays(np.arange(len(summed) + 1, dtype=np.int32) * summed.shape[1], summed.ravel())

        voted = dataset.withColumn("_votes", votes(*entries(self.getOrDefault("featuresCol"))))
        total = F.aggregate("_votes", F.lit(0.0), lambda a, b: a + b)
        return voted.withColumns(
            {
                "rawPrediction": array_to_vector("_votes"),
                "probability": array_to_vector(F.transform("_votes", lambda v: v / total)),
                "prediction": (F.array_position("_votes", F.array_max("_votes")) - 1).cast("double"),
            }
        ).drop("_votes")

"""Exact "first n rows per group" selection without one giant window.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` puts every row of a
group into one task; with three sentiment bins that is three tasks for the
whole table.  Here the order key is cut into equal-count buckets (from an
approximate quantile sketch).  A small table of row counts per (group,
bucket) is prefix-summed; buckets wholly below the cut are kept as they are,
buckets above it are dropped, and only the one boundary bucket per group is
ranked.  Usually a window does that.  If many rows share one order key, as after
a bulk load with a single ingestion time, their bucket is too large for it and
is sorted by all order columns over many tasks instead.  The result is exact: the
sketch only decides bucket sizes, never which rows are kept.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.files import stored

# Rows per bucket that one window task ranks comfortably.
TARGET_BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 100_000
# A window ranks buckets of up to so many times the rows aimed at.
LARGEST_WINDOW = 4
# Bound of the (group, bucket) status table that is broadcast.
MAX_STATUS_ROWS = 5_000_000


def sorted_ranges(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` sorted over many tasks; ``_place`` numbers the range in its upper bits and the row in the lower 33."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered-rows")


def rank_over_many_tasks(rows: DataFrame, group_cols: list, order_cols: list) -> DataFrame:
    """``rows`` with their ``_rank`` from 1 within each group, in ``order_cols`` order.

    The rows are dealt out in ranges of group and order, and sorted within them.
    A row's rank is its place in its range plus what earlier ranges hold of its group.
    """
    ordered = sorted_ranges(rows, [*(F.col(c) for c in group_cols), *order_cols])
    part = F.shiftright("_place", 33)
    ranges = ordered.groupBy(*group_cols, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    # At most one row for each task and one for each group.
    ranked = ordered.withColumn("_part", part).join(F.broadcast(ranges), [*group_cols, "_part"])
    return ranked.withColumn("_rank", F.col("_earlier") + F.col("_place") - F.col("_first") + 1).drop(
        "_place", "_part", "_first", "_earlier"
    )


def keep_first_rows(
    df: DataFrame,
    limit: int,
    group_cols: list,
    order_cols: list,
    order_key: Column,
    total_rows: int | None = None,
    target_bucket_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Keep, per group, the first ``limit`` rows in ``order_cols`` order.

    ``order_key`` is a numeric column that never decreases along
    ``order_cols`` (for example the epoch micros of the first order column);
    it only decides the buckets.  Ties on ``order_cols`` are broken
    arbitrarily.  ``df`` is scanned three times (count, sketch, selection), so
    callers pass a materialised table.
    """
    if limit <= 0:
        return df.limit(0)
    d = df.withColumn("_okey", F.coalesce(order_key.cast("double"), F.lit(float("-inf"))))
    total = total_rows if total_rows is not None else d.count()
    n_buckets = int(min(max(1, math.ceil(total / max(target_bucket_rows, 1))), MAX_BUCKETS))
    splits: list = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        qs = d.approxQuantile("_okey", probs, 1.0 / (4 * n_buckets))
        splits = sorted({q for q in qs if q is not None and math.isfinite(q)})
    if splits:
        edges = [float("-inf")] + splits + [float("inf")]
        d = Bucketizer(splits=edges, inputCol="_okey", outputCol="_bucket", handleInvalid="keep").transform(d)
    else:
        d = d.withColumn("_bucket", F.lit(0.0))

    keys = list(group_cols) + ["_bucket"]
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    status = (
        counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        .where(F.col("_before") < F.lit(limit))
        .withColumn("_whole", F.col("_before") + F.col("_cnt") <= F.lit(limit))
        .select(*keys, "_before", "_whole", "_cnt")
    )
    size = status.agg(F.count("*").alias("rows"), F.max(F.when(~F.col("_whole"), F.col("_cnt"))).alias("edge")).first()
    status = F.broadcast(status) if size["rows"] <= MAX_STATUS_ROWS else status
    tagged = d.join(status.drop("_cnt"), keys, "inner")
    whole = tagged.where(F.col("_whole"))
    edge = tagged.where(~F.col("_whole"))
    if (size["edge"] or 0) <= max(target_bucket_rows, 1) * LARGEST_WINDOW:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        edge = edge.withColumn("_rank", rank)
    else:
        edge = rank_over_many_tasks(edge, keys, order_cols)
    edge = edge.where(F.col("_before") + F.col("_rank") <= F.lit(limit))
    helpers = ["_okey", "_bucket", "_before", "_whole"]
    return whole.drop(*helpers).unionByName(edge.drop(*helpers, "_rank")).select(*df.columns)

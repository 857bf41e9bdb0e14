"""Shards of documents along a Hilbert curve over several metadata dimensions.

Each dimension is cut into levels that hold about equally many documents.  A
Hilbert curve through the resulting cells visits neighbours one after another,
so a shard, a run of the curve, spans a narrow range of every dimension, and a
reader that filters on any of them can skip most files by their statistics.
Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_spread, written

SHARDS = 40
LEVEL_BITS = 5
# A cell of the curve is ranked in parts of about this many documents, or more where the parts of all cells
# would outnumber RANKED_PARTS.
RANKED_ROWS = 1_000
RANKED_PARTS = 100_000
ROW_OVERHEAD_BYTES = 16


def text_levels(rows: DataFrame, column: str, level: str, bits: int) -> DataFrame:
    """``rows`` with the ``level`` of each value of the text ``column``.

    The distinct values are put in order and cut where the rows before them
    pass another equal share.  They are first summed up in ranges, so that no
    task orders all of them.  A null has the lowest level.
    """
    counts = rows.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("n"))
    ordered = written(counts.repartitionByRange("_value").withColumn("_range", F.spark_partition_id()), "values")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("_range").agg(F.sum("n").alias("_rows"))
    earlier, every = F.sum("_rows").over(before), F.sum("_rows").over(Window.partitionBy())
    ranges = ranges.select("_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"), every.alias("_all"))
    within = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("_earlier") + F.coalesce(F.sum("n").over(within), F.lit(0))
    placed = ordered.join(F.broadcast(ranges), "_range").withColumn("_place", place)
    levels = placed.select(F.struct("_value").alias("_key"), "n", F.expr(f"int({1 << bits} * _place div _all)").alias(level))
    keyed = rows.withColumn("_key", F.struct(F.col(column).alias("_value")))
    return join_spread(keyed, written(levels, "levels"), "_key").drop("_key")


def hilbert_index(cells: DataFrame, levels: list[str], bits: int = LEVEL_BITS) -> DataFrame:
    """``cells`` with the position ``curve`` of each row's levels on a Hilbert curve.

    Skilling's method: from the highest bit plane down, undo the turn or swap
    that each axis causes, take the Gray code, and interleave the bits.
    """
    last = len(levels) - 1
    steps = ", ".join(f"(bigint({1 << b}), {axis})" for b in range(bits - 1, 0, -1) for axis in range(len(levels)))
    steps = f"transform(array({steps}), s -> struct(s.col1 AS q, s.col2 AS axis))"
    axes = ", ".join(f"bigint(`{c}`)" for c in levels)
    undone = f"""aggregate({steps}, array({axes}), (x, s) -> transform(x, (v, i) -> CASE
        WHEN x[s.axis] & s.q != 0 THEN if(i = 0, v ^ (s.q - 1), v)
        WHEN i = 0 OR i = s.axis THEN v ^ ((x[0] ^ x[s.axis]) & (s.q - 1))
        ELSE v END))"""
    gray = f"transform(array({undone}), x -> transform(x, (v, i) -> aggregate(slice(x, 1, i + 1), 0L, (a, b) -> a ^ b)))"
    turn = f"aggregate({steps}, 0L, (t, s) -> if(s.axis = 0 AND x[{last}] & s.q != 0, t ^ (s.q - 1), t))"
    # An array of one element binds an interim result to a name, so that it is worked out once.
    bound = f"transform({gray}, x -> struct(x AS x, {turn} AS turn))"
    curve = f"""transform({bound}, y -> aggregate(sequence({bits - 1}, 0), 0L, (c, b) ->
        aggregate(y.x, c, (d, v) -> d * 2 + (shiftright(v ^ y.turn, b) & 1))))[0]"""
    return cells.withColumn("curve", F.expr(curve))


def shard(rows: DataFrame, dimensions: list[str], shards: int = SHARDS, bits: int = LEVEL_BITS) -> DataFrame:
    """``rows`` (doc_id, numeric ``dimensions``, ...) with ``shard`` and ``slot``.

    Shards have equally many rows, give or take one, and ``slot`` numbers the
    rows of a shard from 0.  A null has the lowest level of its dimension.
    Repeated rows get slots of their own.
    """
    names = [f"_level{i}" for i in range(len(dimensions))]
    marks = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(d, marks, 10_000).alias(n) for n, d in zip(names, dimensions)]).first()
    for n, d in zip(names, dimensions):
        below = sum((F.col(d) > cut).cast("int") for cut in sorted(set(cuts[n] or [])))
        rows = rows.withColumn(n, F.coalesce(F.lit(0) + below, F.lit(0)))

    # At most 2 ** (bits * dimensions) cells, whatever the number of documents.
    cells = hilbert_index(rows.groupBy(*names).agg(F.count("*").alias("_in_cell")), names, bits)
    part_rows = F.greatest(F.sum("_in_cell").over(Window.partitionBy()) / RANKED_PARTS, F.lit(RANKED_ROWS))
    cells = cells.withColumn("_parts", F.ceil(F.col("_in_cell") / part_rows))
    placed = rows.join(F.broadcast(cells), names).withColumn("_part", F.pmod(F.xxhash64("doc_id"), "_parts"))
    counts = placed.groupBy("curve", "_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("curve", "_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    counts = counts.select(
        "curve", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(every).alias("_all")
    )
    in_part = Window.partitionBy("curve", "_part").orderBy("doc_id")
    rank = F.col("_before") + F.row_number().over(in_part) - 1
    return (
        placed.join(counts, ["curve", "_part"])
        .withColumn("_rank", rank)
        .withColumn("shard", F.expr(f"int(_rank * {shards} div _all)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _all + {shards - 1}) div {shards}"))
        .drop("_in_cell", "_parts", "_part", "_before", "_all", "_rank", *names)
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, bits: int = LEVEL_BITS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, curve) of every document of ``docs``.

    The dimensions are the columns ``source`` and ``lang`` and the size of the
    text in bytes.  ``size`` adds the fixed overhead of a row to the text's
    bytes; a null text has no bytes and the checksum of the empty text.  Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
        "lang",
    )
    rows = written(rows, "metadata")
    for column in ("source", "lang"):
        rows = written(text_levels(rows, column, f"by_{column}", bits), "metadata")
    placed = shard(rows, ["by_source", "by_lang", "size"], shards, bits)
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "curve")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` as Parquet under ``path``, a folder per shard, in the order of ``placed``; doc_id must be unique."""
    run = F.expr(f"slot div {int(rows_per_file)}")
    rows = docs.join(placed.select("doc_id", "shard", "slot"), "doc_id").withColumn("_run", run)
    rows = rows.repartition("shard", "_run").sortWithinPartitions("shard", "slot")
    rows.drop("slot", "_run").write.partitionBy("shard").parquet(path)

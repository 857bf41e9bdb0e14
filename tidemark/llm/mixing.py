"""Mix sources to target weights by capped water-filling.

Every source asks for its weighted share of all words.  A source that would
have to repeat its documents more than ``max_epochs`` times is clamped there,
and what it leaves is shared out again by weight, until no source is above its
cap.  The mix then takes each document a whole number of times, and a seeded
part of a source's documents once more, to land on the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, written
from tidemark.settings import broadcast_if_small

MAX_EPOCHS = 3
SEED = 42
# Each source is ranked in this many parts, so that no source is one task's work.
SOURCE_PARTS = 4096
# Documents per source, on average, from which the last gap to the target is filled.
GAP_DOCUMENTS = 40
# Sources whose figures are broadcast at most; a hot one would otherwise meet all its documents in one task.
BROADCAST_SOURCES = 50_000


def repeating_weights(*weights: float) -> Column:
    """Weights dealt out in turn over the sources in code point order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's ``target``.

    Targets add up to the size of all sources.  In the order of size per
    weight, the sources that are clamped come first: one is if an equal share
    of what its predecessors leave would take it above its cap.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_epochs))
    left = F.sum("source_size").over(every) - (F.sum(cap).over(order) - cap)
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.col("left") / F.col("weights")
    is_free = F.col("level") * F.col("weight") < F.col("cap")
    free = F.min(F.when(is_free, F.struct("turn", "level"))).over(every)["level"]
    return (
        sources.withColumns({"cap": cap, "left": left, "weights": weights, "turn": F.row_number().over(order)})
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.coalesce(free * F.col("weight"), F.col("cap"))))
        .drop("cap", "left", "weights", "turn", "level")
    )


def mix(docs: DataFrame, weight: Column, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) of ``docs`` (doc_id, text, source).

    ``size`` is the number of words; ``weight`` is evaluated on the table of
    sources.  ``copies`` is how often the mix takes the document and ``taken``
    the words that gives.  Beyond the whole repetitions, documents are taken
    once more in a seeded random order as long as they fit into the target.
    Documents too long for what is then missing are passed over, and later ones
    fill it.

    Null sources are a source of their own; null and empty texts have size 0,
    and a source without words has target 0.  Rows that share a doc_id are
    taken alike; other columns are ignored.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    draw = F.xxhash64("doc_id", F.lit(seed))
    sizes = docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"), draw.alias("draw"))
    sizes = written(sizes.withColumn("part", F.pmod("draw", F.lit(SOURCE_PARTS))), "sizes")

    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    sources = fill_targets(sources.withColumn("weight", weight), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumns(
        {"source_id": F.row_number().over(Window.orderBy("source")), "whole": F.floor(epochs)}
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    parts = parts.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source"))
    parts = parts.select("p.source", "part", "before", "source_id", "source_size", "target", "whole", "rest")

    up_to = Window.partitionBy("source_id", "d.part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = sizes.alias("d").join(parts.alias("p"), F.expr("d.source <=> p.source AND d.part = p.part"))
    more = (F.col("before") + F.sum("size").over(up_to) <= F.col("rest")).alias("more")
    ranked = written(ranked.select("d.*", "source_id", "source_size", "target", "whole", "rest", more), "ranked")

    # While a gap is wider than a few dozen documents, those that fit into it are taken in order.
    filled = None
    while True:
        following = next_in_order(ranked)
        wide = following.where("gap > reach").agg(F.countDistinct("source_id"), F.sum(F.when(F.col("more"), F.col("size")))).first()
        if not wide[0] or wide == filled:
            break
        filled = wide
        more = F.col("more") | F.coalesce(F.col("end") <= F.col("gap"), F.lit(False))
        ranked = written(following.withColumn("more", more).select(ranked.columns), "ranked")

    # The next few dozen fill the last gap from the largest down.
    gaps = (
        following.groupBy("source_id")
        .agg(
            F.max("gap").alias("gap"),
            F.collect_list(F.when(F.col("end") <= F.col("gap") + F.col("reach"), F.struct("size", "doc_id"))).alias("next"),
        )
        .selectExpr(
            "source_id",
            """aggregate(sort_array(next, false), struct(gap AS gap, cast(array() AS array<bigint>) AS ids), (s, d) ->
                 if(d.size <= s.gap, struct(s.gap - d.size AS gap, array_append(s.ids, d.doc_id) AS ids), s)).ids AS closing""",
        )
    )
    copies = F.col("whole") + (F.col("more") | F.array_contains("closing", F.col("doc_id"))).cast("long")
    return (
        ranked.join(broadcast_if_small(written(gaps, "gaps"), BROADCAST_SOURCES), "source_id")
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def next_in_order(ranked: DataFrame) -> DataFrame:
    """``ranked`` with the ``gap`` and ``reach`` of each source and the ``end`` of each document that may fill the gap.

    ``end`` adds up the documents not yet taken that fit into the gap, in their
    seeded order; it is null for all others.
    """
    taken = F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))
    gaps = ranked.groupBy("source_id").agg(
        (F.max("rest") - taken).alias("gap"), (F.avg("size") * GAP_DOCUMENTS).alias("reach")
    )
    fits = ~F.col("more") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    ranked = ranked.join(broadcast_if_small(written(gaps, "gaps"), BROADCAST_SOURCES), "source_id")
    ranked = ranked.withColumn("fitting", F.when(fits, F.col("size")))
    before = Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.groupBy("source_id", "part").agg(F.sum("fitting").alias("part_size"))
    parts = parts.select("source_id", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before"))
    up_to = Window.partitionBy("source_id", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.when(F.col("fitting").isNotNull(), F.col("before") + F.sum("fitting").over(up_to))
    return written(ranked.join(parts, ["source_id", "part"]).withColumn("end", end).drop("before", "fitting"), "following")


def mixed_documents(docs: DataFrame, weight: Column, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; doc_id must be unique."""
    copies = mix(docs, weight, max_epochs, seed).where("copies > 0").select("doc_id", "copies")
    chosen = docs.join(copies.withColumnRenamed("copies", "_copies"), "doc_id")
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)

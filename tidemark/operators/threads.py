"""Discussions put back in order: bursts of activity in a thread, and the tree of replies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_spread
from tidemark.sources.files import stored

DEFAULT_GAP = timedelta(minutes=30)


def discussion_bursts(scored: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """(link_id, started_at, ended_at, n, mean_compound) of each burst of comments in a thread.

    ``scored`` has link_id, created_utc and compound.  A comment continues the
    burst if it was written at most ``gap`` after the one before it.

    Comments in the same slice of ``gap`` length are always of one burst, so
    each task first sums them up per slice.  Session windows then join the slices; a
    thread with a third of all comments has no more of them than its age allows.
    """
    micros = gap // timedelta(microseconds=1)
    slices = scored.groupBy("link_id", F.floor(F.unix_micros("created_utc") / micros).alias("slice")).agg(
        F.min("created_utc").alias("started_at"),
        F.max("created_utc").alias("ended_at"),
        F.count("*").alias("n"),
        F.sum("compound").alias("total"),
    )
    # A window reaches from a slice's first comment to the gap after its last one.
    length = F.unix_micros("ended_at") - F.unix_micros("started_at") + micros
    bursts = slices.groupBy("link_id", F.session_window("started_at", F.concat(length, F.lit(" microseconds")))).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean_compound"),
    )
    return bursts.drop("session_window")


def comment_parents(raw: DataFrame) -> DataFrame:
    """(comment_id, parent_id), one row per comment; the latest row tells the parent."""
    latest = raw.groupBy("comment_id").agg(F.max(F.struct("ingested_at", "parent_id")).alias("w"))
    return latest.select("comment_id", "w.parent_id")


def reply_trees(parents: DataFrame) -> DataFrame:
    """(comment_id, root_id, depth, complete) of every comment in ``parents`` (comment_id, parent_id).

    The root is reached by going from parent to parent.  ``complete`` says
    that it is no reply itself; otherwise its parent is missing.  Comments in a
    loop of parents, and those that lead into one, have no root.

    Every round doubles the distance that a comment looks ahead, so a chain of
    a million replies takes twenty rounds.  Only comments that haven't reached
    their root yet are joined again.  If a round settles none, the rest are loops.
    """
    parents = stored(parents, "comment-parents")
    replies = parents.where("parent_id IS NOT NULL").withColumnRenamed("parent_id", "ancestor")
    found = parents.select(F.col("comment_id").alias("ancestor"), F.lit(True).alias("found"))
    known = stored(replies.groupBy("ancestor").agg(F.count("*").alias("n")).join(found, "ancestor", "left"), "answered-comments")
    linked = stored(join_spread(replies, known, "ancestor"), "reply-links")

    def state(rows: DataFrame, ancestor: str, depth: int, settled: bool, complete: bool) -> DataFrame:
        flags = (F.lit(settled).alias("settled"), F.lit(complete).alias("complete"))
        return rows.select("comment_id", F.col(ancestor).alias("ancestor"), F.lit(depth).cast("long").alias("depth"), *flags)

    settled = state(parents.where("parent_id IS NULL"), "comment_id", 0, True, True)
    settled = settled.unionByName(state(linked.where("found IS NULL"), "comment_id", 0, True, False))
    climbing = state(linked.where("found"), "ancestor", 1, False, False)
    waiting = climbing.count()
    while waiting:
        asked = climbing.groupBy("ancestor").agg(F.count("*").alias("n"))
        step = F.struct("ancestor", "depth", "settled", "complete").alias("next")
        ahead = settled.unionByName(climbing).select(F.col("comment_id").alias("ancestor"), step)
        ahead = stored(ahead.join(asked, "ancestor"), "reply-steps-ahead")
        moved = join_spread(climbing, ahead, "ancestor").select(
            "comment_id", "next.ancestor", (F.col("depth") + F.col("next.depth")).alias("depth"), "next.settled", "next.complete"
        )
        moved = stored(moved, "reply-steps")
        settled, climbing = settled.unionByName(moved.where("settled")), moved.where("NOT settled")
        before, waiting = waiting, climbing.count()
        if waiting == before:
            break
    root, depth, complete = (F.when(F.col("settled"), F.col(c)) for c in ("ancestor", "depth", "complete"))
    return settled.unionByName(climbing).select("comment_id", root.alias("root_id"), depth.alias("depth"), complete.alias("complete"))

"""Reports on comments over time and between loads: rolling means, totals at every level, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.comments import clean_subreddit

DEFAULT_DAYS = 7
# What makes a comment another one, in the order that settles ties.
CONTENT = ["body", "gildings", "subreddit"]


def rolling_sentiment(scored: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """(subreddit, day, n, mean_compound) over the last ``days`` days, for every day from a subreddit's first to its last.

    Comments are summed up per day first, so that every comment weighs the
    same and a subreddit's window holds one row per calendar day.  On quiet
    stretches of more than ``days`` days n is 0 and the mean null.
    """
    daily = scored.groupBy(clean_subreddit(F.col("subreddit")).alias("subreddit"), utc_day(F.col("created_utc")).alias("day")).agg(
        F.count("*").alias("comments"), F.sum(F.col("compound").cast("decimal(12,4)")).alias("total")
    )
    span = daily.groupBy("subreddit").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = span.select("subreddit", F.explode("days").alias("day"))
    last = Window.partitionBy("subreddit").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    n, total = F.coalesce(F.sum("comments").over(last), F.lit(0)), F.sum("total").over(last)
    found = calendar.join(daily, ["subreddit", "day"], "left")
    return found.select("subreddit", "day", n.alias("n"), F.try_divide(total.cast("double"), n).alias("mean_compound"))


def sentiment_cube(scored: DataFrame) -> DataFrame:
    """Comments and distinct authors by subreddit, day and sentiment bin, with the totals over any of them.

    ``all_subreddits``, ``all_days`` and ``all_bins`` tell a total from a group
    whose value is null.  Rows are counted per author first; the eight levels
    are made from these counts in one pass.
    """
    keys = {"subreddit": clean_subreddit(F.col("subreddit")), "day": utc_day(F.col("created_utc")), "bin": F.col("bin")}
    per_author = scored.groupBy(*[column.alias(name) for name, column in keys.items()], "author").agg(F.count("*").alias("comments"))
    totals = [F.grouping(name).cast("boolean").alias(f"all_{name}s") for name in keys]
    cube = per_author.cube(*keys).agg(*totals, F.sum("comments").alias("comments"), F.count_distinct("author").alias("authors"))
    return cube.select("all_subreddits", "all_days", "all_bins", *keys, "comments", "authors")


def compare_comment_loads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each comment of two loads as added, removed, edited or the same, with its row counts and texts.

    Both have comment_id, ingested_at, body, gildings and subreddit.  The
    latest row of a comment stands for it within a load.  Nulls are equal to each other.
    """
    both = old.withColumn("load", F.lit("old")).unionByName(new.withColumn("load", F.lit("new")))
    row = F.struct("ingested_at", *CONTENT)
    loads = both.groupBy("comment_id").agg(
        *[F.count_if(F.col("load") == load).alias(f"{load}_rows") for load in ("old", "new")],
        *[F.max(F.when(F.col("load") == load, row)).alias(load) for load in ("old", "new")],
    )
    same = F.lit(True)
    for name in CONTENT:
        same &= F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(same, "same").otherwise("edited")
    )
    return loads.select(
        "comment_id", change.alias("change"), "old_rows", "new_rows",
        F.col("old.body").alias("old_body"), F.col("new.body").alias("new_body"),
    )

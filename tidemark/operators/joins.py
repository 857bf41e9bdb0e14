"""A join that keeps frequent keys from piling up in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with at least one in this many of all rows is frequent; there can't be more frequent keys than that.
FREQUENT_SHARE = 2048


def join_spread(rows: DataFrame, keys: DataFrame, key: str | list[str], frequent_share: int = FREQUENT_SHARE) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has each value of ``key`` once and its number of rows as ``n``.

    Frequent keys, at most ``frequent_share``, are broadcast, so their rows stay
    where they are; only the others are dealt out by key.  Both tables are read
    several times and should be stored ones.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * frequent_share >= total
    hot, rest = F.broadcast(keys.where(frequent).drop("n")), keys.where(~frequent).drop("n")
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(rest, key))

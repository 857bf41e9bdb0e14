"""How the forum talks: set phrases, and the tokens that each day brings up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.comments import body_tokens
from tidemark.operators.joins import join_spread
from tidemark.settings import spread_input
from tidemark.sources.files import stored

# Chance gives a higher log-likelihood ratio once in a thousand.
MIN_RATIO = 10.83

# Tokens that the summary of a day holds.  Shares read from it, or from several added up, are at
# most 0.00011 too high, and tokens that it doesn't hold have no higher share, however many there are.
SUMMARY_TOKENS = 20_000
# A day's tokens are reported from this estimated share on.
MIN_SHARE = 0.00075
EARLIER_DAYS = 7


def _tokens(raw: DataFrame) -> DataFrame:
    return spread_input(raw.where(F.col("body").isNotNull())).withColumn("tokens", body_tokens(F.col("body")))


def log_likelihood_ratio(n: Column, a: Column, b: Column, total: Column) -> Column:
    """How far the 2 x 2 table of a pair's counts is from chance.

    ``n`` counts the pair, ``a`` and ``b`` all pairs with its first and with its second word.
    """
    observed = (n, a - n, b - n, total - a - b + n)
    expected = (a * b / total, a * (total - b) / total, (total - a) * b / total, (total - a) * (total - b) / total)
    parts = [F.when(o > 0, o * F.log(o / e)).otherwise(0.0) for o, e in zip(observed, expected)]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def forum_phrases(raw: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """(first, second, n, llr) of neighbouring words that stand together more often than chance explains.

    Pairs are summed up before they are dealt out.  A frequent word has as many
    partners as there are words, so its count goes to its pairs by a join
    that leaves the pairs of frequent words where they are.
    """
    tokens, others = F.col("tokens"), F.greatest(F.size("tokens") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice(tokens, 1, others), F.slice(tokens, 2, others))
    places = _tokens(raw).select(F.inline(neighbours).alias("first", "second"))
    pairs = stored(places.groupBy("first", "second").agg(F.count("*").alias("n")), "word-pairs")
    total = float(pairs.agg(F.sum("n")).first()[0] or 1)
    counted = pairs.withColumnRenamed("n", "pair")
    for word, name in (("first", "a"), ("second", "b")):
        uses = pairs.groupBy(word).agg(F.sum("n").alias(name), F.count("*").alias("n"))
        counted = stored(join_spread(counted, stored(uses, "word-uses"), word), "word-pairs")
    n, a, b = (F.col(c).cast("double") for c in ("pair", "a", "b"))
    found = counted.select("first", "second", F.col("pair").alias("n"), "a", "b", log_likelihood_ratio(n, a, b, F.lit(total)).alias("llr"))
    return found.where((F.col("n") > F.col("a") * F.col("b") / total) & (F.col("llr") >= min_ratio)).drop("a", "b")


# ---------------------------------------------------------------- trends


def daily_summaries(raw: DataFrame) -> DataFrame:
    """(day, uses, summary): how often comments use tokens on each UTC day, in bounded space.

    A comment uses a token once, however often it repeats it.  Summaries of
    several loads or days can be added up with ``combine``.
    """
    uses = _tokens(raw).select(utc_day(F.col("created_utc")).alias("day"), F.explode(F.array_distinct("tokens")).alias("token"))
    return uses.groupBy("day").agg(
        F.count("*").alias("uses"), F.expr(f"approx_top_k_accumulate(token, {SUMMARY_TOKENS})").alias("summary")
    )


def combine(summaries: DataFrame) -> DataFrame:
    """One summary for each day of ``summaries``, in which days may repeat."""
    return summaries.groupBy("day").agg(
        F.sum("uses").alias("uses"), F.expr(f"approx_top_k_combine(summary, {SUMMARY_TOKENS})").alias("summary")
    )


def token_shares(summaries: DataFrame) -> DataFrame:
    """(day, token, share) of the tokens that each summary holds."""
    found = summaries.select("day", "uses", F.expr(f"inline(approx_top_k_estimate(summary, {SUMMARY_TOKENS})) AS (token, n)"))
    return found.select("day", "token", (F.col("n") / F.col("uses")).alias("share"))


def trending_tokens(summaries: DataFrame) -> DataFrame:
    """(day, token, share, earlier_share) of each day's frequent tokens, from ``summaries`` alone.

    ``earlier_share`` is the token's share in the seven days before, taken
    together: 0 if it wasn't used then, and null if nothing was.
    """
    today = token_shares(summaries).where(F.col("share") >= MIN_SHARE)
    later = summaries.withColumn("day", F.explode(F.transform(F.sequence(F.lit(1), F.lit(EARLIER_DAYS)), lambda n: F.date_add("day", n))))
    weeks = stored(combine(later.join(summaries.select("day"), "day", "left_semi")), "week-summaries")
    before = token_shares(weeks).withColumnRenamed("share", "earlier_share")
    found = today.join(before, ["day", "token"], "left").join(weeks.select("day", F.lit(0.0).alias("none")), "day", "left")
    return found.select("day", "token", "share", F.coalesce("earlier_share", "none").alias("earlier_share"))

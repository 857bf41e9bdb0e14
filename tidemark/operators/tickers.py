"""Stock mentions in comments beside the daily prices of the same symbols.

Comments are reduced to one row per symbol and day before they meet any price,
so a symbol that everyone talks about costs no more than the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.joins import join_spread
from tidemark.sources.files import stored

MENTION = r"\$([A-Za-z0-9]+)"
# Values that lie closer together than this count as constant.
CONSTANT_RANGE = 1e-9


def latest_texts(raw: DataFrame) -> DataFrame:
    """(comment_id, body, created_utc) of each comment's latest version, if that mentions a symbol."""
    newest = raw.groupBy("comment_id").agg(F.max(F.struct("ingested_at", "body", "created_utc")).alias("w"))
    return newest.select("comment_id", "w.body", "w.created_utc").where(F.col("body").rlike(MENTION))


def mentioned_symbols(body: Column) -> Column:
    """The symbols that a comment mentions, each once, in upper case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(body, F.lit(MENTION), 1), F.upper))


def mentions_by_day(scored: DataFrame) -> DataFrame:
    """(symbol, day, mentions, mean_compound); a comment counts once per symbol."""
    found = scored.select(F.explode(mentioned_symbols(F.col("body"))).alias("symbol"), utc_day(F.col("created_utc")).alias("day"), "compound")
    return found.groupBy("symbol", "day").agg(F.count("*").alias("mentions"), F.avg("compound").alias("mean_compound"))


def daily_closes(history: DataFrame) -> DataFrame:
    """(symbol, day, close, change_pct), the change being that from the last earlier day with a close."""
    daily = history.where((F.col("interval") == "1d") & F.col("close").isNotNull())
    closes = daily.groupBy("symbol", utc_day(F.col("ts")).alias("day")).agg(F.max_by("close", "ts").alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return closes.withColumn("change_pct", (F.try_divide("close", before) - 1) * 100)


def sentiment_and_price(mentions: DataFrame, closes: DataFrame) -> DataFrame:
    """``mentions`` of symbols that have closes, with the day's close and change, null on days without."""
    traded = mentions.join(closes.select("symbol").distinct(), "symbol", "left_semi")
    return traded.join(closes, ["symbol", "day"], "left").select(
        "symbol", "day", "mentions", "mean_compound", "close", "change_pct"
    )


def closes_around(mentions: DataFrame, closes: DataFrame) -> DataFrame:
    """``mentions`` with the last close of their symbol at or before them and the first one after.

    ``mentions`` has symbol and created_utc, ``closes`` symbol, at and price, each
    time of a symbol once.  Adds price_at, price, next_at and next_price, null
    where there is no such close.

    A symbol's closes are cut up by day, and each day also gets the last close
    before it and the first one after it.  So a mention finds both in a single
    short list, and neither the mentions nor the closes of a symbol need to be sorted
    in one task, however many people talk about it.
    """
    key = ["symbol", "day"]
    mentions = stored(mentions.withColumn("day", utc_day(F.col("created_utc"))), "mentions")
    close = F.struct("at", "price")
    traded = closes.groupBy("symbol", utc_day(F.col("at")).alias("day")).agg(F.array_sort(F.collect_list(close)).alias("closes"))
    days = mentions.groupBy(*key).agg(F.count("*").alias("n")).join(traded, key, "full")
    by_day = Window.partitionBy("symbol").orderBy("day")
    before = F.last(F.element_at("closes", -1), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(F.element_at("closes", 1), ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    near = F.concat(F.array(before), F.coalesce("closes", F.array()), F.array(after))
    lists = stored(days.select(*key, "n", F.array_compact(near).alias("near")).where("n IS NOT NULL"), "closes-by-day")
    found = join_spread(mentions, lists, key)
    last = F.array_max(F.filter("near", lambda x: x["at"] <= F.col("created_utc")))
    following = F.array_min(F.filter("near", lambda x: x["at"] > F.col("created_utc")))
    found = found.withColumns({"last": last, "following": following})
    return found.select(
        *[c for c in mentions.columns if c != "day"],
        F.col("last.at").alias("price_at"),
        F.col("last.price").alias("price"),
        F.col("following.at").alias("next_at"),
        F.col("following.price").alias("next_price"),
    )


def price_around_mention(scored: DataFrame, history: DataFrame) -> DataFrame:
    """Each mention of a stock in ``history`` with the hourly closes around it and the change between them.

    ``scored`` has comment_id, body, created_utc and compound.  A bar's close
    stands from the end of its hour.
    """
    mentions = scored.select("comment_id", F.explode(mentioned_symbols(F.col("body"))).alias("symbol"), "created_utc", "compound")
    mentions = mentions.join(history.select("symbol").distinct(), "symbol", "left_semi")
    hourly = history.where((F.col("interval") == "60m") & F.col("close").isNotNull())
    closes = hourly.select("symbol", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("at"), F.col("close").alias("price"))
    found = closes_around(mentions, closes).select(
        "comment_id", "symbol", "created_utc", "compound", "price_at", "price", "next_at", "next_price"
    )
    return found.withColumn("change_pct", (F.try_divide("next_price", "price") - 1) * 100)


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation; null below two pairs or if a side is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = [F.max(side) - F.min(side) >= CONSTANT_RANGE for side in (x, y)]
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def sentiment_price_correlation(mentions: DataFrame, closes: DataFrame) -> DataFrame:
    """Per mentioned symbol: how daily sentiment goes with the change of that day and of the next trading day."""
    days = mentions.join(closes, ["symbol", "day"], "full")
    later = Window.partitionBy("symbol").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    traded = F.when(F.col("close").isNotNull(), F.struct("change_pct"))
    days = days.withColumn("next_change", F.first(traded, ignorenulls=True).over(later)["change_pct"])
    days = days.withColumn("has_close", F.col("close").isNotNull())
    sentiment = F.col("mean_compound")
    of_symbol = days.groupBy("symbol").agg(
        F.count(F.when(sentiment.isNotNull(), F.col("change_pct"))).alias("days"),
        correlation(sentiment, F.col("change_pct")).alias("same_day"),
        F.count(F.when(sentiment.isNotNull(), F.col("next_change"))).alias("next_days"),
        correlation(sentiment, F.col("next_change")).alias("next_day"),
        (F.bool_or("has_close") & (F.count("mentions") > 0)).alias("in_both"),
    )
    return of_symbol.where("in_both").drop("in_both")


# ---------------------------------------------------------------- forecast

FEATURES = ["mentions", "mean_compound", "change"]
TRAIN_SHARE = 0.8


def direction_examples(daily: DataFrame, closes: DataFrame) -> DataFrame:
    """The rows of ``sentiment_and_price`` with the symbol's next trading day as ``target_day``, and whether it closed higher.

    ``label`` is 1 if it did, else 0.  Rows without a later close or without its change drop out.
    """
    days = daily.select("symbol", "day", "mentions", "mean_compound").join(closes, ["symbol", "day"], "full")
    later = Window.partitionBy("symbol").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    close = F.when(F.col("close").isNotNull(), F.struct("day", "change_pct"))
    days = days.withColumn("next", F.first(close, ignorenulls=True).over(later)).where("mentions IS NOT NULL AND next.change_pct IS NOT NULL")
    return days.select(
        "symbol", "day", F.col("next.day").alias("target_day"),
        F.log1p("mentions").alias("mentions"), F.coalesce("mean_compound", F.lit(0.0)).alias("mean_compound"),
        F.coalesce("change_pct", F.lit(0.0)).alias("change"),
        (F.col("next.change_pct") > 0).cast("int").alias("label"),
    )


def split_by_day(examples: DataFrame, train_share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """(train, test): the first ``train_share`` of the days and the others.

    A train row's target day also lies before the first test day, so nothing that
    a model learns was unknown then.
    """
    days = [r.day for r in examples.select("day").distinct().orderBy("day").collect()]
    if not days:
        return examples, examples
    first_test = F.lit(days[int(len(days) * train_share)])
    return examples.where(F.col("target_day") < first_test), examples.where(F.col("day") >= first_test)


def direction_model() -> Pipeline:
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), scaled, LogisticRegression(regParam=0.01)])

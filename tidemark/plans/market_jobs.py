"""Runnable jobs that set forum sentiment beside stock prices."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import classify, prices, tickers
from tidemark.operators.scoring import score_comments
from tidemark.settings import materialize
from tidemark.sources import tables
from tidemark.sources.files import run_folder, stored


def _mentions_and_closes(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    texts = materialize(tickers.latest_texts(tables.forum_comments(spark, base)))
    scored = score_comments(texts, tables.sentiment_lexicon(spark, base), tables.lexicon_modifiers(spark, base))
    points = prices.price_points_of_fetches(tables.chart_payloads(spark, base))
    closes = materialize(tickers.daily_closes(prices.upsert_price_history(points)))
    return tickers.mentions_by_day(scored), closes


def ticker_sentiment_and_price(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and day: comments that mention it, their mean sentiment, the close and its change."""
    return tickers.sentiment_and_price(*_mentions_and_closes(spark, base))


def sentiment_price_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: the correlation of daily sentiment with price changes of the same and the next trading day."""
    return tickers.sentiment_price_correlation(*_mentions_and_closes(spark, base))


def price_around_mention(spark: SparkSession, base: str) -> DataFrame:
    """Each mention of a stock with the last hourly close before it and the first one after."""
    texts = materialize(tickers.latest_texts(tables.forum_comments(spark, base)))
    scored = score_comments(texts, tables.sentiment_lexicon(spark, base), tables.lexicon_modifiers(spark, base))
    points = prices.price_points_of_fetches(tables.chart_payloads(spark, base))
    return tickers.price_around_mention(scored, stored(prices.upsert_price_history(points), "price-history"))


def predict_price_direction(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whether each stock closes higher on its next trading day, foretold from what the forum says of it.

    ``out``, by default a new folder, gets the fitted model and a report that sets
    its test accuracy beside that of always guessing the commoner train label;
    both replace older ones.
    """
    mentions, closes = _mentions_and_closes(spark, base)
    examples = stored(tickers.direction_examples(tickers.sentiment_and_price(mentions, closes), closes), "direction-examples")
    train, test = tickers.split_by_day(examples)
    if train.isEmpty():
        return test.select("symbol", "day", "label", F.lit(None).cast("double").alias("prediction"))
    out = out or run_folder(spark, "direction-model")
    model = tickers.direction_model().fit(train)
    classify.save_model(model, os.path.join(out, "model"))
    predicted = stored(model.transform(test).select("symbol", "day", "label", "prediction"), "directions")
    guess = predicted.withColumn("prediction", F.lit(classify.majority_label(train)))
    report = classify.results_per_label(predicted, "forum").unionByName(classify.results_per_label(guess, "majority"))
    report.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "report"))
    for row in report.collect():
        logging.getLogger(__name__).info("%s: accuracy %s", row.model, row.accuracy)
    return predicted

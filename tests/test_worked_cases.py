"""Results worked out by hand on small made-up rows."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from tidemark.functions.thresholds import sentiment_bin, sentiment_class, sentiment_label
from tidemark.operators import classify as K
from tidemark.operators import prepare as P
from tidemark.operators import prices as R
from tidemark.plans import prepare_jobs
from tidemark.sources import tables

POINT = '{"timestamp": [1609770600], "indicators": {"quote": [{"open": [1.5], "close": [2.5]}]}}'
GOOD = f'{{"chart": {{"result": [{POINT}], "error": null}}}}'


def test_score_encodings_at_their_bounds(spark):
    scores = [-1.0, -0.5, -0.334, -0.333, 0.0, 0.333, 0.334, 0.5, 0.5001, 1.0, 1.5, float("nan")]
    df = spark.createDataFrame([(x,) for x in scores], "c double")
    rows = df.select(sentiment_bin(F.col("c")), sentiment_label(F.col("c")), sentiment_class(F.col("c"))).collect()
    labels = [r[1] for r in rows[:10]]
    assert labels == [0, 0, 2, 2, 2, 2, 2, 2, 1, 1]
    assert [r[0] for r in rows[:3]] == [-1, -1, -1] and rows[4][0] == 0 and [r[0] for r in rows[6:10]] == [1, 1, 1, 1]
    assert rows[10][2] is None and rows[11][2] is None


@pytest.mark.parametrize(
    "payload", [GOOD + " x", GOOD[:-1], GOOD.replace("2.5", "2.5.1"), GOOD + "," + GOOD, "null", "", None]
)
def test_bad_json_gives_no_points(spark, payload):
    schema = "fetch_id long, symbol string, payload string"
    df = spark.createDataFrame([(1, "abc", GOOD), (2, "abc", payload)], schema)
    rows = R.parse_chart_json(df).collect()
    assert [(r.fetch_id, r.symbol, r.open, r.close) for r in rows] == [(1, "ABC", 1.5, 2.5)]


def test_evaluation_formulas(spark):
    schema = "record_id long, prediction double, label int, comment string"
    df = spark.createDataFrame([(i, float(i % 2), int(i < 3), "text") for i in range(8)], schema)
    row = K.evaluate_predictions(df).first()
    # Right: 1 (1, 1), 4 and 6 (0, 0).
    assert (row.rows, row.accuracy, row.error_pct, row.message) == (8, 0.375, 63, "Model Error: 63%")
    empty = K.evaluate_predictions(df.limit(0)).first()
    assert (empty.rows, empty.accuracy, empty.error_pct, empty.message) == (0, None, None, None)


def test_equal_rows_are_sampled_one_by_one(spark):
    rows = [(1, "same", -1)] * 40 + [(2, "other", 0)] * 20 + [(3, "third", 1)] * 20
    kept = P.sample_per_bin(spark.createDataFrame(rows, "comment_id long, body string, bin int"))
    assert {r["bin"]: r["count"] for r in kept.groupBy("bin").count().collect()} == {-1: 20, 0: 20, 1: 20}


def test_training_rows_are_bounded_and_stable(spark):
    df = spark.range(20_000).withColumnRenamed("id", "record_id")
    some = K.training_rows(df, 2_000)
    assert 1_700 < some.count() < 2_300
    assert sorted(some.collect()) == sorted(K.training_rows(df.repartition(5), 2_000).collect())
    assert K.training_rows(df, 20_000).count() == 20_000


def split_in_two(spark, source, table, column, folder):
    """Two table folders, each with every other value of ``column``."""
    df = spark.read.parquet(tables.table_path(source, table))
    folders = [os.path.join(folder, str(n)) for n in (0, 1)]
    for n, path in enumerate(folders):
        df.where(F.pmod(F.xxhash64(column), F.lit(2)) == n).write.parquet(tables.table_path(path, table))
    return folders


@pytest.mark.parametrize(
    "job, table, column",
    [
        (prepare_jobs.ingest_forum_comments, "forum_comments", "ingested_at"),
        (prepare_jobs.dedupe_forum_comments, "forum_comments", "ingested_at"),
    ],
)
def test_batches_add_up_and_reruns_change_nothing(spark, sf001, scratch_dir, job, table, column):
    first, second = split_in_two(spark, sf001, table, column, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    job(spark, first, out, 0)
    job(spark, second, out, 1)
    again = job(spark, first, out, 0)
    whole = job(spark, sf001)
    assert again.exceptAll(whole.select(*again.columns)).count() == 0
    assert again.count() == whole.count() > 0


def test_chart_of_fetched_prices(spark):
    when = datetime(2021, 3, 1)
    rows = [(7, "ABC", "1mo", n, when, "03/01/2021", "close", p) for n, p in enumerate([4.0, None, 3.5, 5.0])]
    rows.append((7, "ABC", "1mo", 9, when, "03/01/2021", "open", 9.0))
    schema = "fetch_id long, symbol string, range string, row_idx long, ts timestamp, date_label string, event string, price double"
    got = [(r.x, r.price, r.label, r.x_title) for r in R.chart_fetches(spark.createDataFrame(rows, schema)).orderBy("x").collect()]
    assert got == [
        (1, 4.0, "03/01/2021 : 0.00%", "past 1mo"),
        (2, 3.5, "03/01/2021 : -12.50%", "past 1mo"),
        (3, 5.0, "03/01/2021 : 25.00%", "past 1mo"),
    ]

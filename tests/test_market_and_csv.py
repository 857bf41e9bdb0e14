"""By-name CSV reading, stock mentions and model comparison on small made-up rows with hand-worked results."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from tidemark.operators import classify, comments, tickers
from tidemark.sources import files, records


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_comment_csv_is_read_by_name(spark, scratch_dir):
    write(scratch_dir, "a.csv", 'comment_id,body,gildings,subreddit\n1,"two\nlines, ""quoted"" \\",{},\\N\n2,"",nan, edge \n')
    write(scratch_dir, "b.csv", "subreddit,extra,body,comment_id,gildings\nNA,x,日本,3,null\n")
    rows = sorted(map(tuple, files.read_comment_csv(spark, scratch_dir).collect()))
    assert rows == [(1, 'two\nlines, "quoted" \\', "{}", "\\N"), (2, None, "nan", " edge "), (3, "日本", "null", "NA")]
    write(scratch_dir, "c.csv", "comment_id,body,subreddit\n4,x,y\n")
    with pytest.raises(ValueError, match="gildings"):
        files.read_comment_csv(spark, scratch_dir)


def at(day, hour=12):
    return datetime(2021, 1, day, hour)


def market(spark):
    """Friday the 8th to Tuesday the 12th; no prices at the weekend."""
    said = [("$gme up $GME", at(8), 0.5), ("$GME!", at(8), 0.1), ("$gme", at(9), -0.2), ("$GME", at(12), 0.4), ("$nope", at(8), 0.9)]
    prices = [("GME", "1d", at(7), 10.0), ("GME", "1d", at(8, 1), 99.0), ("GME", "1d", at(8), 20.0), ("GME", "1d", at(11), 25.0)]
    prices += [("GME", "1d", at(12), 20.0), ("GME", "60m", at(9), 7.0), ("AMC", "1d", at(8), 2.0)]
    mentions = tickers.mentions_by_day(spark.createDataFrame(said, "body string, created_utc timestamp, compound double"))
    closes = tickers.daily_closes(spark.createDataFrame(prices, "symbol string, interval string, ts timestamp, close double"))
    return mentions, closes


def test_mentions_stand_beside_the_days_price(spark):
    rows = sorted(map(tuple, tickers.sentiment_and_price(*market(spark)).collect()))
    assert [r[:3] for r in rows] == [("GME", date(2021, 1, d), n) for d, n in ((8, 2), (9, 1), (12, 1))]
    assert [r[3] for r in rows] == pytest.approx([0.3, -0.2, 0.4])
    assert [r[4] for r in rows] == [20.0, None, 20.0]
    assert [rows[0][5], rows[2][5]] == pytest.approx([100.0, -20.0]) and rows[1][5] is None


def test_correlation_pairs_the_weekend_with_monday(spark):
    (row,) = tickers.sentiment_price_correlation(*market(spark)).collect()
    assert (row["symbol"], row["days"], row["next_days"]) == ("GME", 2, 2)
    assert row["same_day"] == pytest.approx(-1.0)
    # Friday and Saturday both pair with Monday's change, which is then constant.
    assert row["next_day"] is None


def test_versions_count_by_the_latest_one(spark):
    rows = [(1, "$old", at(1), at(1)), (1, "plain", at(1), at(2)), (2, "$a", at(1), at(1)), (2, "$b", at(1), at(1)), (3, None, None, None)]
    raw = spark.createDataFrame(rows, "comment_id long, body string, created_utc timestamp, ingested_at timestamp")
    assert [r["body"] for r in tickers.latest_texts(raw).collect()] == ["$b"]


def test_results_per_label_and_majority(spark):
    rows = spark.createDataFrame([(0, 0.0), (0, 1.0), (1, 1.0), (1, 1.0), (1, 0.0)], "label int, prediction double")
    assert tuple(classify.results_per_label(rows, "m").first()) == ("m", 2, 3, 1, 2, 0.6)
    assert classify.results_per_label(rows.limit(0), "m").first()["accuracy"] is None
    assert (classify.majority_label(rows), classify.majority_label(rows.where("prediction = 0"))) == (1, 0)


def test_unknown_tokens_carry_their_comments_sentiment(spark):
    scored = spark.createDataFrame([("Moon moon! good", 0.5), ("moon", -0.1), (" ", 0.0)], "body string, compound double")
    found = comments.lexicon_candidates(scored, spark.createDataFrame([("good",)], "token string")).collect()
    assert [(r["token"], r["comments"]) for r in found] == [("moon", 2)]
    assert found[0]["mean_compound"] == pytest.approx(0.2)


def test_prepared_comments_are_labelled_for_training(spark):
    text = "a comment of some length"
    rows = [(1, text, "{}", 0.5001), (2, text, "{}", -0.5), (3, text, "{}", 0.5), (4, text, "0", 0.9), (5, "tiny", "{}", 0.9)]
    prepared = spark.createDataFrame(rows, "comment_id long, body string, gildings string, compound double")
    found = classify.label_prepared_comments(prepared).orderBy("record_id").collect()
    assert [(r["record_id"], r["label"]) for r in found] == [(1, 1), (2, 0)]


def test_scored_records_of_seven_to_nine_fields(spark, scratch_dir):
    head = "body,gildings,subreddit,neg,neu,pos,compound,bin\n"
    write(scratch_dir, "1.csv", head + '"a, ""b""\nc",{},x,0,1,0,0.1,1\n,,,,,,\n' + head + "a,,,,,,,\n")
    write(scratch_dir, "2.csv", head + 'd\\,NaN, x ,0,1,0,n/a,,extra\n"e","","",,,,,,"x,"\n')
    write(scratch_dir, "0.csv", head)
    rows = [tuple(r)[1:] for r in records.read_scored_csv(spark, scratch_dir).orderBy("record_id").collect()]
    assert rows == [
        ('a, "b"\nc', "{}", "x", "0", "1", "0", "0.1", "1", None),
        (None, *[""] * 6, None, None),
        (*head.strip().split(","), None),
        ("a", *[""] * 7, None),
        ("d\\", "NaN", " x ", "0", "1", "0", "n/a", "", "extra"),
        ("e", *[""] * 7, "x,"),
    ]


def test_price_series_meet_their_descriptors(spark, scratch_dir):
    for name, text in {"prices-1": ",TimeStamp,Values,Events\n0,01/04/2021,1.5,open\n,TimeStamp,Values,Events\n", "prices-2": "h\n", "prices-30": "h\n1,,,x\n"}.items():
        write(scratch_dir, f"{name}.csv", text)
    for name, text in {"descriptor-1": "GME,5d\n", "descriptor-4": "AMC,1mo\n"}.items():
        write(scratch_dir, f"{name}.txt", text)
    found = records.read_price_csv(spark, f"{scratch_dir}/*.csv", f"{scratch_dir}/*.txt").orderBy("file_id", "line_no").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, 0, "01/04/2021", "1.5", "open", "GME", "5d"),
        (1, 2, None, "TimeStamp", "Values", "Events", "GME", "5d"),
        (30, 1, 1, "", "", "x", None, None),
    ]

"""Threads, replies, phrases, trends and changes over time.  All comments written out here are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tidemark.operators import language, reports, slang, threads, tickers
from tidemark.operators.joins import join_spread
from tidemark.operators.prepare import score_and_bin
from tidemark.plans import forum_jobs
from tidemark.sources import files, tables


def at(minutes, micros=0):
    return datetime(2021, 1, 4, tzinfo=timezone.utc) + timedelta(minutes=minutes, microseconds=micros)


SESSIONS = """
WITH marked AS (
  SELECT *, coalesce(created_utc > lag(created_utc) OVER w + INTERVAL 30 MINUTE, true)::INT AS starts
  FROM prepared WINDOW w AS (PARTITION BY link_id ORDER BY created_utc)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY link_id ORDER BY created_utc) AS burst FROM marked)
SELECT link_id, min(created_utc) AS started_at, max(created_utc) AS ended_at, count(*) AS n, avg(compound) AS mean_compound
FROM numbered GROUP BY link_id, burst"""

LAST_WEEK = """
WITH rows AS (
  SELECT lower(regexp_replace(subreddit, '^\\s+|\\s+$', '', 'g')) AS subreddit, created_utc::DATE AS day, compound FROM prepared
), days AS (
  SELECT subreddit, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM rows GROUP BY subreddit
)
SELECT d.subreddit, d.day, count(r.day) AS n, avg(compound) AS mean_compound
FROM days d LEFT JOIN rows r ON r.subreddit = d.subreddit AND r.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""

CUBE = """
WITH rows AS (
  SELECT lower(regexp_replace(subreddit, '^\\s+|\\s+$', '', 'g')) AS subreddit, created_utc::DATE AS day, bin, author FROM everything
)
SELECT grouping(subreddit) = 1 AS all_subreddits, grouping(day) = 1 AS all_days, grouping(bin) = 1 AS all_bins,
       subreddit, day, bin, count(*) AS comments, count(DISTINCT author) AS authors
FROM rows GROUP BY CUBE (subreddit, day, bin)"""

AROUND = """
WITH latest AS (
  SELECT comment_id, body, created_utc FROM forum_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC, body DESC NULLS LAST, created_utc DESC) = 1
), mentions AS (
  SELECT DISTINCT l.comment_id, upper(unnest(regexp_extract_all(l.body, '\\$([A-Za-z0-9]+)', 1))) AS symbol, created_utc FROM latest l
), closes AS (
  SELECT symbol, ts + INTERVAL 1 HOUR AS moment, close FROM history WHERE "interval" = '60m' AND close IS NOT NULL
), scores AS (SELECT comment_id, created_utc, body, any_value(compound) AS compound FROM everything GROUP BY ALL)
SELECT m.comment_id, m.symbol, m.created_utc, s.compound, max(c.moment) FILTER (c.moment <= m.created_utc) AS price_at,
       arg_max(c.close, c.moment) FILTER (c.moment <= m.created_utc) AS price,
       min(c.moment) FILTER (c.moment > m.created_utc) AS next_at,
       arg_min(c.close, c.moment) FILTER (c.moment > m.created_utc) AS next_price,
       CASE WHEN price <> 0 THEN (next_price / price - 1) * 100 END AS change_pct
FROM mentions m JOIN latest l USING (comment_id) JOIN scores s ON s.comment_id = m.comment_id AND s.body = l.body AND s.created_utc = l.created_utc
LEFT JOIN closes c USING (symbol) WHERE symbol IN (SELECT symbol FROM history) GROUP BY ALL"""


def test_a_burst_ends_after_more_than_the_gap(spark):
    times = {1: [at(0), at(30), at(60, 1), at(60, 1), at(2000)], 2: [at(29), at(-5)]}
    rows = [(thread, t, 0.5) for thread, ts in times.items() for t in ts]
    found = threads.discussion_bursts(spark.createDataFrame(rows, "link_id long, created_utc timestamp, compound double"))
    got = sorted((r.link_id, r.started_at.astimezone(timezone.utc), r.ended_at.astimezone(timezone.utc), r.n) for r in found.collect())
    assert got == [(1, at(0), at(30), 2), (1, at(60, 1), at(60, 1), 2), (1, at(2000), at(2000), 1), (2, at(-5), at(-5), 1), (2, at(29), at(29), 1)]


def test_chains_loops_and_missing_parents(spark):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    others = [(100, 999), (101, 100), (200, 201), (201, 200), (202, 201), (300, 300), *((n, 5) for n in range(400, 450))]
    parents = spark.createDataFrame(chain + others, "comment_id long, parent_id long").repartition(3)
    want = {n: (0, n, True) for n in range(70)} | {100: (100, 0, False), 101: (100, 1, False)}
    want |= dict.fromkeys([200, 201, 202, 300], (None, None, None)) | dict.fromkeys(range(400, 450), (0, 6, True))
    assert {r.comment_id: tuple(r)[1:] for r in threads.reply_trees(parents).collect()} == want
    assert threads.reply_trees(parents.limit(0)).count() == 0


def test_set_phrases_and_chance_pairs(spark):
    bodies = ["Diamond hands!"] * 20 + ["the moon the sky the sun the moon"] * 20 + ["one", "", None, "...", "sky sun"]
    found = {(r["first"], r["second"]): (r.n, r.llr) for r in language.forum_phrases(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()}
    total, a, b, n = 161, 20, 20, 20
    table = [(n, a * b / total), (total - a - b + n, (total - a) * (total - b) / total)]
    assert found["diamond", "hands"] == (20, pytest.approx(2 * sum(o * math.log(o / e) for o, e in table)))
    # Both words are common, and they meet no more often than by chance.
    assert ("sky", "sun") not in found and ("moon", "the") in found


def test_shares_of_tokens_are_close_and_days_add_up(spark, data_dir):
    raw = tables.forum_comments(spark, f"{data_dir}/sf0.01").select("created_utc", "body")
    uses = raw.where("body IS NOT NULL").select(
        F.date_from_unix_date(F.floor(F.unix_micros("created_utc") / 86_400_000_000).cast("int")).alias("day"),
        F.explode(F.array_distinct(language.body_tokens(F.col("body")))).alias("token"),
    )
    exact, totals = Counter(), Counter()
    for day, token, n in uses.groupBy("day", "token").count().collect():
        exact[day, token] = n
        totals[day] += n
    # Two halves, summarised apart and added up, must do as well as the whole.
    half = F.crc32("body") % 2 == 0
    parts = language.daily_summaries(raw.where(half)).unionByName(language.daily_summaries(raw.where(~half)))
    got = {(r.day, r.token): (r.share, r.earlier_share) for r in language.trending_tokens(language.combine(parts)).collect()}
    assert {key for key, n in exact.items() if n >= 0.001 * totals[key[0]]} <= set(got)
    for (day, token), (share, earlier) in got.items():
        week = [day - timedelta(days=n) for n in range(1, 8)]
        before = sum(totals[d] for d in week)
        assert exact[day, token] / totals[day] >= 0.0005 and abs(share - exact[day, token] / totals[day]) <= 0.0002
        assert (earlier is None) == (before == 0)
        assert not before or abs(earlier - sum(exact[d, token] for d in week) / before) <= 0.0002


def test_quiet_days_stay_in_the_rolling_mean(spark):
    rows = [("A ", at(0), 0.5), ("a", at(1), -0.5), ("a", at(60 * 24 * 9), 1.0)]
    found = reports.rolling_sentiment(spark.createDataFrame(rows, "subreddit string, created_utc timestamp, compound double"))
    got = [(r.day, r.n, r.mean_compound) for r in found.orderBy("day").collect()]
    first = date(2021, 1, 4)
    assert got == [(first + timedelta(n), *((2, 0.0) if n < 7 else (0, None) if n < 9 else (1, 1.0))) for n in range(10)]


def test_loads_compared_with_themselves_and_swapped(spark, data_dir):
    rows = tables.forum_comments(spark, f"{data_dir}/odd").select("comment_id", "ingested_at", *reports.CONTENT)
    old, new = rows.where("comment_id % 3 > 0"), rows.where("comment_id % 3 < 2")
    assert {r.change for r in reports.compare_comment_loads(rows, rows).select("change").distinct().collect()} == {"same"}
    there, back = (dict(reports.compare_comment_loads(*pair).groupBy("change").count().collect()) for pair in ((old, new), (new, old)))
    assert there["added"] == back["removed"] and there["removed"] == back["added"]


def test_closes_of_a_busy_stock_equal_a_direct_search(spark):
    rng = random.Random(4)
    closes = {s: sorted(rng.sample(range(-9000, 30_000), n)) for s, n in {"GME": 60, "AMC": 1, "ONLY": 3}.items()}
    mentions = [(n, "GME", at(rng.randrange(-20_000, 40_000))) for n in range(300)] + [(301, "AMC", at(closes["AMC"][0])), (302, "NONE", at(0))]
    bars = spark.createDataFrame([(s, at(m), float(m)) for s, ms in closes.items() for m in ms], "symbol string, at timestamp, price double")
    found = tickers.closes_around(spark.createDataFrame(mentions, "id int, symbol string, created_utc timestamp"), bars).collect()
    assert len(found) == len(mentions)
    for r in found:
        minute = (r.created_utc.astimezone(timezone.utc) - at(0)).total_seconds() / 60
        times = closes.get(r.symbol, [])
        assert (r.price, r.next_price) == (max([t for t in times if t <= minute], default=None), min([t for t in times if t > minute], default=None))


def test_frequent_and_rare_keys_join_alike(spark):
    rows = spark.createDataFrame([(k, n) for k in range(6) for n in range(20 if k == 3 else k)], "k int, v int")
    keys = rows.groupBy("k").agg(F.max("v").alias("top"), F.count("*").alias("n"))
    found = join_spread(rows, keys.where("k <> 5"), "k", frequent_share=2)
    assert sorted(found.collect()) == sorted(rows.where("k <> 5").join(keys.drop("n"), "k").collect())


def test_neighbours_are_counted_from_both_sides(spark):
    rows = spark.createDataFrame([("To the, the MOON!",), ("...the to",), (None,)], "body string")
    found = {(r.token, r.near): r.n for r in slang.neighbours(rows, 2).collect()}
    half = {("the", "to"): 3, ("moon", "the"): 2}
    assert found == half | {(b, a): n for (a, b), n in half.items()} | {("the", "the"): 2}


def test_slang_takes_the_valence_of_its_company(spark):
    rng = random.Random(8)
    company = {"good": [f"g{n}" for n in range(12)], "awful": [f"b{n}" for n in range(12)]}
    bodies = []
    for known, new in (("good", "stonks"), ("awful", "rekt")):
        for word in [known] * 60 + [new] * 30:
            bodies.append(" ".join([*rng.choices(company[known], k=3), word.upper() + "!", *rng.choices(company[known], k=3)]))
    raw = spark.createDataFrame([(b,) for b in [*bodies, "alone", None, ""]], "body string")
    vectors = slang.token_vectors(raw).cache()
    lexicon = spark.createDataFrame([("good", 1.9), ("awful", -2.0)], "token string, valence double")
    new = spark.createDataFrame([("stonks",), ("rekt",), ("alone",)], "token string")
    for words_at_once in (10, 1):
        found = {r.token: r for r in slang.slang_valences(new, vectors, lexicon, words_at_once=words_at_once).collect()}
        assert (found["stonks"].valence, found["rekt"].valence, found["alone"].similarity) == (1.9, -2.0, 0)
        assert all(-1 <= r.similarity <= 1 for r in found.values())
    assert {tuple(r)[1:] for r in slang.slang_valences(new, vectors, lexicon.limit(0)).collect()} == {(None, None, None)}


def test_the_given_neighbour_is_the_nearest_of_all(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    path = files.run_folder(spark, "vectors")
    found = forum_jobs.slang_valences(spark, folder, path).collect()
    vectors = {r.token: dict(zip(r.places, r.weights)) for r in spark.read.parquet(path).collect()}
    lexicon = [r.token for r in tables.sentiment_lexicon(spark, folder).collect() if r.token in vectors]
    for r in random.Random(1).sample(found, 40):
        own = vectors.get(r.token, {})
        cosines = [sum(w * vectors[word].get(p, 0) for p, w in own.items()) for word in lexicon]
        assert r.similarity == pytest.approx(max(cosines), abs=1e-5)


def test_a_forecast_sees_nothing_of_the_test_days(spark):
    days = [date(2021, 1, 4) + timedelta(days=n) for n in range(10)]
    closes = spark.createDataFrame([("A", d, 10.0 + n % 2, 1.0 if n % 2 else -1.0) for n, d in enumerate(days)], "symbol string, day date, close double, change_pct double")
    daily = spark.createDataFrame([("A", d, 3, 0.1) for d in days if d != days[4]], "symbol string, day date, mentions long, mean_compound double")
    examples = tickers.direction_examples(tickers.sentiment_and_price(daily, closes), closes)
    got = {r.day: (r.target_day, r.label) for r in examples.collect()}
    assert got == {d: (days[n + 1], (n + 1) % 2) for n, d in enumerate(days[:-1]) if n != 4}
    train, test = tickers.split_by_day(examples)
    # Eight days are left; the first six are for training, but the sixth foretells the first test day.
    assert [sorted(r.day for r in part.collect()) for part in (train, test)] == [[days[n] for n in (0, 1, 2, 3, 5)], [days[7], days[8]]]

"""Invariants of the jobs that SQL does not state exactly: selection with many
buckets, splits, sketches, features, models, CSV round trips and streams."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import classify as K
from tidemark.operators import comments as C
from tidemark.operators import prices as R
from tidemark.operators.selection import keep_first_rows, sorted_ranges
from tidemark.plans import classify_jobs, prepare_jobs
from tidemark.settings import spread_input
from tidemark.sources import files, tables


def test_bucketed_first_rows_equal_plain_window(spark):
    """Many small buckets choose the same rows as one window per group."""
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(997)).alias("k")
    )
    got = keep_first_rows(df, 700, ["g"], [F.col("k"), F.col("id")], F.col("k"), target_bucket_rows=50)
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("r", F.row_number().over(w)).where("r <= 700").drop("r")
    assert sorted(got.collect()) == sorted(want.collect())
    counts = {r.g: r.n for r in got.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert counts == {0: 700, 1: 700, 2: 700}


def test_one_ingestion_time_is_ranked_by_many_tasks(spark):
    """A load whose rows all share the order key gives the rows of a plain window, without one large task."""
    df = spark.range(0, 4000, numPartitions=5).select("id", (F.col("id") % 2).alias("g"), F.lit(7).alias("k"), F.md5(F.col("id").cast("string")).alias("t"))
    order = [F.col("k"), F.col("t").asc_nulls_first()]
    got = keep_first_rows(df, 1500, ["g"], order, F.col("k"), target_bucket_rows=50)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("r <= 1500").drop("r")
    assert sorted(got.collect()) == sorted(want.collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in sorted_ranges(df, order).groupBy(F.shiftright("_place", 33)).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 4 and max(sizes) < 1500


def test_document_frequencies_cover_rows_that_no_model_sees(spark):
    """The forest may learn from a sample; how common a word is comes from all rows."""
    rows = [(n, "good word here" if n % 2 else "bad word there", n % 2) for n in range(60)]
    train = spark.createDataFrame(rows, "record_id long, comment string, label int")
    model = K.fit_stages(K.tfidf_forest_pipeline(16), train, max_rows=10)
    assert model.stages[3].numDocs == 60 and K.training_rows(train, 10).count() < 30


def test_comments_are_cleaned_once_and_dealt_out_for_fits(spark, sf01):
    plan = classify_jobs.labelled(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    predictions = classify_jobs.naive_bayes_classifier(spark, sf01)
    assert predictions.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1


def test_too_many_words_stop_the_job(spark):
    tokens = spark.createDataFrame([(["a", "b"],), (["b", "c"],)], "tokens array<string>")
    K.check_vocabulary(tokens, max_words=3)
    with pytest.raises(ValueError, match="3 distinct words"):
        K.check_vocabulary(tokens, max_words=2)


def test_files_follow_the_size_of_a_key(spark, scratch_dir):
    rows = spark.range(0, 1000, numPartitions=7).select("id", F.when(F.col("id") < 700, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 3)).alias("k"))
    path = os.path.join(scratch_dir, "by-key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files.gathered_by(rows, "k", "id", rows_per_file=100).write.partitionBy("k").parquet(path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = {k: [f for f in os.listdir(os.path.join(path, k)) if f.endswith(".parquet")] for k in os.listdir(path) if k.startswith("k=")}
    assert spark.read.parquet(path).count() == 1000
    assert len(found) == 4 and 1 < len(found.pop("k=hot")) <= 7 and all(len(names) == 1 for names in found.values())


def test_balanced_bins_are_equal(spark, sf01):
    out = prepare_jobs.prepare_balanced_dataset(spark, sf01)
    counts = [r.n for r in out.groupBy("bin").agg(F.count("*").alias("n")).collect()]
    assert len(set(counts)) == 1 and len(counts) == 3


def test_sample_per_bin_sizes(spark, sf01):
    out = prepare_jobs.sample_comments_per_bin(spark, sf01)
    smallest = prepare_jobs.smallest_bin(spark, sf01).first().min_count
    counts = {r.bin: r.n for r in out.groupBy("bin").agg(F.count("*").alias("n")).collect()}
    assert set(counts.values()) == {smallest}


def test_split_is_disjoint_complete_and_stable(spark, sf01):
    lab = classify_jobs.labelled(spark, sf01)
    a = K.with_split(lab).select("record_id", "split")
    b = K.with_split(lab.repartition(7)).select("record_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == lab.count() == a.select("record_id").distinct().count()
    share = a.where("split = 'train'").count() / a.count()
    assert 0.7 < share < 0.9


def test_approx_vocabulary_within_five_percent(spark, sf01):
    raw = tables.forum_comments(spark, sf01).where(F.col("body").isNotNull())
    approx = C.approx_vocabulary_size(raw).first().n_approx
    from tidemark.functions.text import whitespace_tokens

    exact = raw.select(F.explode(whitespace_tokens(F.lower("body"))).alias("t")).distinct().count()
    assert abs(approx - exact) <= 0.05 * exact


def test_quantiles_within_one_percent_rank(spark, sf01):
    scored = prepare_jobs.scored_dataset(spark, sf01)
    q = {r.subreddit: r for r in C.compound_quantiles(scored).collect()}
    vals = {}
    for r in scored.select(C.clean_subreddit(F.col("subreddit")).alias("s"), "compound").collect():
        vals.setdefault(r.s, []).append(r.compound)
    for sub, xs in vals.items():
        xs.sort()
        n = len(xs)
        for p, got in ((0.25, q[sub].q25), (0.5, q[sub].q50), (0.75, q[sub].q75)):
            lo = sum(1 for x in xs if x < got)
            hi = sum(1 for x in xs if x <= got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (sub, p)


def test_hashed_counts_sum_to_token_count(spark, sf01):
    lab = classify_jobs.labelled(spark, sf01)
    width = K.token_vocabulary_count(lab)
    no_stop = K.remove_stop_words(K.tokenize_comments(lab))
    rows = K.hashed_term_counts(no_stop, width).select("tokens_no_stop", "features").collect()
    tf = HashingTF(numFeatures=width)
    for r in rows[:200]:
        assert sum(r.features.values) == len(r.tokens_no_stop)
        for t in r.tokens_no_stop:
            assert r.features[tf.indexOf(t)] > 0


def test_stop_words_removed_in_order(spark, sf01):
    """Each token list keeps, in order, exactly its tokens not on the English stop list."""
    from pyspark.ml.feature import StopWordsRemover

    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    rows = K.remove_stop_words(K.tokenize_comments(classify_jobs.labelled(spark, sf01)))
    rows = rows.select("tokens", "tokens_no_stop").collect()
    assert rows
    for r in rows:
        assert r.tokens_no_stop == [t for t in r.tokens if t.lower() not in stop]


def test_tfidf_weights_match_formula(spark, sf01):
    got = {r.record_id: r.weights for r in classify_jobs.tfidf_features(spark, sf01).collect()}
    train, _ = K.train_test_split(classify_jobs.labelled(spark, sf01))
    docs = [(r.record_id, r.tokens_no_stop) for r in K.remove_stop_words(K.tokenize_comments(train)).collect()]
    n = len(docs)
    df_count = {}
    for _, toks in docs:
        for t in set(toks):
            df_count[t] = df_count.get(t, 0) + 1
    for rid, toks in docs:
        want = {}
        for t in toks:
            want[t] = want.get(t, 0) + 1
        want = {t: c * math.log((n + 1) / (df_count[t] + 1)) for t, c in want.items()}
        want = {t: w for t, w in want.items() if w != 0}
        assert set(got[rid]) == set(want)
        for t, w in want.items():
            assert math.isclose(got[rid][t], w, rel_tol=1e-9)


def test_word2vec_vectors_are_means(spark, sf01):
    lab = K.with_split(K.tokenize_comments(classify_jobs.labelled(spark, sf01)))
    model = K.word2vec(vector_size=16).fit(lab.where("split = 'train'"))
    vectors = {r.word: r.vector.toArray() for r in model.getVectors().collect()}
    rows = model.transform(lab).select("tokens", "features").limit(30).collect()
    for r in rows:
        assert len(r.features) == 16
        want = [0.0] * 16
        for t in r.tokens:
            for i, x in enumerate(vectors.get(t, [0.0] * 16)):
                want[i] += x / len(r.tokens)
        assert all(math.isclose(a, b, abs_tol=1e-5) for a, b in zip(r.features.toArray(), want))


def test_word2vec_training_does_not_depend_on_the_session(spark):
    assert K.word2vec().getOrDefault("numPartitions") == K.TRAINING_PARTITIONS > 1
    assert K.word2vec(num_partitions=3).getOrDefault("numPartitions") == 3


def test_forest_model_saves_and_reloads(spark, sf01, scratch_dir):
    lab = classify_jobs.labelled(spark, sf01)
    model, predictions = K.fit_and_predict(K.word2vec_forest_pipeline(vector_size=16), lab)
    forest = model.stages[-1]
    assert forest.getNumTrees == 32 and forest.getOrDefault("maxDepth") == 5
    rows = predictions.select("record_id", "probability", "prediction").collect()
    assert all(math.isclose(sum(r.probability), 1.0, abs_tol=1e-9) for r in rows)
    path = os.path.join(scratch_dir, "model")
    K.save_model(model, path)
    again = K.load_model(path).transform(predictions.select("record_id", "label", "comment"))
    assert sorted((r.record_id, r.prediction) for r in again.select("record_id", "prediction").collect()) == sorted(
        (r.record_id, r.prediction) for r in rows
    )


def test_naive_bayes_and_tfidf_forest_predict_test_rows(spark, sf01):
    test_ids = {r.record_id for r in classify_jobs.train_test_split(spark, sf01).where("split = 'test'").collect()}
    for job in (classify_jobs.naive_bayes_classifier, classify_jobs.tfidf_random_forest):
        out = job(spark, sf01)
        assert {r.record_id for r in out.collect()} == test_ids


def test_csv_round_trip_of_awkward_text(spark, scratch_dir):
    # Made-up rows with quotes, commas, newlines, tabs, edge spaces, empty strings and non-ASCII text.
    rows = [
        (1, 'say "hi", then\nleave', "{}", " forum ", 0.1, 0.2, 0.7, 0.5, 1),
        (2, "\ttab\tand  spaces  ", "", "x", 0.0, 1.0, 0.0, 0.0, 0),
        (3, "émoji 🚀 ünïcode", "{'gid_1': 1, 'gid_2': 2}", "", 0.5, 0.5, 0.0, -0.4, -1),
        (4, '""', "plain", "\\N-like", 0.0, 0.0, 0.0, 0.0, 0),
        (5, "\\N", "\\\\N", None, 0.0, 0.0, 0.0, 0.0, 0),
    ]
    df = spark.createDataFrame(rows, prepare_jobs.PREPARED_SCHEMA)
    path = os.path.join(scratch_dir, "csv")
    files.write_csv(df.where("comment_id <= 2"), path, mode="overwrite")
    files.write_csv(df.where("comment_id > 2"), path, mode="append")
    back = files.read_csv(spark, path, prepare_jobs.PREPARED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def _split_table(spark, src, dest, n_parts, order):
    """Write ``src`` as ``n_parts`` parquet files in ``order`` (one per batch)."""
    df = spark.read.parquet(src).withColumn("_part", F.ntile(n_parts).over(Window.orderBy(*order)))
    parts = []
    for i in range(1, n_parts + 1):
        part = os.path.join(dest, f"part-{i:03d}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part)
        parts.append(part)
    return parts


def test_dedupe_merge_of_halves_equals_whole(spark, sf01):
    raw = tables.forum_comments(spark, sf01)
    first = raw.where(F.col("ingested_at") < F.lit("2021-02-15").cast("timestamp"))
    rest = raw.where(~(F.col("ingested_at") < F.lit("2021-02-15").cast("timestamp")))
    merged = C.merge_latest(C.latest_versions(first), rest)
    assert sorted(merged.collect()) == sorted(C.latest_versions(raw).collect())


def test_history_merge_of_halves_equals_whole(spark, sf01):
    payloads = tables.chart_payloads(spark, sf01)
    pts = R.price_points_of_fetches(payloads)
    a = R.price_points_of_fetches(payloads.where("fetch_id % 2 = 0"))
    b = R.price_points_of_fetches(payloads.where("fetch_id % 2 = 1"))
    merged = R.merge_price_history(R.upsert_price_history(a), b)
    assert sorted(merged.collect()) == sorted(R.upsert_price_history(pts).collect())


def test_dropped_records_account_for_every_record(spark, sf01):
    scored = tables.scored_comments(spark, sf01)
    dropped = sum(r.records for r in K.dropped_record_counts(scored).collect())
    assert dropped + K.load_scored_comments(scored).count() == scored.count()


def test_row_work_is_cut_finer_than_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000, numPartitions=cores + 1)
    assert spread_input(rows).rdd.getNumPartitions() >= 2 * cores


def test_scoring_plan_has_no_python_and_no_join(spark, sf01):
    df = prepare_jobs.scored_dataset(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan and plan.count("FileScan parquet") == 1


def test_blocked_positions_equal_whole_file_window(spark):
    # Small invented price rows: two files, gaps in line numbers, a block
    # width of 3 so each file spans several blocks, and a one-row file.
    rows = [(1, ln, float(ln)) for ln in (1, 2, 3, 5, 8, 9, 10, 11, 20)] + [(2, 4, 7.5)]
    closes = spark.createDataFrame(rows, "file_id long, line_no long, price double")
    got = sorted(R.with_position(closes, block_lines=3).select("file_id", "line_no", "x", "start").collect())
    w = Window.partitionBy("file_id").orderBy("line_no")
    want = sorted(
        closes.select(
            "file_id",
            "line_no",
            F.row_number().over(w).alias("x"),
            F.first("price").over(w).alias("start"),
        ).collect()
    )
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_prepared_comments_are_cleaned_once(spark):
    # Made-up comments.
    rows = [(1, "A good day for it!", "{}", 0.9), (2, "Bad.", "{}", -0.9), (3, "A bad day for it?", "{}", -0.9)]
    prepared = spark.createDataFrame(rows, "comment_id long, body string, gildings string, compound double").repartition(2)
    labelled = K.label_prepared_comments(prepared)
    assert labelled._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert sorted(labelled.collect()) == [(1, 1, "A good day for it"), (3, 0, "A bad day for it")]

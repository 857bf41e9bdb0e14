"""Document operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import jobs, mixing, perplexity, pii, sentence_pieces, sharding, simhash, substring_dedup, token_counts
from tidemark.llm.common import components, join_spread

SCHEMA = "doc_id long, text string, lang string, source string, fp string, n int"


def sample_rows():
    """Made-up documents: near copies, shared passages, repeats, nulls, empty and long texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 60, 300]))) for _ in range(40)]
    texts += [f"{t} {passage} {rng.choice(words)}" for t in texts[:10]] + [texts[5] + " end", texts[5], "", None, None, " \n "]
    texts += [" ".join(rng.choices(words, k=60_000)), "aa " * 200, "Ünï ▁ cödé\n\n漢字 😀  x"]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "c"][i % 4], "clash", i) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in sample_rows()}


@pytest.fixture(scope="module")
def model():
    return jobs.piece_model()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_frequent_and_rare_keys_join_alike(spark):
    rows = spark.createDataFrame([(k, n) for k in range(6) for n in range(20 if k == 3 else k)], "k int, v int")
    keys = rows.groupBy("k").agg(F.max("v").alias("top"), F.count("*").alias("n"))
    found = join_spread(rows, keys.where("k <> 5"), "k", frequent_share=2)
    expected = rows.where("k <> 5").join(keys.drop("n"), "k")
    assert sorted(found.collect()) == sorted(expected.collect())


def test_simhash_classes_equal_all_pairs(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, max_bits=12).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 12) for i in prints}
    assert {i: r.component_id for i, r in got.items()} == root
    assert prints[52] == 0


def test_every_close_fingerprint_shares_a_key():
    table, rng = simhash.DistanceTable(3), np.random.default_rng(1)
    fps = rng.integers(0, 2**63, 2_000, dtype=np.uint64)
    near = fps ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 2_000), dtype=np.uint64))
    assert (table.keys(fps) == table.keys(near)).any(axis=1).all()


def test_repeated_passages_equal_a_direct_search(docs, texts):
    first, want = {}, {}
    split = {i: t.encode().split() for i, t in texts.items()}
    for i, w in sorted(split.items()):
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s : s + 50]), i)
    for i, w in split.items():
        gone = {p for s in range(len(w) - 49) if first[tuple(w[s : s + 50])] < i for p in range(s, s + 50)}
        want[i] = (len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want and any(x[1] for x in want.values())


@pytest.mark.parametrize("common_share", [50, 1 << 20])
def test_token_counts_equal_the_library(docs, texts, model, common_share):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model, common_share=common_share).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t))) for i, t in texts.items()}


def test_pieces_equal_the_library_and_decode(docs, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {i: library.encode(t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in rows} == {i: t.replace("▁", " ") for i, t in texts.items()}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs, mixing.repeating_weights(5, 2, 1)).collect()
    sources = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    assert all(t <= 3 * s + 1e-6 for s, t in sources.values())
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5), mixing.repeating_weights(5, 2, 1)).collect())
    assert len(mixing.mixed_documents(docs, mixing.repeating_weights(1)).columns) == len(docs.columns)


def test_a_very_long_document_leaves_no_gap(spark):
    rng = random.Random(8)
    sizes = [rng.randint(20, 200) for _ in range(600)] + [30_000]
    rows = [(i, "w " * n, x) for x in ("a", "b") for i, n in enumerate(sizes, 1000 * (x == "b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        mixed = mixing.mix(docs, mixing.repeating_weights(1, 3), seed=seed)
        for r in mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect():
            assert 0 <= r.target - r.taken < r.source_size / 1000


def test_water_filling_clamps_in_turn(spark):
    sources = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 40, 3.0)], "source string, source_size long, weight double")
    # a is clamped at 20, b and c share the other 130 by 1 to 3; c then at 80 leaves 50 to b.
    assert {r.source: r.target for r in mixing.fill_targets(sources, 2).collect()} == {"a": 20, "b": 50, "c": 80}


def test_hilbert_neighbours_touch(spark):
    cells = spark.range(512).selectExpr("id % 8 AS a", "(id div 8) % 8 AS b", "id div 64 AS c")
    rows = sharding.hilbert_index(cells, ["a", "b", "c"], bits=3).orderBy("curve").collect()
    assert [r.curve for r in rows] == list(range(512))
    assert all(sum(abs(x[i] - y[i]) for i in range(3)) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(docs, spark, scratch_dir):
    placed = sharding.shard_documents(docs, shards=7)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = {len(s) for s in slots.values()}
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(docs, placed, path)
    assert spark.read.parquet(path).drop("shard").exceptAll(docs).count() == 0


def test_long_names_with_one_beginning_get_levels_of_their_own(spark):
    rows = [(n, f"https://host-{n % 4}.example" if n % 5 else None) for n in range(400)]
    placed = sharding.text_levels(spark.createDataFrame(rows, "doc_id long, source string"), "source", "level", bits=5)
    levels = {r.source: r.level for r in placed.distinct().select("source", "level").distinct().collect()}
    assert placed.count() == 400 and levels[None] == 0
    assert list(levels[f"https://host-{n}.example"] for n in range(4)) == [6, 12, 19, 25]


def test_very_long_words_encode_in_seconds(spark, model):
    """Base64 and other data without white space comes as single words."""
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgXYZ0189+/é漢", k=k)) for k in (1_999, 2_001, 300_000)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert sentence_pieces.Encoder(model).encode(texts).to_pylist() == library.encode(texts)


def test_quality_rules(docs, texts):
    language_model = perplexity.fit(docs)
    rows = {r.doc_id: r for r in perplexity.judge(docs, language_model).collect()}
    assert rows.keys() == texts.keys()
    for i, t in texts.items():
        words = t.encode().split()
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {p for s in range(len(words) - 2) if seen[tuple(words[s : s + 3])] > 1 for p in range(s, s + 3)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(again))
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    common, noise = language_model.log_probabilities("en", ["w12", "qzxj"])
    assert common > noise


def test_rare_grams_count_as_much_as_frequent_ones(docs):
    whole, split = perplexity.fit(docs), perplexity.fit(docs, 50)
    assert whole.rare is None and len(split.grams) < len(whole.grams) / 2
    want = {r.doc_id: r.log_perplexity for r in perplexity.score(docs, whole).collect()}
    got = {r.doc_id: r.log_perplexity for r in perplexity.score(docs, split).collect()}
    assert got == pytest.approx(want)


def prose(rng, count, syllables="ka lo mi ren tu sa vel dor ni pe"):
    """Made-up documents of one language: words of one to four syllables."""
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 2, 3, 4]))) for _ in range(2_000)]
    return [" ".join(rng.choices(words, k=rng.randint(150, 400))) for _ in range(count)]


def verdicts(spark, texts, languages=None):
    rows = [(i, t, x) for i, (t, x) in enumerate(zip(texts, languages or ["en"] * len(texts)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    return {r.doc_id: r.kept for r in perplexity.judge(docs, perplexity.fit(docs)).collect()}


def test_documents_beyond_either_limit_are_rejected(spark):
    clean = prose(random.Random(5), 200)
    # Made-up junk: table cells and words with symbols attached.
    table, symbols = clean[0].replace(" ", " | "), clean[1].replace(" ", "%%% ")
    kept = verdicts(spark, [*clean, table, symbols])
    assert not kept[200] and not kept[201]
    assert sum(kept[i] for i in range(200)) >= 190


def test_copies_and_tiny_languages_reject_no_clean_documents(spark):
    clean = prose(random.Random(6), 100)
    kept = verdicts(spark, [*clean, *clean[:1] * 150, *prose(random.Random(7), 2)], ["en"] * 250 + ["de"] * 2)
    assert sum(kept[i] for i in range(1, 100)) >= 94
    assert kept[0] and all(kept[i] for i in range(100, 252))


def test_verdicts_stay_when_only_other_texts_and_copies_are_added(spark):
    clean = prose(random.Random(8), 60)
    clean[7] = clean[7].replace(" ", "%%% ")
    alone = verdicts(spark, clean)
    more = [*clean[:3] * 400, *prose(random.Random(9), 600, "ost ung ber gen ich ein auf")]
    among = verdicts(spark, [*clean, *more], ["en"] * 1_260 + ["de"] * 600)
    assert not alone[7] and sum(alone.values()) >= 55
    assert {i: among[i] for i in alone} == alone


@pytest.mark.parametrize("size", [0, 1, 2, 1_000])
def test_grams_are_found_where_they_stand(size):
    rng = np.random.default_rng(11)
    grams = np.unique(rng.integers(1, 1 << 64, size, np.uint64) >> np.uint64(1) << rng.integers(0, 2, size).astype(np.uint64))
    model = perplexity.LanguageModel.of(rng.permutation(grams), np.zeros(len(grams)), np.ones(len(grams)))
    wanted = np.concatenate([grams, grams + np.uint64(1), np.array([0, 5, 2**64 - 2], np.uint64)])
    place = {g: n for n, g in enumerate(grams.tolist())}
    assert model.places(wanted[:, None])[:, 0].tolist() == [place.get(g, -1) for g in wanted.tolist()]


def test_words_longer_than_a_block_get_the_same_figures(docs, monkeypatch):
    words = ["w12", "", "".join(random.Random(10).choices("w0123é漢", k=3_000)), "end"]
    whole = perplexity.fit(docs, 50)
    want = whole.look_up("en", words)
    monkeypatch.setattr(perplexity, "CHARACTERS_AT_ONCE", 7)
    got = whole.look_up("en", words)
    assert got[0] == pytest.approx(want[0])
    assert set(zip(*map(np.ndarray.tolist, got[1:]))) == set(zip(*map(np.ndarray.tolist, want[1:])))
    blocks = [b.tolist() for h, place, _ in perplexity.gram_hashes("en", words) for b in h[place > 0]]
    monkeypatch.undo()
    ((hashes, place, _),) = perplexity.gram_hashes("en", words)
    assert blocks == hashes[place > 0].tolist()


def test_limits_part_labelled_junk_from_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("doc_id % 2 = 1")
    judged = perplexity.judge(docs, perplexity.fit(docs)).where("NOT base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[0] < 0.3 and share[1] > 0.94


def test_empty_tables(spark, model):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert token_counts.count_tokens(none, model).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert mixing.mix(none, mixing.repeating_weights(1)).count() == 0
    assert perplexity.judge(none, perplexity.fit(none)).count() == 0
    assert pii.find_personal_data(none, pii.train(none)).count() == 0
    assert sentence_pieces.encode(none, model).count() == 0

"""All stages of the corpus pipeline, one after another and each on its own, on odd rows made up for the test."""

from __future__ import annotations

import random

import pytest
import sentencepiece

import corpus_pipeline
from tidemark.llm import jobs
from tidemark.llm.common import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, kept int, language string"


def rows():
    rng = random.Random(9)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.choice([2, 3, 5, 8]))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([60, 90, 200]))) for _ in range(80)]
    texts[1] += " call +1 415 555-0123 or write to someone@example.org today"
    texts += [texts[0]] * 5 + [texts[2] + " " + words[0]] + [None, "", " \n ", "few words", "same " * 200, texts[3] + " " + "x1Yz" * 50_000]
    found = [(n, t, ["en", None][n % 2], ["a", "b", None][n % 3], None if t is None else len(t), 1, 2, "z") for n, t in enumerate(texts)]
    return [*found, found[4], (None, texts[5] + " end", None, None, 3, 1, 2, "z")]


def test_stages_follow_one_another(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    texts = {r[0]: r[1] for r in rows()}
    stages = dict(corpus_pipeline.STAGES)
    good = written(stages["quality rules"](spark, docs, ""), "stage")
    kept = {r.doc_id for r in good.collect()}
    assert not kept & {n for n, t in texts.items() if n is not None and len((t or "").split()) < 50} and len(kept & set(range(80))) > 60
    single = written(stages["near-duplicate removal"](spark, good, ""), "stage")
    left = [r.doc_id for r in single.collect()]
    assert len(left) == len(set(left)) and 0 in left and not set(left) & set(range(80, 85))
    masked = written(stages["personal data"](spark, single, ""), "stage")
    (line,) = masked.where("doc_id = 1").collect()
    assert "call [PHONE] or write to [EMAIL] today" in line.text and line.n_chars == len(line.text)
    mixed = written(stages["source mixing"](spark, masked, ""), "stage")
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 3 * masked.count()
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    ids = {r.doc_id: r.token_ids for r in stages["piece encoding"](spark, mixed, "").collect()}
    assert ids == {r.doc_id: library.encode(r.text or "") for r in mixed.collect()}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_odd_rows_and_none(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = written(spark.createDataFrame(rows()[-12:], SCHEMA), "odd")
    assert stage(spark, docs, "").count() <= 3 * 12
    assert stage(spark, docs.limit(0), "").count() == 0

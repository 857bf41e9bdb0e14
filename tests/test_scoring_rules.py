"""Rule-by-rule checks of the lexicon scorer on hand-made rows."""

from decimal import Decimal

import pytest

from tidemark.operators.scoring import lexicon_sum_scores, score_comments


@pytest.fixture()
def small_lexicon(spark):
    return spark.createDataFrame(
        [("good", 2.0, 0.5, [2]), ("bad", -2.5, 0.5, [-2]), (":)", 1.5, 0.5, [1])],
        "token string, valence double, valence_sd double, ratings array<bigint>",
    )


@pytest.fixture()
def modifiers(spark):
    return spark.createDataFrame(
        [("not", "negator", -0.74), ("very", "booster", 0.293), ("slightly", "dampener", -0.293), ("but", "contrast", None)],
        "token string, kind string, weight double",
    )


# Expected values worked by hand from the rules in the scorer's docstring.
CASES = [
    ("good stock", 0.4588, 0.0, 0.25, 0.75),
    ("GOOD stock", 0.5766, 0.0, 0.211, 0.789),
    ("very good", 0.5095, 0.0, 0.233, 0.767),
    ("not good", -0.357, 0.713, 0.287, 0.0),
    ("good but bad", -0.5789, 0.613, 0.129, 0.258),
    ("good stock!", 0.5093, 0.0, 0.233, 0.767),
    ("good stock??", 0.5204, 0.0, 0.229, 0.771),
    ("plain stock", 0.0, 0.0, 1.0, 0.0),
    ("", 0.0, 0.0, 0.0, 0.0),
    ("!! ? a", 0.0, 0.0, 0.0, 0.0),
]


@pytest.mark.parametrize("max_literal_rows", [100, 1])
def test_rules_match_hand_worked_values(spark, small_lexicon, modifiers, max_literal_rows):
    rows = [(i, body) for i, (body, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "comment_id long, body string")
    out = {r.comment_id: r for r in score_comments(df, small_lexicon, modifiers, max_literal_rows).collect()}
    for i, (body, compound, neg, neu, pos) in enumerate(CASES):
        r = out[i]
        assert (r.compound, r.neg, r.neu, r.pos) == (compound, neg, neu, pos), body


def test_long_texts_and_strong_modifiers_keep_exact_sums(spark, small_lexicon, modifiers):
    # Made up: the sum of the long text passes what 64 bits hold at 14 decimal places.
    df = spark.createDataFrame([(1, "bad " * 60_000 + "good"), (2, "hugely good")], "comment_id long, body string")
    strong = modifiers.union(spark.createDataFrame([("hugely", "booster", 90_000.5)], modifiers.schema))
    for words in (modifiers, strong):
        rows, joined = (score_comments(df, small_lexicon, words, limit).orderBy("comment_id").collect() for limit in (100, 1))
        assert rows == joined


def test_repeated_rows_each_scored(spark, small_lexicon, modifiers):
    df = spark.createDataFrame([(1, "good stock"), (1, "good stock"), (2, None)], "comment_id long, body string")
    out = score_comments(df, small_lexicon, modifiers).collect()
    assert len(out) == 3
    assert sorted((r.compound for r in out if r.body)) == [0.4588, 0.4588]


def test_emoticon_kept_untrimmed(spark, small_lexicon, modifiers):
    df = spark.createDataFrame([(1, "nice :)")], "comment_id long, body string")
    r = score_comments(df, small_lexicon, modifiers).collect()[0]
    assert r.pos > 0


def test_sum_scores(spark, small_lexicon):
    df = spark.createDataFrame(
        [(1, "Good, GOOD bad!"), (2, "...  ,"), (3, "plain text only")], "comment_id long, body string"
    )
    out = {r.comment_id: r for r in lexicon_sum_scores(df, small_lexicon).collect()}
    assert out[1].tokens == 3 and out[1].hits == 3 and out[1].valence_sum == Decimal("1.5")
    assert out[2].tokens == 0 and out[2].hits == 0 and out[2].compound == 0.0
    assert out[3].hits == 0


def test_scoring_shuffles_nothing(spark, small_lexicon, modifiers):
    df = spark.range(100, numPartitions=64).selectExpr("id AS comment_id", "'good stock' AS body")
    scored = score_comments(df, small_lexicon, modifiers).where("compound > 0")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert scored.count() == 100

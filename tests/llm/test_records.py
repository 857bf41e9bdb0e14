"""Personal data, conversations and embeddings, on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm import chat, embedding_dedup, pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@settings(max_examples=300, deadline=None)
@given(st.text("ab12.-+@ ()", max_size=40))
def test_patterns_equal_plain_searches(text):
    want = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "phone" and not 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                continue
            want.append((pii.KINDS.index(kind), *m.span()))
    assert [s for s in pii.find_patterns(text) if pii.KINDS[s[0]] != "card"] == want


def test_card_numbers_need_a_valid_sum():
    # A well-known test number, not a real card.
    assert pii.find_patterns("pay 4111 1111-1111 1111 now") == [(2, 4, 23)]
    assert pii.find_patterns("pay 4111 1111 1111 1112 now") == []


def test_messages_give_exact_probabilities_without_loops():
    tokens, rng = pii.Tokens("+1 555-1234 then 5551234"), np.random.default_rng(2)
    assert tokens.follows.tolist() == [0] and tokens.members.tolist() == [[3, 1], [3, 2]]
    field, found = pii.SkipChain(), np.array([4, 4, 0])
    field.unary, field.chain, field.skip = rng.normal(size=(pii.Tokens.FEATURES, 5)), rng.normal(size=(5, 5)), 4 * np.eye(5)
    own = tokens.features(found) @ field.unary
    joint = own[0][:, None, None, None] + own[1][None, :, None, None] + own[2][None, None, :, None] + own[3]
    joint = joint + field.chain[:, :, None, None] + field.skip.T[None, :, None, :] + field.skip.T[None, None, :, :]
    joint = np.exp(joint) / np.exp(joint).sum()
    want = np.stack([joint.sum(axis=(1, 2, 3)), joint.sum(axis=(0, 2, 3)), joint.sum(axis=(0, 1, 3))])
    assert np.allclose(field.marginals(tokens, found), want, atol=1e-3)


@pytest.fixture(scope="module")
def field(spark):
    # Made-up numbers.
    phones = [f"+1 (4{i % 90 + 10}) 555-{1000 + i}" if i % 2 else f"+14{i % 90 + 10}555{1000 + i}" for i in range(300)]
    rows = [(i, f"Call {phones[i]} or write. Room {i} is free, order {7_654_321 * (i + 1)}") for i in range(300)]
    return pii.train(spark.createDataFrame(rows, "doc_id long, text string"))


def test_training_learns_the_patterns_labels(spark, field):
    tokens, labels = pii.labelled("ring +1 (417) 555-9876 soon. Room 12 too")
    assert field.marginals(tokens, labels).argmax(axis=1).tolist() == labels.tolist() == [4, 4, 4, 0]
    docs = spark.createDataFrame([(1, "Call +1 (410) 555-1000 or write. Room 0 is free", 1)], "doc_id long, text string, extra int")
    masked = pii.redact(docs, field).first()
    assert masked.text == "Call [PHONE] or write. Room 0 is free" and masked.extra == 1


@pytest.mark.parametrize(
    ("revealed", "repeat"),
    [("+1 415 555-0123", "555-0123"), ("+14155550123", "14155550123"), ("+49 30 12345678", "12345678"), ("+14155550123", "555-0123")],
)
def test_a_number_known_from_elsewhere_is_found_each_time(field, revealed, repeat):
    """Made-up numbers: far away, written otherwise and however often."""
    text = f"Ring {revealed} today. " + "Nothing here. " * 50 + f"Or {repeat} then, order 88776655 too. " * 30
    base, added = pii.find_spans(text, field)
    assert len(base) == 1 and [text[a:b] for _, a, b in added] == [repeat] * 30
    assert pii.find_spans(text.replace(revealed, "me"), field) == ([], [])


def turns(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return df.withColumn("parts", chat.text_part(F.col("text")))


CONTROL_TEXT = st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "|", "a", "\n", "é"]), max_size=12).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(CONTROL_TEXT, min_size=1, max_size=30))
def test_any_text_reads_back(spark, texts):
    rows = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(texts)]
    row = chat.format_conversations(turns(spark, rows)).first()
    assert chat.read_turns(row.formatted) == [(r[2], r[3]) for r in rows]
    assert list(chat.masked_texts(row.formatted, [tuple(s) for s in row.loss_spans])) == texts[1::2]


@settings(max_examples=15, deadline=None)
@given(CONTROL_TEXT, st.lists(st.integers(0, 200), max_size=6), st.booleans())
def test_no_control_string_comes_from_several_parts(spark, text, cuts, attached):
    """Made-up text, cut into parts at any place, stays a single turn."""
    edges = [0, *sorted(min(c, len(text)) for c in cuts), len(text)]
    parts = [("text", text[a:b], *[None] * 5) for a, b in zip(edges, edges[1:])]
    parts += [("image", None, "cat.png", 1, 1, None, None), ("text", "|>", *[None] * 5)] * attached
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART}>"
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], schema)).first()
    assert chat.read_turns(row.formatted) == [("user", text + "<|image|>|>" * attached)]
    assert len(row.attachments) == attached


def test_attachments_become_placeholders_in_order(spark):
    parts = [
        ("text", "see <|image|> ", None, None, None, None, None),
        ("image", None, "cat.png", 28, 29, None, None),
        ("audio", None, "cat.wav", None, None, 1.5, None),
        ("document", None, "cat.pdf", None, None, None, 2),
        ("image", None, None, None, None, None, None),
    ]
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART}>"
    row = chat.format_conversations(spark.createDataFrame([(1, 0, None, parts), (1, 1, "user", None)], schema)).first()
    text = chat.read_turns(row.formatted)[0][1]
    assert text == "see <|image|> <|image|><|audio|><|document|><|image|>"
    assert [tuple(a) for a in row.attachments] == [
        ("cat.png", "image", 6), ("cat.wav", "audio", 38), ("cat.pdf", "document", 2000), (None, "image", 1),
    ]


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    vectors = [c + rng.normal(size=16) * 0.08 for c in centres for _ in range(5)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), 0), (901, vectors[0].tolist(), None)]
    rows += [(902, [0.0] * 16, 1), (903, None, 1), (904, [float("nan")] * 16, 1), (905, [None] * 16, 1)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 901}
    label = {r[0]: r[2] for r in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    found = sum(got[i].n_links for i in unit)
    assert 0.97 * sum(map(len, links.values())) <= found <= sum(map(len, links.values()))
    assert all(got[i].n_links <= len(links[i]) for i in unit) and got[900].component_id == 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(901, 906))
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_dedup.near_duplicates(none).count() == 0

"""Line removal, the filter audit and hard-negative mining against direct computation.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidemark.llm import filter_audit, hard_negatives, jobs, line_dedup
from tidemark.llm.sql import reference_query

DOCS = "doc_id long, text string, source string, hash int, first string, fails int, removed int"
WHITE = " \t\n\x0b\f\r"


def with_clashes(rows):
    return [(*row, 1, "x", 2, 3) for row in rows]


@pytest.mark.parametrize("name", ["mined_negatives", "filter_interactions", "shared_lines"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_their_reference_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    con = duck(base)
    for table in ("documents", "embeddings", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    assert_same_rows(getattr(jobs, name)(spark, base), con, reference_query(name))


# ---------------------------------------------------------------- lines


def lines_by_hand(rows, least):
    keys = [[line.strip(WHITE).translate({c: c + 32 for c in range(65, 91)}) for line in (t or "").split("\n")] for _, t, _ in rows]
    held = Counter(k for line_keys in keys for k in set(line_keys))
    out = []
    for (doc_id, text, _), line_keys in zip(rows, keys):
        kept = [line for line, k in zip((text or "").split("\n"), line_keys) if not k or held[k] < least]
        out.append((doc_id, len(line_keys), len(line_keys) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def line_rows():
    rng = random.Random(5)
    pool = ["Menu", " menu\t", "MENU\r", "Ünï", "ünï", "é\x0b", "", "  ", *(f"line {n}" for n in range(30))]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.choice([1, 3, 8]))), "a") for n in range(60)]
    rows += [(60, None, None), (61, "", "b"), (62, "\n\n", "b"), (63, "menu\n" * 20_000 + "end", "b"), (None, "menu\nx", "b")]
    return rows + [(0, "another text\nMenu", "b"), rows[3], rows[3]]


@pytest.mark.parametrize("batches", [1, 5, 17])
def test_lines_go_when_enough_documents_hold_them(spark, batches):
    docs = spark.createDataFrame(with_clashes(line_rows()), DOCS).repartition(3)
    found = line_dedup.drop_frequent_lines(docs, min_documents=10, batches=batches)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == lines_by_hand(line_rows(), 10)


def test_line_limits_and_empty_table(spark):
    rows = [(n, "nine" if n < 9 else "ten", "a") for n in range(19)]
    kept = {r.doc_id: r.kept_text for r in line_dedup.drop_frequent_lines(spark.createDataFrame(with_clashes(rows), DOCS)).collect()}
    assert kept == {n: "nine" if n < 9 else "" for n in range(19)}
    assert line_dedup.drop_frequent_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_runs_merge_by_levels(spark):
    runs = line_dedup.LineRuns(spark, min_documents=3)
    for n in range(11):
        runs.add(spark.createDataFrame([(7, 7), (n, 0)], "hash long, check long"))
    assert sorted(runs.runs) == [0, 1, 3]
    # The line held by every batch is known as frequent after four of them and isn't counted on.
    assert [tuple(r) for r in runs.frequent().collect()] == [(7, 7, 4)]
    assert runs.frequent().count() == 0


# ---------------------------------------------------------------- filters


def fails_by_hand(text, is_copy):
    words = text.encode().split()
    return "".join(
        name
        for name, hit in zip(
            "ABCDE",
            [
                len(words) < 200,
                100 * len(set(words)) < 50 * len(words),
                100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                any(c in "#$%&*|" for c in text),
                is_copy,
            ],
        )
        if hit
    )


def test_every_order_of_filters_is_replayed(spark):
    rng = random.Random(2)
    rows = []
    for n in range(120):
        words = rng.choices([f"w{i}" for i in range(rng.choice([20, 900]))], k=rng.choice([3, 199, 200, 300]))
        text = " ".join(words) + rng.choice(["", " #", "A" * rng.choice([3, 90])])
        rows.append((n, rng.choice([text, rows[0][1] if rows else text]), rng.choice(["a", "b", "", None])))
    rows += [(500, None, "a"), (501, "", "only"), (502, "word " * 100_000, "a")]
    labels = [(n, n % 2, n % 3 == 0) for n in range(0, 100, 2)] + [(4, 1, True), (4, 0, False)]
    good = {n for n, quality, _ in labels if quality == 1}
    toxic = {n for n, _, t in labels if t}
    seen, fails = set(), {}
    for n, text, _ in sorted(rows, key=lambda r: r[0]):
        fails[n] = fails_by_hand(text or "", (text or "") in seen)
        seen.add(text or "")

    want = {}
    for part in {source or "" for _, _, source in rows}:
        ids = [n for n, _, source in rows if (source or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                hit = {n for n in ids if name in fails[n]}
                gone = hit & left
                left -= gone
                total[name] += len(gone)
                alone = sum(fails[n] == name for n in ids)
                want[part, "".join(order), step] = [len(left), len(gone), len(hit - gone), alone, len(gone & good), len(gone & toxic)]
        for key in want:
            if key[0] == part:
                want[key].append(total[key[1][key[2] - 1]])

    marks = spark.createDataFrame([(n, q, int(t)) for n, q, t in labels], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(with_clashes(rows), DOCS)
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit(docs, marks).collect()}
    assert got == want and {"A", "BE", "CD"} & set(fails.values())
    assert filter_audit.audit(docs.limit(0), marks).count() == 0


# ---------------------------------------------------------------- hard negatives


def negatives_by_hand(rows, positives, negatives):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), n, kind) for n, kind, v in rows if n != anchor)
        for below, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -80 * below <= -100 * s[0] <= -100 * below][:negatives]
            out += [(anchor, positive, rank, s[1], -below, -s[0]) for rank, s in enumerate(near, 1)]
    return sorted(out)


VECTORS = "vec_id long, label int, vector array<long>, score int, slot string"


@pytest.mark.parametrize("size", [2, 9, 2**30])
def test_negatives_lie_in_the_window_of_their_positive(spark, size):
    rng = random.Random(size)
    rows = [(n, rng.randrange(3), [rng.randint(-size, size) for _ in range(4)]) for n in range(150)]
    rows += [(200, None, [1] * 4), (201, 1, None), (202, 1, [1, None, 2, 3]), (210, 9, [1] * 4), (220, 1, [0] * 4)]
    rows += [(300 + n, n % 2, rows[0][2]) for n in range(20)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS).repartition(4)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, anchors_at_once=7)
    assert sorted(tuple(r) for r in found.collect()) == negatives_by_hand(rows, 3, 4)


def test_no_anchors_and_no_rows(spark):
    one = spark.createDataFrame([(10, 1, [1, 2], 0, "")], VECTORS)
    assert hard_negatives.mine(one, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(one.limit(0), F.col("vec_id") % 10 == 0).count() == 0

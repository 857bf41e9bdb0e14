"""Row comparison of a Spark result against DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = [
    "forum_comments",
    "scored_comments",
    "chart_payloads",
    "price_points",
    "chart_descriptors",
    "sentiment_lexicon",
    "lexicon_modifiers",
]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 12)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((0, str(round(x, 3))) if isinstance(x, float) else (1, repr(x)) for x in row)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    cur = con.execute(sql)
    want = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    cols = [d[0].lower() for d in cur.description]
    assert [c.lower() for c in df.columns] == cols
    if Counter(got) == Counter(want):
        return
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, f"first differences: {bad[:3]}"

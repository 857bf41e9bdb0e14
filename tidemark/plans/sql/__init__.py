"""Reference SQL of the jobs, one file per query, for testing them.

Each ``<query>.sql`` states in DuckDB SQL, over the stored tables registered as
views under their own names, what the job of the same name returns.  Tests
run the job and the SQL side by side and compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_queries() -> dict:
    """Map of query name to its reference SQL text."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out

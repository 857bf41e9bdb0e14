"""Removal of word passages that an earlier document already holds.

Every window of WINDOW_WORDS consecutive words gets a Rabin-Karp hash, and
Spark counts the windows that can occur in two documents.  Which ones can is
settled first with far fewer rows: a window's anchor is the smallest hash among
the half-length windows inside it, so equal windows have equal anchors, and a
window whose anchor occurs in one document only is unique.  Neighbouring
windows mostly share their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_spread, text_rows, written

WINDOW_WORDS = 50
# An odd multiplier has an inverse modulo 2**64, so one running sum gives the hash of every window.
BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WindowHashes:
    """Rabin-Karp hashes of the windows of one document's words."""

    def __init__(self, text: str, window: int):
        self.words = text.encode().split()
        self.window, self.half = window, (window + 1) // 2
        self.count = max(0, len(self.words) - window + 1)

    def of_width(self, width: int) -> np.ndarray:
        return (self.sums[width:] - self.sums[:-width]) * self.scale[: len(self.sums) - width]

    def anchors(self) -> np.ndarray:
        """For each window, the smallest hash of the half-length windows in it."""
        if not self.count:
            return np.zeros(0, np.uint64)
        n = len(self.words)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)
        self.scale = powers(BASE, n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(pow(BASE, -1, MODULUS), n), out=self.sums[1:])
        return sliding_window_view(self.of_width(self.half), self.window - self.half + 1).min(axis=1)


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, anchor), each anchor of a document once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_rows(batches):
            found = [np.unique(WindowHashes(t, window).anchors()) for t in texts]
            docs_of = np.repeat(np.array([-1 if i is None else i for i in ids], np.int64), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_of), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "anchor"]
            )

    return docs.mapInArrow(run, "doc_id long, anchor long")


def shared_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, hash, start) of the windows whose anchor occurs in several documents.

    ``docs`` has doc_id, text and the document's shared ``anchors``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                shared = batch.column(2)[n].values
                if shared is None:
                    continue
                hashed = WindowHashes(batch.column(1)[n].as_py() or "", window)
                at = np.flatnonzero(np.isin(hashed.anchors(), shared.to_numpy().view(np.uint64)))
                if len(at):
                    hashes = hashed.of_width(window)[at].view(np.int64)
                    ids = np.full(len(at), batch.column(0)[n].as_py(), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids), pa.array(hashes), pa.array(at.astype(np.int32))], ["doc_id", "hash", "start"]
                    )

    return docs.mapInArrow(run, "doc_id long, hash long, start int")


def repeated(found: DataFrame, key: str) -> DataFrame:
    """(key, first, n) of the keys that several documents of ``found`` hold: the smallest doc_id and the number of rows."""
    held = found.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    return written(held.where("first < last").drop("last"), f"repeated-{key}")


def kept_words(words: list[bytes], starts: np.ndarray, window: int) -> list[bytes]:
    """``words`` without the union of the windows at ``starts``."""
    edges = np.zeros(len(words) + window + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[: len(words)]) == 0)]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document of ``docs`` (doc_id, text).

    A word goes if a window over it also starts in a document with a smaller
    doc_id; windows are judged on the texts as given, and overlapping windows
    merge into one removed stretch.  ``kept_text`` joins the remaining words by
    single spaces.  Null, empty and short texts lose nothing.  Rows that share
    a doc_id are taken as copies of one document and don't count as repeats of
    each other; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    seen = written(anchors(docs, window), "anchors")
    shared = join_spread(seen, repeated(seen, "anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    shared = written(shared, "shared-anchors")

    windows = written(shared_windows(docs.join(shared.hint("shuffle_merge"), "doc_id", "left"), window), "windows")
    removed = join_spread(windows, repeated(windows, "hash"), "hash").where("doc_id > first")
    removed = removed.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n in range(batch.num_rows):
                words, starts = (batch.column(1)[n].as_py() or "").encode().split(), batch.column(2)[n].values
                kept = words if starts is None else kept_words(words, starts.to_numpy().astype(np.int64), window)
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_text"]
                )

    found = docs.join(removed.hint("shuffle_merge"), "doc_id", "left")
    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")

"""Near-duplicate documents by SimHash fingerprints, found through a table of
distances to reference fingerprints.

Every fingerprint is described by its Hamming distances to fixed references.
Two fingerprints d bits apart differ by at most d in every such coordinate, so
a coordinate difference above the limit rules a pair out before the pair's own
distance is taken.

Distances to whole random references all lie close to 32 and cannot steer a
search by themselves.  So each base reference also comes with partners that
are inverted in one field of the fingerprint: half the difference of the two
distances is the distance inside that field.  Fingerprints at most d bits apart
agree in all but d fields, hence in all coordinates of some combination of the
others, and those coordinates are the search keys: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import components, text_rows, written

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fields left over for the search key once MAX_BITS of them may differ.
KEY_FIELDS = 2
BASE_REFERENCES = 8
# Fingerprints compared with each other in one step; larger groups are cut up.
GROUP_ROWS = 4096


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, lower-cased in A-Z only.

    A text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_rows(batches):
            fps = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


class DistanceTable:
    """Hamming distances to the references, for fingerprints linked up to ``max_bits`` bits."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        edges = np.linspace(0, 64, max_bits + KEY_FIELDS + 1).round().astype(int)
        self.masks = np.array([sum(1 << int(b) for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])], np.uint64)
        self.base = np.array([xxhash.xxh64_intdigest(b"reference", i) for i in range(BASE_REFERENCES)], np.uint64)
        self.inverted = self.base[None, :] ^ self.masks[:, None]

    def distances(self, fps: np.ndarray) -> np.ndarray:
        """One row per fingerprint, one column per base reference."""
        return np.bitwise_count(fps[:, None] ^ self.base).astype(np.int8)

    def keys(self, fps: np.ndarray) -> np.ndarray:
        """One row per fingerprint, one search key per combination of fields."""
        whole = self.distances(fps)
        inside = []
        for mask, partners in zip(self.masks, self.inverted):
            other = np.bitwise_count(fps[:, None] ^ partners).astype(np.int8)
            field = ((whole - other + np.int8(np.bitwise_count(mask))) // 2).astype(np.uint64)
            inside.append((field << (4 * np.arange(BASE_REFERENCES, dtype=np.uint64))).sum(axis=1, dtype=np.uint64))
        pairs = combinations(inside, KEY_FIELDS)
        return np.stack([a | (b << np.uint64(32)) for a, b in pairs], axis=1).view(np.int64)

    def forest(self, fps: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect ``fps`` exactly as all pairs within ``max_bits`` would."""
        links, table, left = [], self.distances(fps), np.arange(len(fps))
        while len(left) > 1:
            reached = [int(left[0])]
            left = left[1:]
            while reached and len(left):
                at = reached.pop()
                near = left[np.abs(table[left] - table[at]).max(axis=1) <= self.max_bits]
                near = near[np.bitwise_count(fps[near] ^ fps[at]) <= self.max_bits]
                if len(near):
                    links += [(at, int(x)) for x in near]
                    reached += near.tolist()
                    left = np.setdiff1d(left, near, assume_unique=True)
        return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``fp``."""
    table = DistanceTable(max_bits)

    def search_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy()
            keys = table.keys(fps.view(np.uint64))
            for n in range(keys.shape[1]):
                part = np.full(len(fps), n, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(np.ascontiguousarray(keys[:, n])), pa.array(fps)], ["fields", "key", "fp"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for group in batch.column(0):
                fps = group.values.to_numpy()
                for x, y in table.forest(fps.view(np.uint64)):
                    a.append(fps[x])
                    b.append(fps[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keyed = distinct.select("fp").mapInArrow(search_keys, "fields int, key long, fp long")
    shared = keyed.groupBy("fields", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
    # A group of many fingerprints is dealt into parts, and each two parts meet in a step of their own.
    met = (
        keyed.join(shared, ["fields", "key"])
        .withColumn("part", F.pmod(F.xxhash64("fp"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .groupBy("fields", "key", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    return met.select("fps").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Null and empty texts have fingerprint 0 and link
    like any other.  Repeated rows come back as often as they came; other
    columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(firsts, max_bits)).withColumnRenamed("node", "fp")
    firsts = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = firsts.join(smallest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )

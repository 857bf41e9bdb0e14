"""Exact token counts of documents, with each distinct pre-token encoded once.

Corpus-wide counts of pre-tokens come first.  Those that make up at least one
in COMMON_SHARE of all occurrences, of which there can't be more than
COMMON_SHARE, go to every task as a lookup table; a document's frequencies of
all others meet their piece counts in a join.  No token ids are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_rows, written
from tidemark.llm.pieces import load, pre_tokens

COMMON_SHARE = 1 << 20
TOKEN_LIMIT = 4096


def vocabulary(docs: DataFrame) -> DataFrame:
    """(pre_token, n) over all texts of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for _, texts in text_rows(batches):
            for text in texts:
                seen.update(pre_tokens(text))
            if len(seen) > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values())], ["pre_token", "n"])
                seen.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["pre_token", "n"]
        )

    return docs.mapInArrow(run, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, model: bytes) -> DataFrame:
    """(pre_token, n, pieces): how many pieces the model cuts each pre-token into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load(model)
        # Behind a new line, a word gets no extra space: less the space before the line and the line itself.
        for batch in batches:
            lines = ["\n" + w for w in batch.column(0).to_pylist()]
            pieces = pa.array([len(ids) - 2 for ids in processor.encode(lines, num_threads=1)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["pre_token", "n", "pieces"])

    return words.mapInArrow(run, "pre_token string, n long, pieces int")


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT, common_share: int = COMMON_SHARE) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per document of ``docs`` (doc_id, text).

    ``n_tokens`` is what the SentencePiece ``model`` gives for the whole text,
    without begin and end tokens; ``over_limit`` says that it is above
    ``limit``.  Null and empty texts have no bytes and no tokens.  Rows that
    share a doc_id count as one document, their figures added up; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    words = written(piece_counts(vocabulary(docs), model), "piece-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * common_share >= total
    table = words.where(is_common).select("pre_token", "pieces").toArrow()
    common = docs.sparkSession.sparkContext.broadcast(
        dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with its bytes and common pieces, and one per other pre-token in it."""
        pieces = common.value
        for ids, texts in text_rows(batches):
            rows = []
            for doc_id, text in zip(ids, texts):
                known, rare = 0, []
                for word, n in Counter(pre_tokens(text)).items():
                    if word in pieces:
                        known += n * pieces[word]
                    else:
                        rare.append((doc_id, word, n, 0))
                rows.append((doc_id, None, known, len(text.encode())))
                rows += rare
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["doc_id", "pre_token", "n", "n_bytes"]
            )

    found = docs.mapInArrow(frequencies, "doc_id long, pre_token string, n long, n_bytes long")
    rare = words.where(~is_common).select("pre_token", "pieces")
    return (
        found.join(rare, "pre_token", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )

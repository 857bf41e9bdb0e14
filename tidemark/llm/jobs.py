"""Corpus jobs: functions of (spark, folder) over the stored tables.

Each applies one operator with its production settings to a whole table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chat, embedding_dedup, filter_audit, hard_negatives, line_dedup, mixing, perplexity, pii
from tidemark.llm import sentence_pieces, sharding, simhash
from tidemark.llm import substring_dedup, token_counts
from tidemark.llm.common import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, by default the 32k BPE model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.train(docs))

    def places(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    found = found.withColumn("base", F.expr("filter(spans, s -> s.by_pattern)"))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in pii.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(places("base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(places("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), piece_model())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the formatted text of each conversation in ``turns`` (conv_id, turn, role, text)."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = chat.read_turns(row["formatted"])
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(chat.masked_texts(row["formatted"], [tuple(s.values()) for s in row["loss_spans"]]))
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss)]
                rows.append((row["conv_id"], len(turns), digests[0], len(loss), digests[1], len(row["formatted"])))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = ", ".join(f"{n} {'string' if 'sha256' in n else 'long'}" for n in names)
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one document at most."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return perplexity.judge(docs, perplexity.fit(docs))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encoded_documents(read_table(spark, folder, "documents"), piece_model())


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, token_ids, n_tokens, text_sha256) with the digest taken from the decoded ids."""
    decoded = sentence_pieces.encode(docs, model, decoded=True)
    return decoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that earlier documents already hold, and a digest of what remains of every document."""
    found = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), mixing.repeating_weights(*SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 100th embedding.

    Vectors are cut to whole numbers, so that scores are exact.  Every seventh
    vector takes the next label first: neighbours with another label are what
    makes negatives hard.
    """
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return hard_negatives.mine(rows.select("vec_id", moved.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, for each source."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that many documents share, and a digest of what remains of every document."""
    found = line_dedup.drop_frequent_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

"""From raw documents to token ids: filter, drop near copies, mask personal data, mix sources, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  A null text
counts as empty: it fails the quality rules, and stages called on their own keep
it as it is.  Repeated rows are one document from the second stage on, a null
source or language is one of its own, further columns stay, and an empty table
gives an empty table.  ``run`` writes every stage's rows as Parquet under the shared checkpoint folder and
reads them back as the next one's input, so a stage is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs, mixing, perplexity, pii, simhash
from tidemark.llm.common import read_table, written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = perplexity.judge(docs, perplexity.fit(docs)).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near-duplicate documents, the one with the smallest doc_id."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; n_chars follows the text if there is such a column."""
    masked = pii.redact(docs, pii.train(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs, mixing.repeating_weights(*jobs.SOURCE_WEIGHTS))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    return jobs.encoded_documents(docs, jobs.piece_model())


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the training mix made from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

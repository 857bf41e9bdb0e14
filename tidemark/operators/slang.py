"""Valences for slang that the lexicon lacks, taken from the lexicon word that the forum uses most alike.

A token is described by the words around it, each weighing the more the less
chance explains their meeting.  The words are hashed to a fixed number of
places, so that vectors are short however many words there are, and every token
gets one from its first use on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.comments import body_tokens
from tidemark.operators.joins import join_spread
from tidemark.settings import spread_input
from tidemark.sources.files import stored

# Tasks carry this module's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words on either side that describe a token.
REACH = 4
VECTOR_SIZE = 1024
# Lexicon words compared with all tokens at once, and tokens of one step.
WORDS_AT_ONCE = 10_000
TOKENS_AT_ONCE = 256


def neighbours(raw: DataFrame, reach: int) -> DataFrame:
    """(token, near, n): how often each word stands within ``reach`` words of each token."""
    rows = spread_input(raw.where(F.col("body").isNotNull())).select(body_tokens(F.col("body")).alias("tokens"))
    met = []
    for gap in range(1, reach + 1):
        others = F.greatest(F.size("tokens") - gap, F.lit(0))
        met.append(F.arrays_zip(F.slice("tokens", 1, others), F.slice("tokens", gap + 1, others)))
    pairs = rows.select(F.inline(F.concat(*met)).alias("a", "b"))
    # Each meeting is counted once, whichever word comes first, and then holds for both words.
    counts = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n"))
    one, other = F.struct(F.col("a").alias("token"), F.col("b").alias("near")), F.struct(F.col("b").alias("token"), F.col("a").alias("near"))
    same = F.col("a") == F.col("b")
    both = counts.select(F.explode(F.when(same, F.array(one)).otherwise(F.array(one, other))).alias("pair"), F.when(same, F.col("n") * 2).otherwise(F.col("n")).alias("n"))
    return both.select("pair.token", "pair.near", "n")


def token_vectors(raw: DataFrame, reach: int = REACH, size: int = VECTOR_SIZE) -> DataFrame:
    """(token, places, weights): a sparse vector of length 1 for each token in ``raw`` (body) that has a neighbour."""
    met = stored(neighbours(raw, reach), "neighbours")
    total = float(met.agg(F.sum("n")).first()[0] or 1)
    counted = met.withColumnRenamed("n", "met")
    for word, name in (("token", "of_token"), ("near", "of_near")):
        uses = met.groupBy(word).agg(F.sum("n").alias(name), F.count("*").alias("n"))
        counted = stored(join_spread(counted, stored(uses, "word-uses"), word), "neighbours")
    surprise = F.log(F.col("met") * total / (F.col("of_token").cast("double") * F.col("of_near")))
    spot = F.xxhash64("near")
    sign = F.when(F.shiftrightunsigned(spot, 63) == 1, -1.0).otherwise(1.0)
    summed = (
        counted.where(surprise > 0)
        .groupBy("token", F.pmod(spot, F.lit(size)).cast("int").alias("place"))
        .agg(F.sum(surprise * sign).alias("weight"))
    )
    vectors = summed.groupBy("token").agg(F.array_sort(F.collect_list(F.struct("place", "weight"))).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x["weight"] * x["weight"]))
    vectors = vectors.withColumn("length", length).where("length > 0")
    return vectors.select("token", F.col("v.place").alias("places"), F.transform("v.weight", lambda w: w / F.col("length")).alias("weights"))


def dense(places: pa.ListArray, weights: pa.ListArray, size: int) -> np.ndarray:
    lengths = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), size), np.float32)
    rows[np.repeat(np.arange(len(lengths)), lengths), places.flatten().to_numpy()] = weights.flatten().to_numpy()
    return rows


def most_alike(tokens: DataFrame, words: pa.Table, size: int) -> DataFrame:
    """(token, neighbour, similarity, valence): of ``words`` (token, valence, places, weights) the one nearest to each token."""
    matrix = dense(*(words.column(c).combine_chunks() for c in ("places", "weights")), size)
    shared = tokens.sparkSession.sparkContext.broadcast((words.column("token").to_pylist(), words.column("valence").to_pylist(), matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, valences, known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, TOKENS_AT_ONCE):
                part = batch.slice(start, TOKENS_AT_ONCE)
                cosines = dense(part.column(1), part.column(2), size) @ known.T
                best = cosines.argmax(axis=1)
                near = np.clip(cosines[np.arange(len(best)), best].astype(float), -1, 1)
                columns = [part.column(0), pa.array([names[i] for i in best]), pa.array(near), pa.array([valences[i] for i in best])]
                yield pa.RecordBatch.from_arrays(columns, ["token", "neighbour", "similarity", "valence"])

    return tokens.select("token", "places", "weights").mapInArrow(run, "token string, neighbour string, similarity double, valence double")


def slang_valences(slang: DataFrame, vectors: DataFrame, lexicon: DataFrame, size: int = VECTOR_SIZE, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """(token, neighbour, similarity, valence) of each token in ``slang`` (token).

    ``vectors`` comes from ``token_vectors``, and ``lexicon`` has the token and
    valence of the words that the forum uses.  Every lexicon word is compared, block by
    block, so the neighbour given is the nearest there is.  A token that always
    stands alone is as near to one word as to another: its similarity is 0.  Without
    lexicon words all three are null.
    """
    tokens = stored(slang.join(vectors, "token", "left"), "slang-vectors")
    words = stored(lexicon.join(vectors, "token", "left"), "lexicon-vectors")
    blocks = -(-words.count() // words_at_once)
    best = None
    for n in range(blocks):
        block = words.where(F.pmod(F.xxhash64("token"), F.lit(blocks)) == n).orderBy("token").toArrow()
        if block.num_rows:
            found = most_alike(tokens, block, size)
            best = found if best is None else best.unionByName(found)
    if best is None:
        return tokens.selectExpr("token", "string(null) AS neighbour", "double(null) AS similarity", "double(null) AS valence")
    if blocks == 1:
        return best
    nearest: Column = F.max_by(F.struct("neighbour", "similarity", "valence"), "similarity")
    return best.groupBy("token").agg(nearest.alias("best")).select("token", "best.*")

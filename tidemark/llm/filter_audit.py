"""How five document filters interact: what each removes in every order, and its fair share.

Removing documents is a game of the filters: a coalition's worth is the number
of documents that at least one of its filters rejects.  Only how many documents
fail which filters matters, so the texts are reduced to at most 32 rows for
each part of the corpus.  The potential of a coalition follows from those of the
coalitions with one filter less.  A filter's Shapley value is the potential of
all filters minus that of all others; what a filter removes at a step is
the difference between two coalitions.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written

FILTERS = "ABCDE"
ALL = 2 ** len(FILTERS) - 1
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS = 200
WHITE_SPACE = " \t\n\x0b\f\r"


def text_failures(text: Column) -> Column:
    """The filters A to D that reject a text, as bits of an int.

    A: under MIN_WORDS words.  B: fewer than half the words are distinct.
    C: over 2% of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    failed = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, documents, good, toxic): documents of each part by the filters that reject them.

    Filter E rejects every copy of a text but the one with the smallest doc_id.
    Copies fail the same other filters, so all documents are first counted as
    rejected by E, and one row for each distinct text moves its first document
    back.  No group of copies is ever joined or collected.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures(text).alias("fails"),
        F.sha2(text.cast("binary"), 256).alias("content"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = written(rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    first = rows.groupBy("content").agg(F.min(F.struct("doc_id", "part", "fails", "good", "toxic")).alias("first")).select("first.*")

    def counted(found: DataFrame, fails: Column, sign: int) -> DataFrame:
        sums = [F.sum(F.lit(sign) * F.col(c)).alias(c) for c in ("documents", "good", "toxic")]
        return found.withColumn("documents", F.lit(1)).groupBy("part", fails.alias("fails")).agg(*sums)

    repeated = F.col("fails").bitwiseOR(REPEATED)
    moves = counted(rows, repeated, 1).unionByName(counted(first, repeated, -1)).unionByName(counted(first, F.col("fails"), 1))
    return moves.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def coalitions(counts: DataFrame) -> DataFrame:
    """Per part: all documents, and for each of the 32 sets of filters what it removes and its potential.

    A set is the number whose bits are its filters, and its place in the arrays.
    Potentials are multiplied by the factorial of the set's size, so that they
    stay whole numbers.
    """
    removed = """transform(sequence(0, {all}), s -> aggregate(groups, 0L,
        (sum, g) -> sum + if((g.fails & s) != 0, g.{measure}, 0L)))"""
    smaller = " + ".join(f"if((s & {1 << n}) != 0, known[s - {1 << n}], 0L)" for n in range(len(FILTERS)))
    potential = f"""aggregate(sequence(1, {ALL}), array(0L),
        (known, s) -> array_append(known, factorial(bit_count(s) - 1) * removed[s] + {smaller}))"""
    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("all_documents"), F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("groups")
    )
    measures = {"removed": "documents", "good_removed": "good", "toxic_removed": "toxic"}
    worth = [F.expr(removed.format(all=ALL, measure=m)).alias(name) for name, m in measures.items()]
    return parts.select("part", "all_documents", *worth).withColumn("potential", F.expr(potential))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for every part of ``docs`` (doc_id, text, source).

    A part is a source; null and empty are the same one.  Counts are
    documents of the part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (the filter rejects them, but they had gone before),
    ``unique_fails`` (only this filter rejects them), ``good_lost`` and
    ``toxic_lost`` (removed by the step, with quality 1 or toxic 1 in ``labels``),
    and ``shapley``, the filter's removals summed over all orders.

    A null text is empty.  Documents without a label count as neither good nor
    toxic, and repeated labels as either if one of them says so.  Of copies
    that share even the doc_id one passes filter E; a null doc_id comes
    first.  An empty table gives no rows, and other columns are ignored.
    """
    steps = []  # (order, step, the set of filters before it, the step's filter)
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[n] for n in order), 0
        for step, n in enumerate(order, 1):
            steps.append(f"struct('{name}', {step}, {before}, {1 << n})")
            before |= 1 << n
    parts = coalitions(failure_counts(docs, labels))
    rows = parts.selectExpr("*", f"inline(array({', '.join(steps)})) AS (filter_order, step, before, own)")
    gone = "{0}[before | own] - {0}[before]"
    return rows.selectExpr(
        "part", "filter_order", "step",
        "all_documents - removed[before | own] AS kept",
        f"{gone.format('removed')} AS removed",
        f"removed[own] - ({gone.format('removed')}) AS redundant",
        f"removed[{ALL}] - removed[{ALL} & ~own] AS unique_fails",
        f"{gone.format('good_removed')} AS good_lost",
        f"{gone.format('toxic_removed')} AS toxic_lost",
        f"potential[{ALL}] - {len(FILTERS)} * potential[{ALL} & ~own] AS shapley",
    )

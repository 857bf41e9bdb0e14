"""Quality rules for documents, with a character n-gram model of each language.

The model is a modified Kneser-Ney one.  Spark counts the distinct words of
every language over all documents and from them the n-grams inside words.  A
task looks the frequent ones up in sorted arrays of hashes; words that hold
others meet their n-grams in a join, so the model may outgrow any machine.
Documents whose perplexity lies
far above or below what is usual in their language are rejected: noise and words
full of symbols above, the short cells of tables and endless repetition below.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ROWS_AT_ONCE, written
from tidemark.operators.joins import FREQUENT_SHARE
from tidemark.settings import broadcast_if_small

ORDER = 4
START, END = "\x02", "\x03"
# N-grams that are broadcast at most, the frequent ones if there are more; others are joined.
BROADCAST_GRAMS = 1 << 21
MIN_WORDS = 50
# Limits around a language's medians, in median absolute deviations: of the log perplexity per word below
# and above, and per character above.  Half of the labelled documents set them, the other half tests them.
WORD_BELOW, WORD_ABOVE, CHARACTER_ABOVE = 4.0, 10.0, 8.0
# The least deviations that limits are drawn from, over half of what prose shows: a language may have only a few texts.
LEAST_SPREAD = {"word": 0.1, "character": 0.01}
# Copied texts whose first documents are broadcast at most; more are joined.
BROADCAST_COPIES = 1_000_000
# Characters whose n-grams are held at once: a text of encoded data may be a single word of many millions.
CHARACTERS_AT_ONCE = 1 << 18
# Characters of the different words that a task remembers.
REMEMBERED = 1 << 22
SYMBOLS = b"#*$%&|<>"
UNKNOWN_CHARACTER = 1e-4
# Languages whose figures are broadcast at most; a hot one would otherwise meet all its documents in one task.
BROADCAST_LANGUAGES = 100_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(language: str, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, place, word) in blocks: a row for each character of ``words`` and their start and end marks.

    Column n of ``hashes`` is the n-gram that ends there, 0 if it would begin
    before the word does; column 0 stands for the empty context.  A block that
    begins inside a word repeats the row before it with place 0, as a context.
    """
    lengths = np.array([len(w) + 2 for w in words])
    codes = np.frombuffer("".join([START + w + END for w in words]).encode("utf-32-le"), np.uint32)
    starts, seed = np.cumsum(lengths) - lengths, xxhash.xxh64_intdigest(language.encode())
    for begin in range(0, len(codes), CHARACTERS_AT_ONCE):
        row = np.arange(max(0, begin - ORDER), min(len(codes), begin + CHARACTERS_AT_ONCE))
        code, word = codes[row].astype(np.uint64), np.searchsorted(starts, row, "right") - 1
        place = row - starts[word]
        hashes = np.zeros((len(row), ORDER + 1), np.uint64)
        gram = np.full(len(row), seed, np.uint64)
        hashes[:, 0] = gram
        for n in range(ORDER):
            gram = (gram ^ (np.roll(code, n) + np.uint64(1))) * MULTIPLIER
            gram ^= gram >> np.uint64(29)
            hashes[:, n + 1] = np.where(place >= n, gram, 0)
        context = slice(ORDER - 1 if begin else 0, None)
        place[context][:1] = 0
        yield hashes[context], place[context], word[context]


def different_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, lang) of ``docs``, each text of a language only where its smallest doc_id has it.

    Texts that make up a good part of all rows are thinned out where they are, before the others are joined.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    docs = docs.withColumn("copy", F.xxhash64("lang", "text"))
    copies = docs.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(copies, "copies")
    frequent = F.col("n") * FREQUENT_SHARE >= (copies.agg(F.sum("n")).first()[0] or 0)
    for some in (F.broadcast(copies.where(frequent)), broadcast_if_small(copies.where(~frequent), BROADCAST_COPIES)):
        docs = docs.join(some.drop("n"), "copy", "left").where("first IS NULL OR doc_id = first").drop("first")
    return docs.drop("copy")


def count_words(docs: DataFrame) -> DataFrame:
    """(language, word, n) over all texts of ``docs`` (doc_id, text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            rows = [(language, w, n) for language, words in seen.items() for w, n in words.items()]
            seen.clear()
            kinds = (pa.string(), pa.string(), pa.int64())
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], ["language", "word", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for text, language in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = (text or "").encode().split()
                    seen.setdefault(language or "", Counter()).update(words)
                    if len(text or "") > REMEMBERED:
                        yield counted()
                if sum(map(len, seen.values())) > 200_000:
                    yield counted()
        yield counted()

    words = docs.mapInArrow(run, "language string, word string, n long")
    return words.groupBy("language", "word").agg(F.sum("n").alias("n"))


def count_grams(words: DataFrame) -> DataFrame:
    """(language, length, gram, context, suffix, is_whole, n): how often each n-gram occurs.

    ``context`` is the gram without its last character, ``suffix`` without its first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            all_words, counts = np.array(batch.column(1).to_pylist(), object), batch.column(2).to_numpy()
            for language in dict.fromkeys(languages.tolist()):
                mine = np.flatnonzero(languages == language)
                for hashes, place, word in gram_hashes(language, all_words[mine].tolist()):
                    n = counts[mine][word]
                    for length in range(1, ORDER + 1):
                        at = np.flatnonzero(place >= max(1, length - 1))
                        gram, first, back = np.unique(hashes[at, length], return_index=True, return_inverse=True)
                        first, total = at[first], np.bincount(back, weights=n[at], minlength=len(gram)).astype(np.int64)
                        ids = (gram, hashes[first - 1, length - 1], hashes[first, length - 1])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([language] * len(gram), pa.string()),
                                pa.array(np.full(len(gram), length, np.int32)),
                                *[pa.array(x.view(np.int64)) for x in ids],
                                pa.array(place[first] == length - 1),
                                pa.array(total),
                            ],
                            ["language", "length", "gram", "context", "suffix", "is_whole", "n"],
                        )

    schema = "language string, length int, gram long, context long, suffix long, is_whole boolean, n long"
    grams = words.mapInArrow(run, schema)
    return grams.groupBy("language", "length", "gram", "context", "suffix", "is_whole").agg(F.sum("n").alias("n"))


def kneser_ney(grams: DataFrame) -> DataFrame:
    """(gram, own, backoff, n): a gram's discounted share in its context, and what its followers leave to shorter grams.

    The longest grams, and those at a word's start, weigh by occurrences;
    others by how many different characters precede them.
    """
    grams = written(grams, "counts")
    preceded = grams.where("length > 1").groupBy(F.col("suffix").alias("gram")).agg(F.count("*").alias("kinds"))
    by_use = F.when(F.col("is_whole") | (F.col("length") == ORDER), F.col("n")).otherwise(F.coalesce("kinds", F.lit(1)))
    weighed = written(grams.join(preceded, "gram", "left").withColumn("weight", by_use).drop("suffix", "kinds"), "grams")

    # Discounts from the numbers of grams that weigh one to four; a language too small for them gets fixed ones.
    seen = [F.count(F.when(F.col("weight") == i, 1)).alias(f"n{i}") for i in (1, 2, 3, 4)]
    y = F.expr("try_divide(n1, n1 + 2 * n2)")
    discounts = weighed.groupBy("language", "length").agg(*seen)
    for i in (1, 2, 3):
        d = i - (i + 1) * y * F.expr(f"try_divide(n{i + 1}, n{i})")
        discounts = discounts.withColumn(f"d{i}", F.coalesce(F.when((d > 0) & (d < i), d), F.lit(0.5 * i)))
    less = F.when(F.col("weight") == 1, F.col("d1")).when(F.col("weight") == 2, F.col("d2")).otherwise(F.col("d3"))
    cut = weighed.join(discounts, ["language", "length"]).withColumn("less", less)
    contexts = cut.groupBy("context").agg(
        F.sum("weight").alias("all"), (F.sum("less") / F.sum("weight")).alias("left"), F.sum("n").alias("n")
    )
    share = (F.col("weight") - F.col("less")) / F.col("all")
    own = cut.join(contexts.drop("n"), "context").select("gram", share.alias("own"), F.lit(None).alias("backoff"), "n")
    backoff = contexts.select(F.col("context").alias("gram"), F.lit(None).alias("own"), F.col("left").alias("backoff"), "n")
    return own.unionByName(backoff).groupBy("gram").agg(
        F.coalesce(F.max("own"), F.lit(0.0)).alias("own"),
        F.coalesce(F.max("backoff"), F.lit(1.0)).alias("backoff"),
        F.max("n").alias("n"),
    )


class LanguageModel:
    """N-grams as sorted hashes with their shares and backoff weights; ``rare`` is a table of those not in the arrays."""

    def __init__(self, grams: np.ndarray, own: np.ndarray, backoff: np.ndarray, rare: DataFrame | None = None):
        self.arrays = self.grams, self.own, self.backoff = grams, own, backoff
        self.rare = rare
        # Where the hashes with the same leading bits begin: about one each, so a search takes a step or two.
        bits = len(grams).bit_length()
        self.unused_bits = np.uint64(64 - bits)
        leading = np.arange(1 << bits, dtype=np.uint64) << self.unused_bits
        self.begin = np.searchsorted(grams[:-1], leading).astype(np.int32)

    @classmethod
    def of(cls, grams: np.ndarray, own: np.ndarray, backoff: np.ndarray, rare: DataFrame | None = None) -> LanguageModel:
        """The entry at the end is what every unknown gram gets; no hash is larger."""
        order = np.argsort(grams)
        return cls(np.append(grams[order], ~np.uint64(0)), np.append(own[order], 0.0), np.append(backoff[order], 1.0), rare)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each gram stands in the arrays, -1 if it doesn't."""
        wanted = hashes.ravel()
        at = self.begin[(wanted >> self.unused_bits).astype(np.int64)]
        behind = np.flatnonzero(self.grams[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.grams[at[behind]] < wanted[behind]]
        return np.where(self.grams[at] == wanted, at, -1).reshape(hashes.shape)

    def log_probabilities(self, language: str, words: list[str]) -> np.ndarray:
        """Natural log probability of each word, its end included, by the grams in the arrays."""
        return self.look_up(language, words)[0]

    def look_up(
        self, language: str, words: list[str], more: LanguageModel | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log probabilities, and (word, gram) for each gram that the arrays lack; ``more`` is asked for those."""
        logs, words_lacking, grams_lacking = np.zeros(len(words)), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for hashes, place, word in gram_hashes(language, words):
            at = self.places(hashes)
            own, backoff = self.own[at], self.backoff[at]
            lacking = np.nonzero((at < 0) & (hashes != 0))
            if more:
                found = more.places(hashes[lacking])
                own[lacking], backoff[lacking] = more.own[found], more.backoff[found]
            chance = np.full(len(place), UNKNOWN_CHARACTER)
            for n in range(1, ORDER + 1):
                longer = own[:, n] + np.roll(backoff[:, n - 1], 1) * chance
                chance = np.where(place >= max(1, n - 1), longer, chance)
            logs += np.bincount(word, weights=np.where(place > 0, np.log(chance), 0), minlength=len(words))
            missed, grams = word[lacking[0]], hashes[lacking]
            if word[0] == word[-1]:  # inside one long word, whose grams repeat
                grams = np.unique(grams)
                missed = missed[: len(grams)]
            words_lacking.append(missed)
            grams_lacking.append(grams)
        return logs, np.concatenate(words_lacking), np.concatenate(grams_lacking)


def fit(docs: DataFrame, broadcast_grams: int = BROADCAST_GRAMS) -> LanguageModel:
    """The model of all texts of ``docs`` (doc_id, text, lang)."""
    words = written(count_words(different_texts(docs)), "words")
    grams = written(kneser_ney(count_grams(words)), "model")
    # Each character ends one gram of each length, the empty one included; so no more than the bound are frequent.
    total = words.agg(F.sum(F.col("n") * (F.char_length("word") + 1))).first()[0] or 0
    least = 0 if grams.count() <= broadcast_grams else total * (ORDER + 1) / broadcast_grams
    frequent = F.col("n") >= least
    table = grams.where(frequent).toArrow()
    hashes, own, backoff = (table.column(c).to_numpy() for c in ("gram", "own", "backoff"))
    rare = grams.where(~frequent).drop("n")
    return LanguageModel.of(hashes.view(np.uint64), own, backoff, None if rare.isEmpty() else rare)


def text_figures(data: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """(word_chars, n_symbols, n_dup_lines, n_repeat_words) of a UTF-8 text."""
    joined = b"".join(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen = Counter(triples)
        marks = np.zeros(len(words), bool)
        starts = np.flatnonzero([seen[t] > 1 for t in triples])
        for n in range(3):
            marks[starts + n] = True
        repeated = int(marks.sum())
    return len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The figures of each document of ``docs`` (doc_id, text, lang), and its log perplexity per character.

    Words with n-grams outside the broadcast arrays are set aside as ``open``
    and scored once each, together with the rare n-grams they hold.
    """
    shared, has_rare = docs.sparkSession.sparkContext.broadcast(model.arrays), model.rare is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, float]] = {}
        held = 0
        model = LanguageModel(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(at, ROWS_AT_ONCE), []
                texts = [(t or "").encode() for t in part.column(1).to_pylist()]
                languages = [x or "" for x in part.column(2).to_pylist()]
                split = [t.split() for t in texts]
                if held > REMEMBERED:
                    known.clear()
                    held = 0
                for language in set(languages):
                    scored = known.setdefault(language, {})
                    new = list({w for words, x in zip(split, languages) if x == language for w in words} - scored.keys())
                    for n in range(0, len(new), 20_000):
                        some = new[n : n + 20_000]
                        logs, lacking, _ = model.look_up(language, [w.decode() for w in some])
                        if has_rare:
                            logs[lacking] = np.nan
                        scored.update(zip(some, logs.tolist()))
                        held += sum(map(len, some))
                for data, words, language in zip(texts, split, languages):
                    figures = text_figures(data, words)
                    scored = known[language]
                    logs, still_open = [scored[w] for w in words], []
                    total = sum(logs)
                    if total != total:
                        still_open = [w for w, x in zip(words, logs) if x != x]
                        total = sum([x for x in logs if x == x])
                    rows.append((language, len(words), *figures, total, still_open))
                kinds = (pa.string(), *[pa.int64()] * 5, pa.float64(), pa.list_(pa.string()))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    names = ["doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "logs", "open"]
    schema = "doc_id long, language string, " + ", ".join(f"{n} long" for n in names[2:7]) + ", logs double, open array<string>"
    figures = docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(run, schema)
    if has_rare:
        figures = written(figures.withColumn("row", F.monotonically_increasing_id()), "figures")
        opened = figures.select("row", "language", F.explode("open").alias("word"))
        closed = rare_words(opened.select("language", "word").distinct(), model.rare, shared)
        more = opened.join(closed, ["language", "word"]).groupBy("row").agg(F.sum("log").alias("more"))
        figures = figures.drop("open").join(more, "row", "left").withColumn("logs", F.col("logs") + F.coalesce("more", F.lit(0.0)))
    return figures.select(*names[:7], F.try_divide(-F.col("logs"), F.col("word_chars") + F.col("n_words")).alias("log_perplexity"))


def rare_words(words: DataFrame, rare: DataFrame, shared: Broadcast) -> DataFrame:
    """(language, word, log) of distinct ``words`` (language, word): log probabilities by the ``shared`` arrays and ``rare``."""

    def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[str]]]:
        languages, texts = np.array(batch.column(0).to_pylist(), object), np.array(batch.column(1).to_pylist(), object)
        for language in dict.fromkeys(languages.tolist()):
            mine = np.flatnonzero(languages == language)
            yield language, mine, texts[mine].tolist()

    def lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            for language, mine, texts in by_language(batch):
                _, word, gram = model.look_up(language, texts)
                rows = batch.take(pa.array(mine[word]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(gram.view(np.int64))], ["language", "word", "gram"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            found = batch.column(2).flatten()
            gram, first = np.unique(found.field("gram").to_numpy().view(np.uint64), return_index=True)
            more = LanguageModel.of(gram, *[found.field(c).to_numpy()[first] for c in ("own", "backoff")])
            for language, mine, texts in by_language(batch):
                logs = pa.array(model.look_up(language, texts, more)[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(texts), pa.string()), pa.array(texts, pa.string()), logs], ["language", "word", "log"]
                )

    entry = F.struct("gram", F.coalesce("own", F.lit(0.0)).alias("own"), F.coalesce("backoff", F.lit(1.0)).alias("backoff"))
    grams = words.mapInArrow(lacking, "language string, word string, gram long").join(rare, "gram", "left")
    return grams.groupBy("language", "word").agg(F.collect_list(entry).alias("grams")).mapInArrow(
        scored, "language string, word string, log double"
    )


def judge(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The figures of ``score`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than half of them in
    repeated three-word windows.  Others are kept if their log perplexity lies
    within the limits of their language, which follow from the medians and
    median absolute deviations of all different texts that passed the base
    rules, so copies of one text don't narrow them.
    Symbols attached to words raise the perplexity per word, separators between
    them lower it.  Null and empty texts have no words and fail.  A null
    language is one of its own.  Repeated rows are judged alike; other columns
    are ignored.
    """
    scored = score(docs, model)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = written(scored.withColumn("base_failed", failed), "scores")
    per_character = F.col("log_perplexity")
    per_word = per_character * (1 + F.try_divide("word_chars", "n_words"))
    usual = usual_values(scored.where("NOT base_failed"), {"character": per_character, "word": per_word})
    within = per_word.between(
        F.col("word_median") - WORD_BELOW * F.col("word_spread"), F.col("word_median") + WORD_ABOVE * F.col("word_spread")
    ) & (per_character <= F.col("character_median") + CHARACTER_ABOVE * F.col("character_spread"))
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return scored.join(usual, "language", "left").withColumn("kept", kept).drop("language", *usual.columns)


def usual_values(passed: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per language of ``passed``, the median and the median absolute deviation (``spread``) of each measure.

    Copies have the same figures and count once.
    """
    figures = [c for c in passed.columns if c not in ("doc_id", "log_perplexity")]
    passed = passed.select(*figures, F.round("log_perplexity", 9).alias("log_perplexity")).distinct()
    medians = [F.percentile_approx(m, 0.5, 10_000).alias(f"{name}_median") for name, m in measures.items()]
    medians = broadcast_if_small(passed.groupBy("language").agg(*medians), BROADCAST_LANGUAGES)
    spreads = []
    for name, m in measures.items():
        spread = F.percentile_approx(F.abs(m - F.col(f"{name}_median")), 0.5, 10_000)
        spreads.append(F.greatest(spread, F.lit(LEAST_SPREAD[name])).alias(f"{name}_spread"))
    usual = passed.join(medians, "language").groupBy(*medians.columns).agg(*spreads)
    return broadcast_if_small(usual, BROADCAST_LANGUAGES)

"""Personal data in text: patterns for the plain cases, and a skip-chain
conditional random field for what they miss.

The field labels the tokens that hold a digit or an at sign; all others are
plain by definition, which cuts a document into short chains.  Neighbouring
tokens share potentials.  So do similar tokens anywhere in the document, through
one shared node for each form: a number that one passage reveals as a phone number
is found where it stands alone, in whatever way it is written there.  Loopy
message passing works out each token's label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_rows

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^ \t-\r]+")
HINT = re.compile(r"[0-9@]")

# Labelled documents that the field is fitted on, at most.
TRAINING_DOCUMENTS = 4_000
TRAINING_STEPS = 600
# The tokens that may be personal data are cut into training documents of this length.
EXCERPT_CHARS = 20_000
# Messages are passed on until none changes by more than this, or for so many rounds if they never settle.
SETTLED, MESSAGE_ROUNDS = 1e-3, 200
# Numbers are alike if they end in the same digits; shorter ones must be written alike.
FORM_DIGITS = 7
MIN_PROBABILITY = 0.8

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    double = "0246813579"
    return sum(int(double[int(d)]) if n % 2 else int(d) for n, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses; the part before each at sign is read backwards, so long words cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            found.append((start, free))
        at = text.find("@", free)
    return found


def addresses(text: str) -> list[tuple[int, int]]:
    """Runs of dotted numbers, cut into fours from the left, with all parts up to 255."""
    found = []
    for run in DOTTED.finditer(text):
        parts, at = run[0].split("."), run.start()
        for n in range(0, len(parts) - 3, 4):
            four = parts[n : n + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                found.append((at, end))
            at = end + 1
    return found


def find_patterns(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, in the order of KINDS, then of start."""
    spans = [(0, *s) for s in emails(text)] if "@" in text else []
    if not HINT.search(text):
        return spans
    spans += [(1, *s) for s in addresses(text)]
    for match in DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    if "+" in text:
        for match in DIALLED.finditer(text):
            if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
                spans.append((3, *match.span()))
    return spans


def form(word: str) -> str | None:
    """What similar tokens have in common; None for tokens too short to tell."""
    digits = "".join(c for c in word if c in "0123456789")
    if len(digits) >= FORM_DIGITS and not any(c.isalpha() for c in word):
        return digits[-FORM_DIGITS:]
    return word.lower() if len(word) > 4 else None


class Tokens:
    """The tokens of one text that may be personal data, their features and their neighbours.

    ``members`` has a row (node, token) for each token that shares its form with
    others; nodes are numbered from the last token on.
    """

    FEATURES = 25 + len(KINDS)

    def __init__(self, text: str):
        self.spans: list[tuple[int, int]] = []
        end = 0
        for hint in HINT.finditer(text):
            if hint.start() >= end:
                start = end
                for cut in " \t\n\v\f\r":
                    start = max(start, text.rfind(cut, end, hint.start()) + 1)
                end = TOKEN.match(text, hint.start()).end()
                self.spans.append((start, end))
        self.words = [text[a:b].strip("\"'.,;:!?()[]{}<>|#*$%&") for a, b in self.spans]
        self.follows = np.array([n for n, (x, y) in enumerate(zip(self.spans, self.spans[1:])) if y[0] == x[1] + 1], int)
        alike: dict[str, list[int]] = {}
        for n, word in enumerate(self.words):
            if shared := form(word):
                alike.setdefault(shared, []).append(n)
        groups = [tokens for tokens in alike.values() if len(tokens) > 1]
        self.nodes = len(self.words) + len(groups)
        members = [(node, n) for node, tokens in enumerate(groups, len(self.words)) for n in tokens]
        self.members = np.array(members, int).reshape(-1, 2)

    def features(self, found: np.ndarray) -> np.ndarray:
        """Shape of each token, and the kind that the patterns ``found`` it to be, from 1.

        A shared node has the kind found for any token of its form, or else its own
        mark.  Either weighs as much as all its tokens, so that many repeats can't outvote it.
        """
        out = np.zeros((self.nodes, self.FEATURES))
        for row, word, kind in zip(out, self.words, found):
            digits = sum(c in "0123456789" for c in word)
            letters = sum(c.isalpha() for c in word)
            row[0] = 1
            row[1 + min(digits, 17) // 2] = 1
            row[10 + min(word.count("."), 4)] = 1
            row[15:24] = [
                "@" in word, "-" in word, word[:1] == "+", letters == 0, letters > digits,
                0 < letters <= digits, len(word) > 20, digits == len(word), word.count("-") == 1 and digits == 7,
            ]
            if kind:
                row[23 + kind] = 1
        kinds = np.zeros(self.nodes, int)
        np.maximum.at(kinds, self.members[:, 0], found[self.members[:, 1]])
        shared = np.arange(len(self.words), self.nodes)
        tokens = np.bincount(self.members[:, 0], minlength=self.nodes)[shared]
        out[shared, np.where(kinds[shared] > 0, 23 + kinds[shared], self.FEATURES - 1)] = tokens
        return out


class SkipChain:
    """Potentials: token features, label pairs of neighbours, and of a token and the node of its form."""

    def __init__(self):
        labels = len(KINDS) + 1
        self.unary = np.zeros((Tokens.FEATURES, labels))
        self.chain = np.zeros((labels, labels))
        self.skip = np.zeros((labels, labels))

    def fit(self, documents: list[tuple[Tokens, np.ndarray, np.ndarray]], steps: int = TRAINING_STEPS, rate: float = 4.0) -> SkipChain:
        """Maximise the pseudo-likelihood: each label given the token and its neighbours' labels.

        ``documents`` holds tokens, what the patterns found them to be, and their
        true labels.  A shared node has the label of those tokens of it that aren't plain.
        """
        if not documents:
            return self
        labels = []
        for tokens, _, truth in documents:
            every = np.zeros(tokens.nodes, int)
            every[: len(truth)] = truth
            np.maximum.at(every, tokens.members[:, 0], truth[tokens.members[:, 1]])
            labels.append(every)
        sizes = np.cumsum([0, *map(len, labels)])
        x, y = np.concatenate([t.features(found) for t, found, _ in documents]), np.concatenate(labels)
        follows = np.concatenate([t.follows + n for (t, *_), n in zip(documents, sizes)])
        members = np.concatenate([t.members + n for (t, *_), n in zip(documents, sizes)])
        truth = np.eye(len(KINDS) + 1)[y]
        edges = [(self.chain, follows, follows + 1), (self.skip, members[:, 0], members[:, 1])]
        for _ in range(steps):
            score = x @ self.unary
            for weights, a, b in edges:
                np.add.at(score, b, weights[y[a]])
                np.add.at(score, a, weights[:, y[b]].T)
            error = truth - probabilities(score)
            self.unary += rate * (x.T @ error / len(y) - 1e-4 * self.unary)
            for weights, a, b in edges:
                step = truth[a].T @ error[b] + error[a].T @ truth[b]
                weights += rate * (step / len(y) - 1e-4 * weights)
        return self

    def marginals(self, tokens: Tokens, found: np.ndarray) -> np.ndarray:
        """Each token's label probabilities by loopy belief propagation."""
        own = tokens.features(found) @ self.unary
        a = np.concatenate([tokens.follows, tokens.members[:, 0]])
        b = np.concatenate([tokens.follows + 1, tokens.members[:, 1]])
        if not len(a):
            return probabilities(own)
        pair = np.concatenate([np.repeat(w[None], n, 0) for w, n in ((self.chain, len(tokens.follows)), (self.skip, len(tokens.members)))])
        to_b, to_a = np.zeros((len(a), own.shape[1])), np.zeros((len(a), own.shape[1]))
        for _ in range(MESSAGE_ROUNDS):
            belief = own.copy()
            np.add.at(belief, b, to_b)
            np.add.at(belief, a, to_a)
            next_b = np.logaddexp.reduce((belief[a] - to_a)[:, :, None] + pair, axis=1)
            next_a = np.logaddexp.reduce((belief[b] - to_b)[:, None, :] + pair, axis=2)
            step_b = (next_b - next_b.max(axis=1, keepdims=True) - to_b) / 2
            step_a = (next_a - next_a.max(axis=1, keepdims=True) - to_a) / 2
            to_b, to_a = to_b + step_b, to_a + step_a
            if max(np.abs(step_b).max(), np.abs(step_a).max()) < SETTLED:
                break
        belief = own.copy()
        np.add.at(belief, b, to_b)
        np.add.at(belief, a, to_a)
        return probabilities(belief)[: len(tokens.words)]


def probabilities(score: np.ndarray) -> np.ndarray:
    out = np.exp(score - score.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def labelled(text: str, spans: list[Span] | None = None) -> tuple[Tokens, np.ndarray]:
    """Tokens of ``text`` labelled by the patterns' ``spans``: 0 for plain, else the kind's place from 1."""
    tokens, spans = Tokens(text), sorted(find_patterns(text) if spans is None else spans, key=lambda s: s[1])
    labels, at = np.zeros(len(tokens.spans), int), 0
    for n, (start, end) in enumerate(tokens.spans):
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        if at < len(spans) and spans[at][1] < end:
            labels[n] = spans[at][0] + 1
    return tokens, labels


def excerpt(text: str) -> str:
    """The candidate tokens of ``text``; one plain word stands for all that lies between two of them."""
    tokens = Tokens(text)
    adjacent = set((tokens.follows + 1).tolist())
    return "".join((" " if n in adjacent else " x ") + text[a:b] for n, (a, b) in enumerate(tokens.spans))


def restated(text: str) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """``text`` as a training document: tokens, what the patterns find, and the true labels.

    Each long number is said again at the end, in full digits and by its last seven
    only.  The patterns miss most of these repeats, whose labels are known all the same.
    The number read backwards follows in the same two ways, as a plain one, so that
    the looks of a number don't tell.
    """
    tokens, found = labelled(text)
    again, labels = [], []
    for n, word in enumerate(tokens.words):
        digits = "".join(c for c in word if c in "0123456789")
        if len(digits) >= FORM_DIGITS and form(word) == digits[-FORM_DIGITS:]:
            for number, label in ((digits, found[n]), (digits[::-1], 0)):
                again += [number, f"{number[-7:-4]}-{number[-4:]}"]
                labels += [label, label]
    both = Tokens(text + "".join(f" x {word}" for word in again))
    return both, np.concatenate([found, np.zeros(len(again), int)]), np.concatenate([found, np.array(labels, int)])


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SkipChain:
    """Fit the field on up to ``limit`` excerpts of ``docs`` (doc_id, text).

    An excerpt holds tokens that may be personal data; long documents give
    several.  The sample is drawn by a hash, and the patterns label it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_rows(batches):
            cut = [(i, t[at : at + EXCERPT_CHARS]) for i, t in zip(ids, map(excerpt, texts)) for at in range(0, len(t), EXCERPT_CHARS)]
            columns = [pa.array([row[n] for row in cut], kind) for n, kind in enumerate((pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text"])

    hinted = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike("[0-9@]"))
    excerpts = hinted.mapInArrow(run, "doc_id long, text string")
    sample = excerpts.orderBy(F.xxhash64("doc_id", "text"), "text").limit(limit).toArrow()
    return SkipChain().fit([restated(t) for t in sample.column("text").to_pylist()])


def find_spans(text: str, field: SkipChain) -> tuple[list[Span], list[Span]]:
    """What the patterns find in ``text``, and what the field adds where they found nothing."""
    base = find_patterns(text)
    if not HINT.search(text):
        return base, []
    tokens, found = labelled(text, base)
    chance = field.marginals(tokens, found)
    kinds = np.where(chance.max(axis=1) >= MIN_PROBABILITY, chance.argmax(axis=1), 0)
    taken = sorted((a, b) for _, a, b in base)
    follows = set((tokens.follows + 1).tolist())
    added: list[Span] = []
    at, reached = 0, 0
    for n, ((start, end), word) in enumerate(zip(tokens.spans, tokens.words)):
        while at < len(taken) and taken[at][0] < end:
            reached = max(reached, taken[at][1])
            at += 1
        if not kinds[n] or reached > start:
            continue
        start = text.index(word, start)
        if added and n in follows and added[-1][0] == kinds[n] - 1 and kinds[n - 1] == kinds[n] and added[-1][2] > tokens.spans[n - 1][0]:
            added[-1] = (added[-1][0], added[-1][1], start + len(word))
        else:
            added.append((int(kinds[n]) - 1, start, start + len(word)))
    return base, added


def find_personal_data(docs: DataFrame, field: SkipChain) -> DataFrame:
    """(doc_id, spans) per document of ``docs`` (doc_id, text).

    ``spans`` holds (kind, start, end, by_pattern) in the order of KINDS, then
    of start; positions count code points, the end is exclusive.  Null and
    empty texts have no spans.  Repeated rows come back as often as they came;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        for ids, texts in text_rows(batches):
            rows = []
            for text in texts:
                base, added = find_spans(text, field)
                both = sorted([(*s, True) for s in base] + [(*s, False) for s in added])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": by} for k, a, b, by in both])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def redact(docs: DataFrame, field: SkipChain, text: str = "text") -> DataFrame:
    """``docs`` with personal data in column ``text`` replaced by its kind in brackets, such as [EMAIL].

    Overlapping spans become one, named after the first.  A null stays null.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else mask(t, *find_spans(t, field)))

    return docs.withColumn(text, redacted(text))


def mask(text: str, base: list[Span], added: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(base + added, key=lambda s: (s[1], s[0])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])

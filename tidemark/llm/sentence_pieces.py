"""SentencePiece encoding and decoding by matching pieces on a suffix array.

The distinct pre-tokens of a batch are laid end to end and their suffixes
sorted.  Every piece of the vocabulary then finds all its occurrences at once,
as one range of that order.  Each occurrence is an edge from its start to its
end, and the edges are relaxed in the order of their ends.

The models are of the BPE kind.  Their encoding of a text ends, at any position
inside it, with the one piece that merging would leave behind the piece before
it.  So an edge holds if merging the two pieces' text gives back just these two.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ROWS_AT_ONCE, text_rows
from tidemark.llm.pieces import SPACE, load, pre_tokens

# Characters of distinct pre-tokens indexed at once, and pre-tokens a task remembers.
INDEXED_CHARS = 200_000
REMEMBERED = 400_000
# Longer words are encoded one by one, and so many words are at least worked on together.
LONG_WORD = 2_000
LEAST_TOGETHER = 16


@dataclass
class SuffixArray:
    """Positions of a text in the order of the letters from there on, as far as ``depth``.

    Letters are numbered in order, and each suffix's first ``width`` letters are
    packed into one integer, so that most pieces are found by a single search.
    """

    letters: np.ndarray
    bits: int
    width: int
    order: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, depth: int) -> SuffixArray:
        letters, number = np.unique(codes, return_inverse=True)
        bits = len(letters).bit_length()
        width = 63 // bits
        number = np.append(number + 1, np.zeros(width, np.int64))
        head = np.zeros(len(codes), np.int64)
        for n in range(width):
            head = (head << bits) | number[n : n + len(codes)]
        key, known = head, width
        order = np.argsort(key)
        # Each round doubles the number of letters that suffixes are sorted by.
        while known < depth:
            rank = np.empty(len(codes), np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0) + 1
            behind = np.zeros_like(rank)
            behind[:-known] = rank[known:]
            key, known = rank * (len(codes) + 1) + behind, known * 2
            order = np.argsort(key)
        return cls(letters, bits, width, order, head[order])


class Encoder:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, model: bytes):
        processor = load(model)
        self.size = processor.get_piece_size()
        ids = range(self.size)
        self.bytes = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        special = {i for i in ids if processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)}
        self.pieces = {i: processor.id_to_piece(i).replace(SPACE, " ") for i in ids if i not in special}
        self.ranks = {text: -processor.get_score(i) for i, text in self.pieces.items()}
        self.piece_ids = np.array(list(self.pieces), np.int64)
        self.lengths = np.array([len(p) for p in self.pieces.values()])
        self.sizes = np.zeros(self.size, np.int64)
        self.sizes[self.piece_ids] = self.lengths
        self.depth = int(self.lengths.max())
        self.letters = np.zeros((len(self.pieces), self.depth), np.uint32)
        for row, piece in zip(self.letters, self.pieces.values()):
            row[: len(piece)] = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        self.pairs, self.standing = np.array([-1]), np.array([False])
        # The ids of a pre-token as 32-bit integers.
        self.known: dict[str, bytes] = {}
        self.long_pairs: dict[tuple[int, int], bool] = {}

    def stands(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives back the two; a ``left`` of -1 is no piece."""
        cut, text = len(self.pieces.get(left, "")), self.pieces.get(left, "") + self.pieces[right]
        ranks, ends = self.ranks, list(range(1, len(text) + 1))
        # Merges in each half run as they would alone, until one crosses the cut or both halves are whole.
        while len(ends) > 1 + (cut > 0):
            best, at, start = None, 0, 0
            for n in range(len(ends) - 1):
                rank = ranks.get(text[start : ends[n + 1]])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, n
                start = ends[n]
            if best is None or ends[at] == cut:
                return False
            del ends[at]
        return cut == 0 or text not in ranks

    @staticmethod
    def bound(codes: np.ndarray, order: np.ndarray, depth: int, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each range of suffixes, the first whose code at ``depth`` is not below ``letter``."""
        while (low < high).any():
            middle = (low + high) // 2
            below = (low < high) & (codes[order[np.minimum(middle, len(order) - 1)] + depth] < letter)
            low, high = np.where(below, middle + 1, low), np.where(below, high, np.minimum(middle, high))
        return low

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(start, place in the vocabulary) of every occurrence of a piece in ``text``."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        suffixes = SuffixArray.of(codes, self.depth)
        order, width = suffixes.order, min(suffixes.width, self.depth)
        head = self.letters[:, :width]
        number = np.searchsorted(suffixes.letters, head)
        used = np.arange(width) < self.lengths[:, None]
        found = (suffixes.letters[np.minimum(number, len(suffixes.letters) - 1)] == head) | ~used
        shifts = suffixes.bits * np.arange(suffixes.width - 1, suffixes.width - 1 - width, -1)
        first = (np.where(used, number + 1, 0) << shifts).sum(axis=1)
        behind = first + (1 << (suffixes.bits * (suffixes.width - np.minimum(self.lengths, width))))
        low, high = np.searchsorted(suffixes.heads, first), np.searchsorted(suffixes.heads, behind)
        high = np.where(found.all(axis=1), high, low)
        padded = np.append(codes, np.zeros(self.depth, np.uint32))
        for n in range(width, self.depth):
            on = np.flatnonzero((self.lengths > n) & (low < high))
            letter, inside = self.letters[on, n], (low[on], high[on])
            low[on] = self.bound(padded, order, n, letter, *inside)
            high[on] = self.bound(padded, order, n, letter + 1, *inside)
        counts = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        at = np.arange(len(piece)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return order.astype(np.int32)[at], piece

    def hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which of the pairs stand; each distinct pair is worked out once."""
        pairs = (left + 1) * self.size + right
        at = np.searchsorted(self.pairs, pairs)
        unknown = np.unique(pairs[self.pairs[np.minimum(at, len(self.pairs) - 1)] != pairs])
        if len(unknown):
            found = [self.stands(p // self.size - 1, p % self.size) for p in unknown.tolist()]
            at = np.searchsorted(self.pairs, unknown)
            self.pairs, self.standing = np.insert(self.pairs, at, unknown), np.insert(self.standing, at, found)
            at = np.searchsorted(self.pairs, pairs)
        return self.standing[at]

    def relax(self, start: np.ndarray, end: np.ndarray, ids: np.ndarray, depth: np.ndarray, size: int) -> np.ndarray:
        """The piece that ends the encoding of each place's word up to there, or -1.

        Words are relaxed side by side: first all edges that end behind a word's first character, then its second ...
        """
        order = np.argsort(depth, kind="stable")
        start, end, ids = start[order], end[order], ids[order]
        last = np.full(size, -1, np.int64)
        for a, b in pairwise(np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))):
            held = self.hold(last[start[a:b]], ids[a:b])
            last[end[a:b][held]] = ids[a:b][held]
        return last

    def relax_long(self, start: np.ndarray, end: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
        """``relax`` for a single long word, whose edges come one after another anyway."""
        last, known = [-1] * size, self.long_pairs
        order = np.argsort(end, kind="stable")
        for a, b, piece in zip(start[order].tolist(), end[order].tolist(), ids[order].tolist()):
            pair = (last[a], piece)
            if pair not in known:
                known[pair] = self.stands(*pair)
            if known[pair]:
                last[b] = piece
        return np.array(last, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` together and remember the results."""
        text = "\n".join(words) + "\n"
        start, piece = self.edges(text)
        end, ids = start + self.lengths[piece], self.piece_ids[piece]
        lengths = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(lengths) - lengths
        if len(words) == 1:
            last = self.relax_long(start, end, ids, len(text) + 1)
        else:
            last = self.relax(start, end, ids, end - np.repeat(starts, lengths)[start], len(text) + 1)

        # Step back from the ends of all words at once, a piece at a time.
        word, to, steps, odd = np.arange(len(words)), starts + lengths - 1, [], []
        while len(word) > LEAST_TOGETHER:
            ended = last[to]
            odd.append(word[ended < 0])
            word, to, ended = word[ended >= 0], to[ended >= 0], ended[ended >= 0]
            steps.append((word, ended))
            to = to - self.sizes[ended]
            word, to = word[to > starts[word]], to[to > starts[word]]
        odd = set(np.concatenate([word, *odd]).tolist())
        if steps:
            of, found = (np.concatenate(column[::-1]) for column in zip(*steps))
            found = found[np.argsort(of, kind="stable")].astype(np.int32).tobytes()
            ends = (np.cumsum(np.bincount(of, minlength=len(words))) * 4).tolist()
            self.known.update(zip(words, (found[a:b] for a, b in pairwise([0, *ends]))))
        # Few long words are left, and those with characters that no piece holds.
        for n in odd:
            out, at, to = [], int(starts[n]), int(starts[n]) + len(words[n])
            while to > at:
                ended = int(last[to])
                if ended >= 0:
                    out.append(ended)
                    to -= len(self.pieces[ended])
                else:
                    to -= 1
                    out += [self.bytes[b] for b in reversed(text[to].encode())]
            self.known[words[n]] = array("i", out[::-1]).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text, without begin and end tokens."""
        split = [pre_tokens(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.known["\n"] = array("i", [self.bytes[10]]).tobytes()
        new, size = [], 0
        for word in set().union(*split) - self.known.keys():
            if len(word) > LONG_WORD:
                self.learn([word])
                continue
            new.append(word)
            size += len(word) + 1
            if size > INDEXED_CHARS:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


class Decoder:
    """Turns ids back into text."""

    def __init__(self, model: bytes):
        processor = load(model)
        self.parts = [b""] * processor.get_piece_size()
        for i in range(len(self.parts)):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.parts[i] = bytes([int(piece[1:-1], 16)])
            elif not processor.is_control(i) and not processor.is_unknown(i):
                self.parts[i] = piece.replace(SPACE, " ").encode()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """(doc_id, token_ids) per document of ``docs`` (doc_id, text).

    Null and empty texts have no ids.  Repeated rows come back as often as they
    came; other columns are ignored.  If ``decoded``, the ids are turned back into
    a column ``text`` at once, which takes one Python worker less than ``decode``.
    """

    # A Python worker keeps the value of a broadcast between tasks, and with it the encoder and what it has learnt.
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        encoder = kept["encoder"] = kept.get("encoder") or Encoder(kept["model"])
        decoder = Decoder(kept["model"]) if decoded else None
        for ids, texts in text_rows(batches):
            columns = {"doc_id": pa.array(ids, pa.int64()), "token_ids": encoder.encode(texts)}
            if decoder:
                columns["text"] = pa.array(map(decoder.decode, columns["token_ids"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, token_ids array<int>" + ", text string" * decoded
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` of column ``token_ids``; null ids give null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in batches:
            parts = [pa.array([], pa.string())]
            for at in range(0, len(ids), ROWS_AT_ONCE):
                some = ids.slice(at, ROWS_AT_ONCE).to_pylist()
                parts.append(pa.array([None if x is None else decoder.decode(x) for x in some], pa.string()))
            yield pa.concat_arrays(parts)

    return encoded.withColumn("text", texts("token_ids"))

"""Chat conversations as training text, with typed content parts.

A turn's content is an ordered list of parts.  A visitor turns each part into
text: text parts as they are, image, audio and document parts into one
placeholder each, while it records the attachment and the tokens the
placeholder will expand to.  Control strings inside a text are escaped, so the
formatted conversation reads back to exactly the turns that went in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# The template's own marks, and those of other chat templates and tokenizers.
CONTROL = (
    TURN, TEXT, END, *PLACEHOLDERS.values(), "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>",
    "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
# A backslash behind the first character breaks a control string; one that has backslashes there gets one more.
TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={TAILS})")

PATCH_PIXELS = 14
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1_000

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
VISITED = "struct<text: string, ref: string, type: string, tokens: bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={TAILS})", r"$1\\$2")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """Maps a content part, a column of type PART, to what stands for it in the text."""

    def visit(self, part: Column) -> Column:
        """A VISITED struct; a part of unknown type counts as text."""
        out = self.text(part)
        for kind in PLACEHOLDERS:
            out = F.when(part["type"] == kind, getattr(self, kind)(part)).otherwise(out)
        return out

    def text(self, part: Column) -> Column:
        return self.visited(F.coalesce(part["text"], F.lit("")), F.lit(None), F.lit(None), F.lit(0))

    def image(self, part: Column) -> Column:
        patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
        return self.attachment("image", part, patches)

    def audio(self, part: Column) -> Column:
        return self.attachment("audio", part, F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))

    def document(self, part: Column) -> Column:
        return self.attachment("document", part, part["pages"] * TOKENS_PER_PAGE)

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return self.visited(F.lit(PLACEHOLDERS[kind]), part["ref"], F.lit(kind), F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)))

    @staticmethod
    def visited(text: Column, ref: Column, kind: Column, tokens: Column) -> Column:
        return F.struct(text.alias("text"), ref.alias("ref"), kind.alias("type"), tokens.alias("tokens")).cast(VISITED)


def text_part(text: Column) -> Column:
    """The content of a turn that is one text."""
    fields = re.findall(r"(\w+): (\w+)", PART)
    values = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in fields]))


def turn_body(visited: Column) -> Column:
    """The text of a turn's visited parts.

    Texts that follow one another are escaped as one, so that no control string
    can be put together from several parts.
    """
    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(body: Column, part: Column) -> Column:
        more = F.struct(body["done"].alias("done"), F.concat(body["open"], part["text"]).alias("open"))
        closed = F.struct(F.concat(body["done"], escape(body["open"]), part["text"]).alias("done"), F.lit("").alias("open"))
        return F.when(part["type"].isNull(), more).otherwise(closed)

    return F.aggregate(visited, nothing, add, lambda body: F.concat(body["done"], escape(body["open"])))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments) per conversation of ``turns`` (conv_id, turn, role, parts).

    Turns stand in the order of ``turn``, equal ones by role and text.
    ``loss_spans`` are the (start, end) positions of the assistant's texts, in
    code points, the end exclusive; ``attachments`` lists each placeholder's
    (ref, type, tokens) in order.  Null roles, parts and texts are empty, and a
    repeated row is a turn of its own; other columns are ignored.
    """
    visited = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), (visitor or PartVisitor()).visit)
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    rendered = turns.select("conv_id", "turn", "role", head.alias("head"), visited.alias("visited")).withColumn(
        "body", turn_body(F.col("visited"))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head")
    placed = rendered.withColumn("start", start).withColumn("end", F.col("start") + F.char_length("body"))
    turn = F.struct("start", "end", "role", F.concat("head", "body", F.lit(END)).alias("text"), "visited")
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.expr("transform(filter(turns, t -> t.role = 'assistant'), t -> struct(t.start, t.end))").alias("loss_spans"),
        F.expr(
            """transform(filter(flatten(turns.visited), p -> p.type IS NOT NULL),
                 p -> struct(p.ref AS ref, p.type AS type, p.tokens AS tokens))"""
        ).alias("attachments"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation; placeholders stay in the text."""
    turns = formatted.split(TURN)[1:]
    split = [t.removesuffix(END).split(TEXT, 1) for t in turns]
    return [(unescape(role), unescape(text)) for role, text in split]


def masked_texts(formatted: str, spans: list[tuple[int, int]]) -> Iterator[str]:
    """The texts under the loss mask, as they were before formatting."""
    return (unescape(formatted[a:b]) for a, b in spans)

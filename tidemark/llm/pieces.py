"""Facts about a SentencePiece model that let a text be cut into independent pre-tokens."""

from __future__ import annotations

import re

import sentencepiece

SPACE = "▁"
# A new line stands alone; any other pre-token takes the spaces before it.
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, after a check that no piece spans two pre-tokens."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if "\n" in piece or SPACE in piece.lstrip(SPACE):
            raise ValueError(f"piece {i} of the model spans words, so words can't be encoded one by one")
    return processor


def pre_tokens(text: str) -> list[str]:
    """The parts of ``text`` whose encodings, one after another, are the text's own.

    The model puts one space before a text and treats its space mark as a space.
    """
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []

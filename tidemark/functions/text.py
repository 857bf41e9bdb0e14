"""Text cleaning and token expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation trimmed from token edges (the characters of Python's
# string.punctuation), as a Java regex character class.
ASCII_PUNCT_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

WHITESPACE_RUN = r"(?U)\s+"
# Punctuation at the edges of tokens. It is looked for first, as few characters are any.
TOKEN_EDGES = f"(?U){ASCII_PUNCT_CLASS}++(?!\\S)|(?<!\\S){ASCII_PUNCT_CLASS}++"


def ascii_lower(s: Column) -> Column:
    """Fold A-Z to a-z and leave every other character as it is."""
    return F.translate(s, UPPER_ASCII, LOWER_ASCII)


def trim_ascii_punct(s: Column) -> Column:
    """Remove leading and trailing ASCII punctuation."""
    return F.regexp_replace(s, f"^{ASCII_PUNCT_CLASS}+|{ASCII_PUNCT_CLASS}+$", "")


def whitespace_tokens(s: Column) -> Column:
    """Split on runs of (Unicode) white space, dropping empty tokens."""
    return F.filter(F.split(s, WHITESPACE_RUN), lambda t: t != F.lit(""))


def strip_non_alnum(s: Column) -> Column:
    """Delete every character other than ASCII letters, digits and the space."""
    return F.regexp_replace(s, "[^A-Za-z0-9 ]", "")


def clean_lower(s: Column) -> Column:
    """``strip_non_alnum`` then lower case (only ASCII remains)."""
    return ascii_lower(strip_non_alnum(s))


def drop_long_tokens(s: Column, max_len: int = 15) -> Column:
    """Split on single spaces, drop tokens longer than ``max_len``, rejoin.

    Trailing empty tokens vanish (the text is right-trimmed of spaces first);
    leading and inner empty tokens stay, so double spaces survive.
    """
    parts = F.split(F.rtrim(s), " ", -1)
    return F.array_join(F.filter(parts, lambda t: F.length(t) <= max_len), " ")


def char_count(s: Column, ch: str) -> Column:
    """Number of occurrences of the single character ``ch`` in ``s``."""
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))

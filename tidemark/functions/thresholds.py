"""Score parsing and the three encodings of a compound sentiment score.

The prepare job bins scores at +-0.333, the classifier labels them at +-0.5,
and the class names use the label cuts but leave out-of-range scores empty.
The three encodings are kept apart on purpose: they disagree near the cuts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut points of the prepare job's bins and of the classifier's labels.
BIN_LOW = -0.333
BIN_HIGH = 0.333
LABEL_NEGATIVE_MAX = -0.5
LABEL_POSITIVE_MIN = 0.5

NEGATIVE, POSITIVE, NEUTRAL = 0, 1, 2


def parse_score(text: Column) -> Column:
    """Trimmed text parsed as a double; unparsable text gives null."""
    return F.trim(text).try_cast("double")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def sentiment_bin(compound: Column, low: float = BIN_LOW, high: float = BIN_HIGH) -> Column:
    """-1 at or below ``low``, 0 below ``high``, else 1; null for null or NaN."""
    return (
        F.when(compound.isNull() | F.isnan(compound), F.lit(None).cast("int"))
        .when(compound <= F.lit(low), F.lit(-1))
        .when(compound < F.lit(high), F.lit(0))
        .otherwise(F.lit(1))
    )


def sentiment_label(
    compound: Column,
    negative_max: float = LABEL_NEGATIVE_MAX,
    positive_min: float = LABEL_POSITIVE_MIN,
) -> Column:
    """0 for [-1, negative_max], 1 for (positive_min, 1], else 2 (null and NaN too)."""
    finite = compound.isNotNull() & ~F.isnan(compound)
    return (
        F.when(finite & (compound >= -1.0) & (compound <= F.lit(negative_max)), F.lit(NEGATIVE))
        .when(finite & (compound > F.lit(positive_min)) & (compound <= 1.0), F.lit(POSITIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def sentiment_class(
    compound: Column,
    negative_max: float = LABEL_NEGATIVE_MAX,
    positive_min: float = LABEL_POSITIVE_MIN,
) -> Column:
    """'Negative', 'Neutral' or 'Positive' inside [-1, 1]; null elsewhere."""
    finite = compound.isNotNull() & ~F.isnan(compound)
    return (
        F.when(finite & (compound >= -1.0) & (compound <= F.lit(negative_max)), F.lit("Negative"))
        .when(finite & (compound > F.lit(negative_max)) & (compound <= F.lit(positive_min)), F.lit("Neutral"))
        .when(finite & (compound > F.lit(positive_min)) & (compound <= 1.0), F.lit("Positive"))
        .otherwise(F.lit(None).cast("string"))
    )

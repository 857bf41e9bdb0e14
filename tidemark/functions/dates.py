"""UTC calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_to_ts(epoch_seconds: Column) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(epoch_seconds)


def epoch_date_label(epoch_seconds: Column) -> Column:
    """Epoch seconds as the UTC date text MM/dd/yyyy, time of day dropped."""
    day = F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))
    return F.date_format(day, "MM/dd/yyyy")

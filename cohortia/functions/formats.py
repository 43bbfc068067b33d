"""Fixed-decimal formatting and timestamp literals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(value: Column, places: int) -> Column:
    """``value`` printed with exactly ``places`` decimals, rounded half to even."""
    return F.format_string(f"%.{places}f", F.bround(value, places))


def ntz(value: datetime | str) -> Column:
    """A zone-free timestamp literal, so comparisons with ``timestamp_ntz`` columns push down."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a zone-free timestamp, independent of the session zone.

    Built from calendar fields, because differences of timestamps pass through the session zone.
    """
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000 + F.floor(F.extract(F.lit("SECOND"), ts) * 1000).cast("long")


def hour_start(ts: Column) -> Column:
    """The start of the hour of a zone-free timestamp, independent of the session zone."""
    return from_epoch_millis(F.floor(epoch_millis(ts) / 3_600_000).cast("long") * 3_600_000)


def from_epoch_millis(ms: Column) -> Column:
    """The zone-free timestamp ``ms`` milliseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MILLISECOND", ms, ntz(EPOCH))


def parse_long(text: Column) -> Column:
    """An optionally signed decimal integer as a long; null for anything else and out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))

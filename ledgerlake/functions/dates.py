"""Calendar arithmetic on date and ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_last_days(day: ColumnOrName, as_of: date, days: int) -> Column:
    """Check whether the date falls in the last ``days`` calendar days, up to and including ``as_of``."""
    return as_column(day).between(as_of - timedelta(days=days - 1), as_of)


def epoch_minute(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole minutes since 1970-01-01 00:00."""
    timestamp = as_column(timestamp)
    return (
        F.unix_date(timestamp.cast("date")).cast("long") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def elapsed_units(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the ``year``, ``day`` or ``minute`` boundaries crossed from start to end; negative if end is earlier.

    This follows warehouse ``DATEDIFF`` semantics: 31 December to 1 January is one year, and 10:00:59 to 10:01:00
    is one minute.
    """
    start, end = as_column(start), as_column(end)
    if unit == "year":
        return F.year(end) - F.year(start)
    if unit == "day":
        return F.datediff(end, start)
    if unit == "minute":
        return epoch_minute(end) - epoch_minute(start)
    raise ValueError(f"unknown unit {unit!r}; use year, day or minute")

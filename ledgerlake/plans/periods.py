"""Default reporting dates, and helpers for replaying a feed as successive loads.

No result depends on the system clock: every job takes its dates as arguments, so it can be rerun for any day.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_ntz_literal

AS_OF = date(2024, 3, 31)
RUN_AT = datetime(2024, 4, 1, 2, 0)
LAST_MONTH_START = date(2024, 3, 1)
MONTHLY_LOADS = (date(2024, 2, 1), LAST_MONTH_START)


def iter_feed_snapshots(
    feed: DataFrame, timestamp_column: str, load_dates: Sequence[date]
) -> Iterator[DataFrame]:
    """Yield a snapshot of the feed as of the start of each load date, followed by the full feed."""
    for load_date in load_dates:
        yield feed.filter(F.col(timestamp_column) < timestamp_ntz_literal(load_date))
    yield feed


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]

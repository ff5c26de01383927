from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    elapsed_units,
    hour_start,
    in_last_days,
    timestamp_ntz_literal,
)
from ledgerlake.functions.history import entry_as_of, latest_entry
from ledgerlake.session import overridden
from tests.support import evaluate_expression, march

HISTORY_TYPE = "array<struct<since: date, grade: string>>"


def entry(since, grade):
    return {"since": since, "grade": grade}


@pytest.mark.parametrize(
    ("unit", "start", "end", "crossed"),
    [
        ("year", datetime(2023, 12, 31), datetime(2024, 1, 1), 1),
        ("day", datetime(2024, 3, 2), datetime(2024, 2, 28), -3),
        ("minute", datetime(2024, 3, 1, 10, 0, 59), datetime(2024, 3, 1, 10, 1), 1),
        ("minute", datetime(2024, 3, 1, 10, 0), datetime(2024, 3, 1, 10, 0, 59), 0),
        (
            "minute",
            datetime(1969, 12, 31, 23, 59, 30),
            datetime(1970, 1, 1, 0, 0, 10),
            1,
        ),
    ],
)
def test_elapsed_units_counts_boundaries_crossed(spark, unit, start, end, crossed):
    assert evaluate_expression(
        spark,
        elapsed_units(unit, "value", timestamp_ntz_literal(end)),
        [start],
        "timestamp_ntz",
    ) == [crossed]


def test_elapsed_units_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        elapsed_units("fortnight", "a", "b")


def test_hour_start_preserves_hour_in_dst_gap(spark):
    with overridden(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        hours = evaluate_expression(
            spark, hour_start("value"), [datetime(2024, 3, 10, 2, 30)], "timestamp_ntz"
        )
    assert hours == [datetime(2024, 3, 10, 2)]


def test_in_last_days_window_ends_on_as_of_date(spark):
    dates = [march(1), march(2), march(31), date(2024, 4, 1)]
    assert evaluate_expression(
        spark, in_last_days("value", march(31), 30), dates, "date"
    ) == [False, True, True, False]


def test_latest_entry_breaks_ties_by_position_and_treats_null_dates_as_oldest(spark):
    histories = [
        [
            entry(march(2), "first"),
            entry(march(2), "second"),
            entry(None, "undated"),
            None,
        ],
        [entry(None, "undated"), None],
        [],
        None,
    ]
    grades = evaluate_expression(
        spark, latest_entry("value", "since")["grade"], histories, HISTORY_TYPE
    )
    assert grades == ["second", "undated", None, None]


def test_entry_as_of_ignores_future_and_null_dates(spark):
    histories = [
        [entry(march(5), "today"), entry(march(6), "future"), entry(march(1), "old")],
        [entry(None, "undated")],
    ]
    effective_grade = entry_as_of("value", "since", F.lit(march(5)))["grade"]
    assert evaluate_expression(spark, effective_grade, histories, HISTORY_TYPE) == [
        "today",
        None,
    ]

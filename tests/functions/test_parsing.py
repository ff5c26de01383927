from datetime import date
from decimal import Decimal

from ledgerlake.functions.parsing import (
    normalise_timestamp_text,
    parse_amount,
    parse_date,
)
from tests.support import evaluate_expression

# The malformed amounts, dates and timestamps below are synthetic test data.


def test_parse_amount_accepts_plain_decimals(spark):
    cases = {
        "7": "7",
        " 12.5 ": "12.5",
        "-0.01": "-0.01",
        "007": "7",
        "9" * 16 + ".99": "9" * 16 + ".99",
    }
    assert evaluate_expression(spark, parse_amount("value"), list(cases)) == [
        Decimal(amount) for amount in cases.values()
    ]


def test_parse_amount_returns_null_for_invalid_input(spark):
    invalid_amounts = [
        None,
        "",
        "1e3",
        "1.005",
        "1,000",
        "+5",
        ".5",
        "5.",
        "\t5",
        "5\n",
        "9" * 17,
        "NaN",
        "٣",
    ]
    assert evaluate_expression(spark, parse_amount("value"), invalid_amounts) == [
        None
    ] * len(invalid_amounts)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-13-01",
        "2024-3-5",
        "2024/03/05",
        " 2024-03-05",
        "2024-03-05 10:00",
        "0000-01-01",
    ]
    assert evaluate_expression(
        spark, parse_date("value"), ["2024-02-29", *invalid_dates]
    ) == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_normalise_timestamp_text_converts_valid_legacy_formats_to_iso(spark):
    normalised = evaluate_expression(
        spark, normalise_timestamp_text("value"), ["2024/03/10 02:30", "05-01-2024"]
    )
    assert normalised == ["2024-03-10 02:30:00", "2024-01-05 00:00:00"]


def test_normalise_timestamp_text_leaves_other_values_unchanged(spark):
    values = [
        None,
        "2024/02/30 10:00",
        "2024/01/01 24:00",
        "31-02-2024",
        "2024/1/1 1:00",
        "2024-01-01",
        "soon",
    ]
    assert (
        evaluate_expression(spark, normalise_timestamp_text("value"), values) == values
    )

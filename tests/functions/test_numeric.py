from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import numeric
from ledgerlake.sources.literals import create_local_df
from tests.support import evaluate_expression

PAIR_TYPE = "struct<a: bigint, b: bigint>"
A, B = "value.a", "value.b"


def pairs(values):
    return [{"a": a, "b": b} for a, b in values]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_percent_rounds_half_up(spark, places):
    cases = [
        (numerator, denominator)
        for denominator in (1, 3, 8, 160, 800, 2000)
        for numerator in range(denominator + 1)
    ]
    step = Decimal(10) ** -places
    expected = [
        float((Decimal(100 * numerator) / denominator).quantize(step, ROUND_HALF_UP))
        for numerator, denominator in cases
    ]
    assert (
        evaluate_expression(
            spark, numeric.percent(F.col(A), F.col(B), places), pairs(cases), PAIR_TYPE
        )
        == expected
    )


def test_percent_returns_null_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, numeric.percent(F.col(A), F.col(B)), pairs([(0, 0)]), PAIR_TYPE
    ) == [None]


def test_exceeds_percent_is_false_at_exact_threshold(spark):
    cases = pairs([(998, 1000), (998_000_000_001, 10**12), (0, 0)])
    assert evaluate_expression(
        spark, numeric.exceeds_percent(F.col(A), F.col(B), 99.8), cases, PAIR_TYPE
    ) == [False, True, False]


def test_rounded_quotient_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (1, -8): "-0.13",
        (2, 3): "0.67",
        (5 * 10**12 - 1, 10**15): "0.00",
    }
    quotients = evaluate_expression(
        spark,
        numeric.rounded_quotient(F.col(A), F.col(B)),
        pairs([*cases, (1, 0)]),
        PAIR_TYPE,
    )
    assert quotients == [*map(Decimal, cases.values()), None]


def test_money_sum_preserves_precision_and_returns_zero_when_no_rows_match(spark):
    max_amount = Decimal("9999999999999999.99")
    amounts_df = create_local_df(
        spark,
        [[max_amount], [max_amount], [Decimal("0.01")], [None]],
        "amount decimal(18,2)",
    )
    totals_df = amounts_df.agg(
        numeric.money_sum("amount"), numeric.money_sum("amount", F.col("amount") < 0)
    )
    assert tuple(totals_df.first()) == (Decimal("19999999999999999.99"), 0)


def test_finite_or_null_returns_null_for_nan_and_infinity(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(
        spark, numeric.finite_or_null("value"), values, "double"
    ) == [1.5, None, None, None, None]


def test_in_range_bounds_are_inclusive_and_optional(spark):
    values = [-1, 0, 5, 6, None]
    assert evaluate_expression(
        spark, numeric.in_range(F.col("value"), 0, 5), values, "int"
    ) == [False, True, True, False, False]
    assert evaluate_expression(
        spark, numeric.in_range(F.col("value"), None, 0), values, "int"
    ) == [True, True, False, False, False]


def test_commonest_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = create_local_df(
        spark, [(None, 9), ("b", 2), ("a", 2), ("A", 1)], "value string, uses int"
    )
    assert counts_df.agg(numeric.commonest("value", "uses")).first()[0] == "a"

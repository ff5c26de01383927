"""Monetary arithmetic that is independent of row order, with exact half-up rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
MAX_AMOUNT = Decimal("9999999999999999.99")


def exact(number: float | Decimal) -> Column:
    """Convert a threshold to a decimal literal, so that values like 99.8 have no floating-point error."""
    return F.lit(Decimal(str(number)))


def money_or_zero(total: ColumnOrName) -> Column:
    """Cast a total to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(as_column(total), F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the amounts matching the optional filter as a decimal; return 0 if there are none."""
    amount = as_column(amount)
    return money_or_zero(F.sum(amount if where is None else F.when(where, amount)))


def count_sum(count: ColumnOrName) -> Column:
    """Aggregate: sum partial counts; return 0 if there are none."""
    return F.coalesce(F.sum(as_column(count)), F.lit(0))


def money_per(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a monetary total by a count, returning a double, or null if the count is 0.

    Both operands are scaled to whole numbers first, so equal means produce identical doubles.
    """
    return F.try_divide((as_column(total) * 100).cast("double"), as_column(count) * 100)


def money_mean(amount: ColumnOrName) -> Column:
    """Aggregate: compute the unrounded mean amount. Spark's decimal ``avg`` rounds to six decimal places."""
    amount = as_column(amount)
    return money_per(F.sum(amount), F.count(amount))


def scaled_percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return the percentage of two counts as an integer scaled by ``10**places``, rounded half up."""
    part, whole = as_column(part), as_column(whole)
    return F.call_function(
        "div", part * (200 * 10**places) + whole, F.nullif(whole * 2, F.lit(0))
    )


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return the percentage of two counts, rounded half up using integer arithmetic; null if ``whole`` is 0."""
    return scaled_percent(part, whole, places) / 10**places


def exceeds_percent(
    part: ColumnOrName, whole: ColumnOrName, threshold_pct: float
) -> Column:
    """Check whether ``part`` is strictly greater than ``threshold_pct`` percent of ``whole``, without rounding."""
    return as_column(part) * 100 > as_column(whole) * exact(threshold_pct)


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two numbers with at most two decimal places, rounding half away from zero to two places.

    Decimal division rounds at its own scale first, so double rounding can round up a value just below a half.
    Subtracting the remainder first makes the division exact. Returns null if the divisor is 0.
    """
    numerator = (as_column(dividend).cast("decimal(32,2)") * 10000).cast(
        "decimal(34,0)"
    )
    denominator = F.nullif(
        (as_column(divisor).cast("decimal(32,2)") * 100).cast("decimal(34,0)"), F.lit(0)
    )
    remainder = numerator % denominator
    sign = (F.signum(numerator) * F.signum(denominator)).cast("int")
    carry = F.when(F.abs(remainder) * 2 >= F.abs(denominator), sign).otherwise(0)
    return (((numerator - remainder) / denominator + carry) / 100).cast("decimal(32,2)")


def finite_or_null(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(number).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def in_range(number: Column, minimum: float | None, maximum: float | None) -> Column:
    """Check whether a number is within inclusive bounds; false for null. A bound of ``None`` is not enforced."""
    within_bounds = number.isNotNull()
    if minimum is not None:
        within_bounds &= number >= exact(minimum)
    if maximum is not None:
        within_bounds &= number <= exact(maximum)
    return within_bounds


def commonest(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate: return the non-null mode, given one row per value with its count. Ties go to the lowest value."""
    value = as_column(value)
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-as_column(count), value))
    )

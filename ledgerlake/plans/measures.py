"""Shared business measure definitions, so that all reports calculate revenue, failure rate, etc. consistently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column, explode_records
from ledgerlake.functions.numeric import count_sum, money_per, money_sum, percent

KNOWN_STATUSES = ("COMPLETED", "FAILED", "PENDING")
FINAL_STATUSES = ("COMPLETED", "FAILED", "REFUNDED")


def has_status(*statuses: str, column: str = "status") -> Column:
    """Check whether the status is one of the given uppercase values, ignoring case as it varies by source system."""
    return F.upper(column).isin(*statuses)


# Additive measures, which can be summed from subtotals.
COUNTS: Mapping[str, Callable[[], Column]] = {
    "total_txns": lambda: F.count("*"),
    "completed_txns": lambda: F.count_if(has_status("COMPLETED")),
    "failed_txns": lambda: F.count_if(has_status("FAILED")),
    "refunded_txns": lambda: F.count_if(has_status("REFUNDED")),
    "finished_txns": lambda: F.count_if(has_status(*FINAL_STATUSES)),
    "priced_txns": lambda: F.count("amount"),
    "priced_completed_txns": lambda: F.count(
        F.when(has_status("COMPLETED"), F.col("amount"))
    ),
}
AMOUNTS: Mapping[str, Callable[[], Column]] = {
    "total_amount": lambda: money_sum("amount"),
    "total_revenue": lambda: money_sum("amount", has_status("COMPLETED")),
    "failed_amount": lambda: money_sum("amount", has_status("FAILED")),
}
# Ratios of additive measures, as (division function, numerator, denominator).
RATIOS = {
    "avg_amount": (money_per, "total_amount", "priced_txns"),
    "avg_completed_amount": (money_per, "total_revenue", "priced_completed_txns"),
    "failure_rate_pct": (percent, "failed_txns", "total_txns"),
    "refund_rate_pct": (percent, "refunded_txns", "finished_txns"),
}
# Measures that count the distinct values of a column.
DISTINCT_COUNTS = {"unique_customers": "customer_id", "unique_merchants": "merchant_id"}


def measures(*names: str, **renamed: str) -> list[Column]:
    """Return aggregate expressions for the named measures. Keywords set aliases, e.g. ``txn_count="total_txns"``."""
    return [
        _measure(name).alias(alias)
        for alias, name in {**{name: name for name in names}, **renamed}.items()
    ]


def compute_subtotals(transactions: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Pre-aggregate all additive measures at a fine grain for ``rollup_measures``. Spark prunes the unused ones."""
    return transactions.groupBy(*by).agg(*measures(*COUNTS, *AMOUNTS))


def rollup_measures(*names: str, **renamed: str) -> list[Column]:
    """Like ``measures``, but over ``compute_subtotals`` output. A distinct count needs its column in the subtotal keys."""
    names_by_alias = {**{name: name for name in names}, **renamed}
    return [
        _measure(name, from_subtotals=True).alias(alias)
        for alias, name in names_by_alias.items()
    ]


def query_measures(
    transactions: DataFrame,
    names: Sequence[str],
    by: Sequence[ColumnOrName] = (),
    where: Column | None = None,
) -> DataFrame:
    """Compute the named measures with an optional grouping and filter."""
    filtered = transactions if where is None else transactions.filter(where)
    return filtered.groupBy(*by).agg(*measures(*names))


class MeasureRequest(NamedTuple):
    """A grouping and filter for ``evaluate_measure_requests``. Omit both for overall totals."""

    by: ColumnOrName | None = None
    where: Column | None = None

    def group_value(self) -> Column:
        """Return the row's grouping value as a string, or null if the filter excludes the row."""
        value = (
            F.lit("ALL")
            if self.by is None
            else F.coalesce(as_column(self.by).cast("string"), F.lit("UNKNOWN"))
        )
        return value if self.where is None else F.when(self.where, value)


def evaluate_measure_requests(
    transactions: DataFrame,
    names: Sequence[str],
    requests: Mapping[str, MeasureRequest],
) -> DataFrame:
    """Compute the same measures for several requests, returning one row per ``request`` and ``group_value``.

    Rows are pre-aggregated once by the grouping values of all requests, and only the subtotals are exploded
    per request. A whole dashboard therefore costs about as much as a single query.
    """
    group_columns = {
        f"_group_{index}": request.group_value()
        for index, request in enumerate(requests.values())
    }
    distinct_columns = [
        DISTINCT_COUNTS[name] for name in names if name in DISTINCT_COUNTS
    ]
    request_groups = explode_records(
        {"request": name, "group_value": F.col(column)}
        for name, column in zip(requests, group_columns, strict=True)
    )
    return (
        compute_subtotals(
            transactions.withColumns(group_columns), *group_columns, *distinct_columns
        )
        .select("*", request_groups)
        .filter(F.col("group_value").isNotNull())
        .groupBy("request", "group_value")
        .agg(*rollup_measures(*names))
    )


def _measure(name: str, from_subtotals: bool = False) -> Column:
    if name in COUNTS:
        return count_sum(name) if from_subtotals else COUNTS[name]()
    if name in AMOUNTS:
        return money_sum(name) if from_subtotals else AMOUNTS[name]()
    if name in RATIOS:
        divide, *operands = RATIOS[name]
        return divide(*[_measure(operand, from_subtotals) for operand in operands])
    if name in DISTINCT_COUNTS:
        return F.count_distinct(DISTINCT_COUNTS[name])
    raise ValueError(f"unknown measure {name!r}")

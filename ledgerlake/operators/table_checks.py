"""Table-level data quality checks that compare metrics of a typed table against thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_matching_labels, explode_records
from ledgerlake.functions.numeric import money_mean, in_range
from ledgerlake.operators.expectations import flag_duplicates
from ledgerlake.operators.ranking import top_k_per_group
from ledgerlake.operators.reshape import require_columns, union_batches
from ledgerlake.sources.scratch import materialize

DUPLICATE_METRICS = ("duplicate_count", "surplus_count")
DEFECT_METRICS = ("missing_count", "invalid_count", *DUPLICATE_METRICS)
METRICS = (*DEFECT_METRICS, "row_count", "min", "max", "mean")


class ChecksFailed(Exception):
    """Raised when checks fail and the caller wants failures to abort the job."""


@dataclass(frozen=True)
class Check:
    """A named check that a metric is between ``at_least`` and ``at_most``. Without bounds, a defect count must be 0.

    ``missing_count`` counts nulls; the other column metrics ignore them. ``invalid_count`` counts values not in
    ``valid_values`` if set, otherwise those outside ``valid_min`` to ``valid_max``. ``duplicate_count`` counts
    distinct duplicated values, and ``surplus_count`` the rows beyond the first for each value. A null metric fails.
    """

    name: str
    metric: str
    column: str | None = None
    valid_values: Sequence[object] = ()
    valid_min: float | None = None
    valid_max: float | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; use one of {', '.join(METRICS)}"
            )
        if self.column is None and self.metric != "row_count":
            raise ValueError(f"check {self.name!r} needs a column")

    def offence(self) -> Column:
        """Return true for rows that violate a ``missing_count`` or ``invalid_count`` check."""
        value = F.col(self.column)
        if self.metric == "missing_count":
            return value.isNull()
        is_valid = (
            value.isin(*self.valid_values)
            if self.valid_values
            else in_range(value, self.valid_min, self.valid_max)
        )
        return value.isNotNull() & ~is_valid

    def aggregate(self) -> Column:
        """Return the metric's aggregate over the rows, or over per-value ``_copies`` for ``DUPLICATE_METRICS``."""
        match self.metric:
            case "row_count":
                return F.count("*")
            case "missing_count" | "invalid_count":
                return F.count_if(self.offence())
            case "duplicate_count":
                return F.count_if(F.col("_copies") > 1)
            case "surplus_count":
                return F.coalesce(F.sum("_copies"), F.lit(0)) - F.count_if(
                    F.col("_copies") > 0
                )
            case _:
                return {"min": F.min, "max": F.max, "mean": money_mean}[self.metric](
                    self.column
                )

    def passes(self, measured: Column) -> Column:
        """Return whether the measured value is within the check's thresholds."""
        if (
            self.metric in DEFECT_METRICS
            and self.at_least is None
            and self.at_most is None
        ):
            return measured == 0
        return in_range(measured, self.at_least, self.at_most)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    group_cols: Sequence[str] = (),
    measured_type: str = "double",
) -> DataFrame:
    """Run the checks and return ``check_name``, ``measured`` and ``passed`` for each batch and check.

    All checks share one aggregation except the duplicate checks. Adding a distinct count to that aggregation would
    make each task hold the aggregation state of all checks for every distinct value.
    """
    require_columns(df, [check.column for check in checks if check.column])

    def build_result(check: Check, measured: Column) -> dict[str, object]:
        return {
            "check_name": check.name,
            "measured": measured.cast(measured_type),
            "passed": check.passes(measured),
        }

    results = []
    agg_checks = {
        f"_metric_{index}": check
        for index, check in enumerate(checks)
        if check.metric not in DUPLICATE_METRICS
    }
    if agg_checks:
        metrics_df = df.groupBy(*group_cols).agg(
            *[check.aggregate().alias(name) for name, check in agg_checks.items()]
        )
        results.append(
            metrics_df.select(
                *group_cols,
                explode_records(
                    build_result(check, F.col(name))
                    for name, check in agg_checks.items()
                ),
            )
        )
    for check in checks:
        if check.metric in DUPLICATE_METRICS:
            value_counts_df = df.groupBy(*group_cols, check.column).agg(
                F.count(check.column).alias("_copies")
            )
            dup_counts_df = value_counts_df.groupBy(*group_cols).agg(
                check.aggregate().alias("_repeated")
            )
            results.append(
                dup_counts_df.select(
                    *group_cols,
                    explode_records([build_result(check, F.col("_repeated"))]),
                )
            )
    return union_batches(results)


def summarize_check_results(results_df: DataFrame) -> dict[str, object]:
    """Return the pass and fail counts of ``run_checks`` results, and the names of the failed checks."""
    failed = ~F.col("passed")
    summary_df = results_df.agg(
        F.count_if("passed").alias("passed"),
        F.count_if(failed).alias("failed"),
        F.array_sort(F.collect_set(F.when(failed, F.col("check_name")))).alias(
            "failed_checks"
        ),
    )
    return summary_df.first().asDict()


def failed_row_samples(
    df: DataFrame, checks: Sequence[Check], order: Sequence[str], size: int = 100
) -> DataFrame:
    """Return the first ``size`` failing rows per defect check, with ``check_name`` and total ``offending_rows``.

    For duplicate checks, every occurrence of a duplicated value counts as a violation.
    """
    require_columns(df, [check.column for check in checks if check.column])
    flagged_df, violations = df, {}
    for index, check in enumerate(checks):
        if check.metric in DUPLICATE_METRICS:
            flagged_df = flag_duplicates(flagged_df, check.column, f"_repeated_{index}")
            violations[check.name] = (
                F.col(f"_repeated_{index}") & F.col(check.column).isNotNull()
            )
        elif check.metric in DEFECT_METRICS:
            violations[check.name] = check.offence()
    failed_df = materialize(
        flagged_df.select(
            F.explode(all_matching_labels(violations)).alias("check_name"), *df.columns
        )
    )
    totals_df = failed_df.groupBy("check_name").agg(
        F.count("*").alias("offending_rows")
    )
    samples_df = top_k_per_group(
        failed_df, ["check_name"], size, *map(F.asc, order), place="_place"
    ).drop("_place")
    return totals_df.join(samples_df, "check_name")

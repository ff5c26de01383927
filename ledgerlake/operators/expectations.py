"""Row-level data quality expectations on raw strings, with row quarantine and per-batch load decisions.

These rules treat nulls as failures. For table-level thresholds on typed data,
where nulls are counted separately, see ``table_checks``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    all_matching_labels,
    as_column,
    is_true,
    explode_records,
)
from ledgerlake.functions.numeric import count_sum, exceeds_percent, percent, in_range
from ledgerlake.functions.parsing import parse_amount
from ledgerlake.functions.text import empty_to_null, is_blank, full_match
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.reshape import require_columns, union_batches

CHECK_TYPES = ("not_null", "unique", "between", "in_set", "regex", "length")
SEVERITIES = ("critical", "high", "medium")


@dataclass(frozen=True)
class Expectation:
    """A validation rule for a single column.

    ``not_null`` also fails blank strings. ``unique`` fails every occurrence of a duplicated value, including
    duplicate nulls. ``between`` checks an amount and ``length`` a character count against inclusive bounds, both
    optional. ``in_set`` requires an exact match, and an empty set allows any value. ``regex`` must match the
    full value, or only a prefix when ``whole`` is false. ``fix`` names a safe repair for failing values.
    """

    check_type: str
    column: str
    severity: str = "medium"
    minimum: float | None = None
    maximum: float | None = None
    values: Sequence[str] = ()
    pattern: str | None = None
    whole: bool = True
    fix: str | None = None

    def __post_init__(self) -> None:
        if self.check_type not in CHECK_TYPES:
            raise ValueError(
                f"unknown check {self.check_type!r}; use one of {', '.join(CHECK_TYPES)}"
            )
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"unknown severity {self.severity!r}; use one of {', '.join(SEVERITIES)}"
            )
        if self.check_type == "regex" and self.pattern is None:
            raise ValueError(f"{self.label} needs a pattern")

    @property
    def label(self) -> str:
        """The rule's identifier in a quarantine reason."""
        return f"{self.check_type}:{self.column}"

    def failure(self) -> Column:
        """Return a predicate that is true for failing rows. Raises for ``unique``, which depends on other rows."""
        value = as_column(self.column).cast("string")
        match self.check_type:
            case "not_null":
                return is_blank(value)
            case "between":
                is_valid = in_range(parse_amount(value), self.minimum, self.maximum)
            case "length":
                is_valid = in_range(F.length(value), self.minimum, self.maximum)
            case "in_set":
                is_valid = value.isin(*self.values) if self.values else F.lit(True)
            case "regex":
                is_valid = full_match(
                    value, self.pattern if self.whole else f"(?:{self.pattern})(?s:.*)"
                )
            case _:
                raise ValueError(f"{self.label} depends on other rows")
        return ~is_true(is_valid)


def run_suite(
    rows: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the suite and return ``failed_rows`` and ``passed`` for each batch and rule.

    All single-row rules share one aggregation. A ``unique`` rule pre-aggregates to value counts, so it shuffles
    only one column and even a heavily duplicated value collapses to one row.
    """
    require_columns(rows, [rule.column for rule in suite])

    def build_result(rule_no: int, rule: Expectation) -> dict[str, object]:
        metadata = {
            "check_type": rule.check_type,
            "column_name": rule.column,
            "severity": rule.severity,
        }
        return {
            "rule_no": rule_no,
            **metadata,
            "failed_rows": F.col(f"_failed_{rule_no}"),
        }

    numbered_rules = list(enumerate(suite, start=1))
    row_rules = [
        (rule_no, rule)
        for rule_no, rule in numbered_rules
        if rule.check_type != "unique"
    ]
    results = []
    if row_rules:
        failure_counts = [
            F.count_if(rule.failure()).alias(f"_failed_{rule_no}")
            for rule_no, rule in row_rules
        ]
        results.append(
            rows.groupBy(*by)
            .agg(*failure_counts)
            .select(*by, explode_records(build_result(*item) for item in row_rules))
        )
    for rule_no, rule in numbered_rules:
        if rule.check_type == "unique":
            duplicate_count = count_sum(
                F.when(F.col("_copies") > 1, F.col("_copies"))
            ).alias(f"_failed_{rule_no}")
            batch_counts = (
                _copies(rows, by, rule.column).groupBy(*by).agg(duplicate_count)
            )
            results.append(
                batch_counts.select(*by, explode_records([build_result(rule_no, rule)]))
            )
    if not results:
        types = {
            "rule_no": "int",
            **dict.fromkeys(("check_type", "column_name", "severity"), "string"),
        }
        null_cols = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in {**types, "failed_rows": "long"}.items()
        ]
        results.append(rows.limit(0).select(*by, *null_cols))
    return union_batches(results).withColumn("passed", F.col("failed_rows") == 0)


def flag_duplicates(
    rows: DataFrame, column: str, flag_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose value is duplicated within their batch. Nulls compare equal.

    Only the duplicated values are joined back. They are usually few enough to broadcast, which avoids the
    shuffle of wide rows that a window partitioned by the value would require.
    """
    duplicates = _copies(rows, by, column).filter(F.col("_copies") > 1)
    joined = lookup_join(rows, duplicates, [*by, column], match_nulls=True)
    return joined.withColumn(flag_col, F.col("_copies").isNotNull()).drop("_copies")


def quarantine(
    rows: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``held`` flag and a ``quarantine_reason`` listing the critical rules each row fails, in suite order."""
    require_columns(rows, [rule.column for rule in suite])
    flagged, failures = rows, {}
    for index, rule in enumerate(suite):
        if rule.severity != "critical":
            continue
        if rule.check_type == "unique":
            flagged = flag_duplicates(flagged, rule.column, f"_repeated_{index}", by)
            failure = F.col(f"_repeated_{index}")
        else:
            failure = rule.failure()
        failures[rule.label] = (
            failures[rule.label] | failure if rule.label in failures else failure
        )
    reason = empty_to_null(F.array_join(all_matching_labels(failures), "; "))
    return flagged.select(
        *map(as_column, rows.columns),
        reason.isNotNull().alias("held"),
        reason.alias("quarantine_reason"),
    )


def decide_load_actions(
    flagged: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    reject_above_pct: float = 20,
    alert_above_pct: float = 0,
) -> DataFrame:
    """Choose ``load_clean``, ``quarantine_and_load`` or ``reject_all`` for each batch of ``quarantine`` output.

    A quarantined row is a critical failure, so by default a single one triggers the alert. ``extra_aggs``
    are computed in the same pass.
    """
    is_rejected = exceeds_percent("held_rows", "total_rows", reject_above_pct)
    counts = flagged.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.count_if("held").alias("held_rows"),
        *extra_aggs,
    )
    return counts.withColumns(
        {
            "held_pct": percent("held_rows", "total_rows", places=1),
            "load_decision": F.when(is_rejected, "reject_all")
            .when(F.col("held_rows") == 0, "load_clean")
            .otherwise("quarantine_and_load"),
            "alert_required": exceeds_percent(
                "held_rows", "total_rows", alert_above_pct
            ),
            "loaded_rows": F.when(is_rejected, 0).otherwise(
                F.col("total_rows") - F.col("held_rows")
            ),
        }
    )


def _copies(rows: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    return rows.groupBy(*by, as_column(column)).agg(F.count("*").alias("_copies"))

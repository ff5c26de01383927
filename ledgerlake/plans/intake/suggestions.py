"""Suggest an initial expectation suite for a file from its column statistics.

The file is assumed to contain dirty data, so each rule describes the majority of values and lets outliers fail.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import explode_records
from ledgerlake.functions.parsing import DATE_PATTERN, parse_amount, parse_date
from ledgerlake.functions.text import is_blank
from ledgerlake.operators.expectations import SEVERITIES, Expectation
from ledgerlake.operators.profiling import count_rows_where, value_counts
from ledgerlake.operators.ranking import top_k_per_group
from ledgerlake.sources.scratch import materialize

# Minimum share of values needed to infer a rule. Formats use a lower threshold because malformed values are common.
USUAL_SHARE = 0.9
FORMAT_SHARE = 0.8
# A categorical code must occur at least once per this many rows, which also caps the number of codes per column.
ROWS_PER_CODE = 100


def suggest_suite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per suggested rule, with its severity, parameters and safe ``fix``.

    ``support`` is the share of the column's values that back the suggestion. A column that is nearly always
    populated and nearly unique is treated as the key, and only its rules are critical.
    """
    return suggest_rules_from_stats(compute_column_stats(df, columns))


def suggest_rules_from_stats(stats_df: DataFrame) -> DataFrame:
    """Suggest rules as in ``suggest_suite``, from precomputed ``compute_column_stats`` output."""
    is_key = F.col("is_key")
    is_amount = F.col("is_amount")
    expected_length = F.round("length.mean")
    null_severity = F.when(is_key, "critical").otherwise("medium")
    null_fix = F.when(is_amount, "fill_median")
    # Amounts are roughly log-normal: allow up to the next power of ten beyond four standard deviations.
    upper_bound = F.pow(
        10.0, F.ceil(F.col("magnitude.mean") + 4 * F.col("magnitude.spread"))
    )
    lower_bound = F.when(_share("negatives") <= 1 - USUAL_SHARE, 0.0).otherwise(
        -upper_bound
    )
    rules = [
        _rule("not_null", "is_required", null_severity, "filled", fix=null_fix),
        _rule("unique", "is_key", "critical", "distinct"),
        _rule(
            "between",
            "is_amount",
            "high",
            "numbers",
            minimum=lower_bound,
            maximum=upper_bound,
        ),
        _rule(
            "regex",
            "is_date",
            "high",
            "dates",
            pattern=DATE_PATTERN,
            fix="mark_invalid_date",
        ),
        _rule("in_set", "is_code", "high", "coded", allowed_values=F.to_json("codes")),
        _rule(
            "length",
            "is_fixed_length",
            "medium",
            "filled",
            minimum=expected_length,
            maximum=expected_length,
        ),
    ]
    # Nulls fail every rule, so skip columns that are often empty.
    populated_df = stats_df.filter(_share("filled") >= FORMAT_SHARE)
    return (
        populated_df.withColumns(_infer_column_roles())
        .select("column_name", explode_records(rules))
        .filter("applies")
        .drop("applies")
    )


def as_suite(suggestions_df: DataFrame) -> list[Expectation]:
    """Collect the suggestions (only a few per column) into a suite the gate can run, most severe first."""
    suite = [
        Expectation(
            row.check_type,
            row.column_name,
            row.severity,
            row.minimum,
            row.maximum,
            values=json.loads(row.allowed_values or "[]"),
            pattern=row.pattern,
            fix=row.fix,
        )
        for row in suggestions_df.collect()
    ]
    return sorted(
        suite,
        key=lambda rule: (
            SEVERITIES.index(rule.severity),
            rule.column,
            rule.check_type,
        ),
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics per ``column_name``, including the ``rows``, ``filled``, ``numbers`` and ``dates`` counts."""
    counts_df = materialize(
        value_counts(df, columns).withColumn("number", parse_amount("value"))
    )
    is_populated = ~is_blank("value")
    stats_df = counts_df.groupBy("column_name").agg(
        F.sum("value_count").alias("rows"),
        count_rows_where(is_populated).alias("filled"),
        F.count_if(is_populated).alias("distinct"),
        count_rows_where(F.col("number").isNotNull()).alias("numbers"),
        count_rows_where(F.col("number") < 0).alias("negatives"),
        count_rows_where(parse_date("value").isNotNull()).alias("dates"),
        _moments(F.log10(F.abs("number") + 1)).alias("magnitude"),
        _moments(F.when(is_populated, F.length("value").cast("double"))).alias(
            "length"
        ),
    )
    top_values_df = (
        top_k_per_group(
            counts_df.filter(is_populated),
            ["column_name"],
            ROWS_PER_CODE,
            F.desc("value_count"),
            F.asc("value"),
        )
        .groupBy("column_name")
        .agg(
            F.array_sort(F.collect_list(F.struct("value", "value_count"))).alias(
                "commonest"
            )
        )
    )
    frequent_values = F.filter(
        "commonest",
        lambda entry: entry["value_count"] * ROWS_PER_CODE >= F.col("filled"),
    )
    coded_count = F.aggregate(
        frequent_values["value_count"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return stats_df.join(top_values_df, "column_name", "left").withColumns(
        {"codes": frequent_values["value"], "coded": coded_count}
    )


def _rule(
    check_type: str,
    role: str,
    severity: Column | str,
    support_column: str,
    **parameters: object,
) -> dict[str, object]:
    """Build a rule for columns with the given role, with support computed from the ``support_column`` count."""
    rule_args = {
        name: parameters.get(name)
        for name in ("minimum", "maximum", "allowed_values", "pattern", "fix")
    }
    rule_fields = {"check_type": check_type, "severity": severity, **rule_args}
    return {**rule_fields, "support": _share(support_column), "applies": F.col(role)}


def _infer_column_roles() -> dict[str, Column]:
    """Return boolean expressions that infer a column's roles from ``compute_column_stats`` output."""
    is_numeric = _share("numbers") >= FORMAT_SHARE
    is_date = _share("dates") >= FORMAT_SHARE
    is_required = _share("filled") >= USUAL_SHARE
    is_identifier = ~is_date & (
        ~is_numeric | F.col("column_name").rlike("(?i)(^|_)(id|key|no)$")
    )
    is_categorical = (
        ~is_numeric
        & ~is_date
        & (_share("coded") >= USUAL_SHARE)
        & (_share("distinct") <= 0.5)
    )
    return {
        "is_required": is_required,
        "is_key": is_identifier & is_required & (_share("distinct") >= USUAL_SHARE),
        "is_amount": is_numeric & ~is_identifier,
        "is_date": is_date,
        "is_code": is_categorical,
        "is_fixed_length": is_identifier
        & ~is_categorical
        & (F.col("length.spread") < 0.5),
    }


def _share(count: str) -> Column:
    """Return ``filled`` as a share of all rows, or any other count as a share of the populated rows."""
    return F.try_divide(count, "rows" if count == "filled" else "filled")


def _moments(value: Column) -> Column:
    """Aggregate the ``mean`` and standard deviation (``spread``) of ``value``, weighted by ``value_count``."""
    row_count = count_rows_where(value.isNotNull())
    mean, mean_square = (
        F.try_divide(F.sum(term * F.col("value_count")), row_count)
        for term in (value, value * value)
    )
    return F.struct(
        mean.alias("mean"),
        F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0))).alias("spread"),
    )

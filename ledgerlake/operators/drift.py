"""Drift detection between two versions of a table: distribution drift, value set changes and new categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructField

from ledgerlake.functions.columns import any_of, as_column, is_true, explode_records
from ledgerlake.functions.numeric import finite_or_null, scaled_percent
from ledgerlake.operators.order_statistics import running_totals
from ledgerlake.operators.reshape import cells, text_columns, union_labelled
from ledgerlake.sources.literals import create_local_df

SIDES = ("baseline", "current")
# Values are unpivoted into three columns by type: decimals and integers, floats, and everything else as strings.
VALUE_SLOTS = ("exact", "real", "label")


def compare_columns(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each side's ``_rows``, ``_values``, ``_distinct`` and ``_mean``, and their ``distance``, per column.

    The distance ranges from 0 to 1: the exact Kolmogorov-Smirnov statistic for numeric columns, and the
    Jensen-Shannon distance for all others. It excludes nulls and non-finite numbers, and is null if either side has
    no remaining values. All columns are computed in a single scan, without sampling.
    """
    numeric_cols = [
        name
        for name in columns
        if isinstance(baseline.schema[name].dataType, NumericType)
    ]
    distance = F.when(
        F.col("column_name").isin(numeric_cols), _kolmogorov_smirnov()
    ).otherwise(_jensen_shannon())
    both_have_values = (F.sum("baseline") > 0) & (F.sum("current") > 0)
    return (
        running_totals(
            _counts_per_side(baseline, current, columns),
            ["column_name"],
            VALUE_SLOTS,
            SIDES,
        )
        .groupBy("column_name")
        .agg(
            *_summary_aggregates("baseline"),
            *_summary_aggregates("current"),
            F.when(both_have_values, distance).alias("distance"),
        )
    )


def distribution_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    threshold: float = 0.1,
) -> DataFrame:
    """Flag columns whose distance from the baseline exceeds ``threshold``, and report the share of drifted columns."""
    return (
        compare_columns(baseline, current, columns)
        .select("column_name", "baseline_values", "current_values", "distance")
        .withColumn("drifted", is_true(F.col("distance") > threshold))
        .withColumn(
            "drift_share", global_aggregate(F.count_if("drifted")) / len(columns)
        )
    )


def value_set_drift(
    before: DataFrame, after: DataFrame, sides: Sequence[str] = ("before", "after")
) -> DataFrame:
    """For each shared string column, count each side's distinct non-null values and those found only on that side.

    ``drift_share`` is the number of columns whose value sets differ, as a fraction of all shared columns of any type.
    """
    shared_cols = [name for name in before.columns if name in after.columns]
    string_cols = [name for name in text_columns(before) if name in shared_cols]
    non_null_or_placeholder = F.col("value").isNotNull() | F.col("_side").isNull()
    values = cells(
        _union_sides(before, after, string_cols), string_cols, ["_side"]
    ).filter(non_null_or_placeholder)
    presence = values.groupBy("column_name", "value").agg(
        F.min("_side").alias("first"), F.max("_side").alias("last")
    )
    only_before = F.count_if(F.col("last") == 0)
    only_after = F.count_if(F.col("first") == 1)
    drifted_count = global_aggregate(F.count_if("drifted"))
    return (
        presence.groupBy("column_name")
        .agg(
            F.count_if(F.col("first") == 0).alias(f"{sides[0]}_values"),
            F.count_if(F.col("last") == 1).alias(f"{sides[1]}_values"),
            only_before.alias(f"only_in_{sides[0]}"),
            only_after.alias(f"only_in_{sides[1]}"),
            (only_before + only_after > 0).alias("drifted"),
        )
        .withColumn(
            "drift_share",
            scaled_percent(drifted_count, F.lit(len(shared_cols)), places=0) / 100,
        )
    )


def new_categories(df: DataFrame, columns: Sequence[str], batch_date: str) -> DataFrame:
    """Return non-null values first seen after the earliest batch, with their first-seen date and its row count."""
    first_batch_date = df.agg(F.min(batch_date)).scalar()
    daily_counts = (
        cells(df, columns, [batch_date])
        .groupBy("column_name", "value", batch_date)
        .count()
    )
    return (
        daily_counts.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.min(batch_date).alias("first_seen_date"),
            F.min_by("count", batch_date).alias("first_day_rows"),
        )
        .filter(F.col("first_seen_date") > first_batch_date)
    )


def global_aggregate(aggregate: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window. Intended for small reports with one row per column."""
    return aggregate.over(Window.partitionBy())


def _union_sides(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both tables as ``_side`` 0 and 1, plus an all-null placeholder row so empty columns are still reported."""
    sides = {
        index: df.select(*map(as_column, columns))
        for index, df in enumerate((first, second))
    }
    placeholder = create_local_df(first.sparkSession, [[None]], "_side int")
    return union_labelled(sides, "_side").unionByName(
        placeholder, allowMissingColumns=True
    )


def _counts_per_side(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count rows per column and value as ``<side>_rows``. ``<side>`` holds the same count, or 0 for missing values."""
    has_value = any_of(F.col(slot).isNotNull() for slot in VALUE_SLOTS)
    return (
        _union_sides(baseline, current, columns)
        .select(
            "_side",
            explode_records(_typed_cell(baseline.schema[name]) for name in columns),
        )
        .groupBy("column_name", *VALUE_SLOTS)
        .agg(
            *[
                F.count_if(F.col("_side") == index).alias(f"{side}_rows")
                for index, side in enumerate(SIDES)
            ]
        )
        .withColumns(
            {
                side: F.when(has_value, F.col(f"{side}_rows")).otherwise(0)
                for side in SIDES
            }
        )
    )


def _summary_aggregates(side: str) -> list[Column]:
    weight = F.col(side)
    weighted_sum = F.coalesce(
        F.sum(F.col("exact") * weight).cast("double"), F.sum(F.col("real") * weight)
    )
    return [
        F.sum(f"{side}_rows").alias(f"{side}_rows"),
        F.sum(weight).alias(f"{side}_values"),
        F.count_if(weight > 0).alias(f"{side}_distinct"),
        F.try_divide(weighted_sum, F.sum(weight)).alias(f"{side}_mean"),
    ]


def _typed_cell(field: StructField) -> dict[str, object]:
    """Map a field to the value column for its type. Decimals stay exact, since two may round to the same double."""
    cell = {
        "column_name": field.name,
        "exact": F.lit(None).cast("decimal(1,0)"),
        "real": F.lit(None).cast("double"),
        "label": F.lit(None).cast("string"),
    }
    if isinstance(field.dataType, DecimalType | IntegralType):
        return {**cell, "exact": as_column(field.name)}
    if isinstance(field.dataType, NumericType):
        return {**cell, "real": finite_or_null(field.name)}
    return {**cell, "label": as_column(field.name).cast("string")}


def _kolmogorov_smirnov() -> Column:
    """Return the maximum difference between the empirical CDFs, dividing only at the end to limit rounding error."""
    baseline_total, current_total = (
        F.col(f"{side}_total").cast("double") for side in SIDES
    )
    scaled_diff = F.abs(
        F.col("baseline_so_far") * current_total
        - F.col("current_so_far") * baseline_total
    )
    return F.max(F.try_divide(scaled_diff, baseline_total * current_total))


def _jensen_shannon() -> Column:
    probabilities = [
        F.try_divide(F.col(side), F.col(f"{side}_total")) for side in SIDES
    ]
    mixture = (probabilities[0] + probabilities[1]) / 2
    kl_terms = [
        F.when(p > 0, p * F.log2(F.try_divide(p, mixture))).otherwise(0.0)
        for p in probabilities
    ]
    return F.sqrt(F.greatest(F.sum(kl_terms[0] + kl_terms[1]) / 2, F.lit(0.0)))

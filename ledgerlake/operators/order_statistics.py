"""Medians and cumulative counts for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import hot_key_condition, join_aggregates, lookup_join
from ledgerlake.sources.parquet import measured
from ledgerlake.sources.scratch import materialize

# A double has 15 significant digits, so amounts at or above this limit can lose cent precision.
EXACT_DOUBLE_LIMIT = 1e13


def running_totals(
    counts: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_so_far`` and ``<weight>_total`` per group, without requiring a group to fit in one task.

    ``counts`` has one row per key and ``order`` value. It is range-partitioned evenly, and a row's running total is
    the cumulative sum within its partition plus the totals of the preceding partitions. The partitions are
    materialized so that their ids remain stable if an executor is lost.
    """
    partitioned = materialize(
        counts.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            *keys,
            "_slice",
            *[
                (F.sum(name).over(window.orderBy("_slice")) - F.col(name)).alias(
                    f"{name}_so_far"
                )
                for name in weights
            ],
            *[F.sum(name).over(window).alias(f"{name}_total") for name in weights],
        )
    )
    local_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(local_window)
        for name in weights
    }
    return (
        lookup_join(partitioned, offsets, [*keys, "_slice"], "inner", match_nulls=True)
        .withColumns(running_sums)
        .drop("_slice")
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's interpolated ``median`` and its ``lower_median``, the nearest value at or below it.

    Groups with only nulls are omitted. A normal group is sorted in a single task, while a skewed group is aggregated
    to value counts and ranked by ``running_totals``. ``df`` is scanned more than once, so materialize or cache it.
    """
    values = df.select(*keys, F.col(column).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    is_hot = hot_key_condition(values, keys)
    window = Window.partitionBy(*keys).orderBy("_value")
    ranked = (values if is_hot is None else values.filter(~is_hot)).withColumns(
        {
            "_rows": F.lit(1),
            "_rows_so_far": F.row_number().over(window),
            "_rows_total": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    if is_hot is not None:
        counts = (
            values.filter(is_hot)
            .groupBy(*keys, "_value")
            .agg(F.count("*").alias("_rows"))
        )
        ranked = ranked.unionByName(running_totals(counts, keys, ["_value"], ["_rows"]))

    midpoint = F.col("_rows_total") / 2
    middle_rows = ranked.filter(
        midpoint.between(F.col("_rows_so_far") - F.col("_rows"), F.col("_rows_so_far"))
    )
    return middle_rows.groupBy(*keys).agg(
        ((F.min("_value") + F.max("_value")) / 2).cast("double").alias("median"),
        F.min("_value").alias("lower_median"),
    )


def approx_median(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 1000
) -> DataFrame:
    """Compute each group's ``value_count`` and ``approx_median``.

    The median is an actual value from the group, with a relative rank error of at most 1/accuracy. It is computed in
    one pass with a fixed-size sketch per group. The sketch stores doubles, so the rare groups whose estimate is too
    large to represent an amount exactly fall back to ``exact_median``.
    """
    estimates = df.groupBy(*keys).agg(
        F.count(column).alias("value_count"),
        F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias(
            "estimate"
        ),
    )
    is_imprecise = F.abs("estimate") >= EXACT_DOUBLE_LIMIT
    estimates, get_imprecise_count = measured(estimates, F.count_if(is_imprecise))
    estimates = materialize(estimates)
    median = F.col("estimate").try_cast(df.schema[column].dataType)
    if get_imprecise_count():
        fallback_df = lookup_join(
            df,
            estimates.filter(is_imprecise).select(*keys),
            keys,
            "left_semi",
            match_nulls=True,
        )
        estimates = join_aggregates(
            estimates, exact_median(materialize(fallback_df), keys, column), keys
        )
        median = F.coalesce("lower_median", median)
    return estimates.select(*keys, "value_count", median.alias("approx_median"))

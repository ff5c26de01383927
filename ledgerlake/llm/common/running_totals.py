"""Distributed running totals and ranks that avoid moving an entire group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group. An amount of 1 gives zero-based ranks.

    Rows are range-partitioned evenly and materialized to fix the partition boundaries. Running totals are computed
    within each partition, then offset by the totals of the preceding partitions.
    """
    ranged_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    totals_df = ranged_df.groupBy(*by, "_range").agg(F.sum(amount).alias("_total"))
    offset_df = totals_df.select(
        *by,
        "_range",
        _exclusive_running_sum(F.col("_total"), by, ["_range"]).alias("_shift"),
    )
    local_sums_df = ranged_df.withColumn(
        output_col, _exclusive_running_sum(amount, [*by, "_range"], order)
    )
    joined_df = lookup_join(local_sums_df, offset_df, [*by, "_range"], match_nulls=True)
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )


def _exclusive_running_sum(
    amount: Column, by: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount

"""Data profiling for undocumented tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_column, explode_records
from ledgerlake.functions.numeric import (
    MONEY,
    count_sum,
    finite_or_null,
    percent,
    rounded_quotient,
)
from ledgerlake.functions.parsing import parse_amount
from ledgerlake.functions.sketches import distinct_sketch, value_hash
from ledgerlake.functions.text import empty_to_null
from ledgerlake.operators.ranking import top_k_per_group
from ledgerlake.operators.reshape import cells
from ledgerlake.sources.literals import create_local_df


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value_count`` per ``column_name`` and ``value``, treating empty strings as null.

    This is the one shuffle the profiles build on. It partitions by value, and downstream steps parse each
    distinct value only once. Without ``group_cols``, every column is included even when the input is empty.
    """
    counts_df = (
        cells(df, columns, group_cols)
        .groupBy(*group_cols, "column_name", empty_to_null("value").alias("value"))
        .agg(F.count("*").alias("value_count"))
    )
    if group_cols:
        return counts_df
    placeholders = [(name, None, 0) for name in columns]
    return counts_df.union(
        create_local_df(
            df.sparkSession, placeholders, "column_name string, value string, n bigint"
        )
    )


def count_rows_where(condition: Column) -> Column:
    """Return an aggregate over ``value_counts`` that counts the input rows whose value meets the condition."""
    return count_sum(F.when(condition, F.col("value_count")))


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Profile string columns: null counts, exact distinct counts, inferred type and statistics for numeric columns.

    A column is inferred as numeric when more than half of all its rows parse as an amount.
    """
    number = F.col("number")
    stats_df = (
        value_counts(df, columns, group_cols)
        .withColumn("number", parse_amount("value"))
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum("value_count").alias("total_rows"),
            count_rows_where(F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
            count_rows_where(number.isNotNull()).alias("numbers"),
            count_rows_where(number < 0).alias("negatives"),
            F.min(number).alias("least"),
            F.max(number).alias("greatest"),
            F.sum(number * F.col("value_count")).alias("sum"),
        )
    )
    is_numeric = F.col("numbers") * 2 > F.col("total_rows")
    return stats_df.select(
        *group_cols,
        "column_name",
        "total_rows",
        "null_count",
        percent("null_count", "total_rows", places=1).alias("null_pct"),
        "distinct_count",
        percent("distinct_count", "total_rows", places=1).alias("distinct_pct"),
        F.when(is_numeric, "numeric").otherwise("string").alias("inferred_type"),
        F.when(is_numeric, F.col("least")).alias("min_value"),
        F.when(is_numeric, F.col("greatest")).alias("max_value"),
        F.when(is_numeric, rounded_quotient("sum", "numbers").cast(MONEY)).alias(
            "mean_value"
        ),
        F.when(is_numeric, F.col("negatives")).alias("negative_count"),
    )


def profile_top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Return the k most frequent non-empty values of each column, breaking ties by ascending value."""
    counts_df = value_counts(df, columns).filter(F.col("value").isNotNull())
    top_values_df = top_k_per_group(
        counts_df, ["column_name"], k, F.desc("value_count"), F.asc("value")
    )
    return top_values_df.select("column_name", "place", "value", "value_count")


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return exact null counts and approximate distinct counts for all columns, shuffling sketches instead of values."""
    hashes_df = df.select(
        *[
            value_hash(name).alias(f"hash_{index}")
            for index, name in enumerate(df.columns)
        ]
    )
    stats_df = hashes_df.agg(
        F.count("*").alias("rows"),
        *[
            F.count(name).alias(f"filled_{index}")
            for index, name in enumerate(hashes_df.columns)
        ],
        *[
            distinct_sketch(name).alias(f"sketch_{index}")
            for index, name in enumerate(hashes_df.columns)
        ],
    )
    return stats_df.select(
        explode_records(
            {
                "column_name": name,
                "total_rows": F.col("rows"),
                "null_count": F.col("rows") - F.col(f"filled_{index}"),
                "approx_distinct": F.hll_sketch_estimate(f"sketch_{index}"),
            }
            for index, name in enumerate(df.columns)
        )
    )


def null_rates(df: DataFrame) -> DataFrame:
    """Compute ``total_rows``, ``null_count`` and ``null_pct`` for each column in a single pass."""
    non_null_counts = [
        F.count(as_column(name)).alias(f"filled_{index}")
        for index, name in enumerate(df.columns)
    ]
    per_column = explode_records(
        {
            "column_name": name,
            "total_rows": F.col("rows"),
            "null_count": F.col("rows") - F.col(f"filled_{index}"),
        }
        for index, name in enumerate(df.columns)
    )
    counts_df = df.agg(F.count("*").alias("rows"), *non_null_counts).select(per_column)
    return counts_df.withColumn("null_pct", percent("null_count", "total_rows"))


def value_distribution(
    df: DataFrame, columns: Sequence[str], null_label: str = "UNKNOWN"
) -> DataFrame:
    """Return the ``row_count`` per value of the given categorical columns, reporting nulls as ``null_label``."""
    value_or_label = F.coalesce("value", F.lit(null_label)).alias("value")
    return (
        cells(df, columns)
        .groupBy("column_name", value_or_label)
        .agg(F.count("*").alias("row_count"))
    )


def profile_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns, over the rows where both are finite.

    The result is null if either column is constant over those rows, where Spark's ``corr`` would fail with a
    division by zero.
    """
    finite_df = df.select(*[finite_or_null(name).alias(name) for name in columns])
    pairs = []
    for col_a, col_b in combinations(sorted(columns), 2):
        both_finite = as_column(col_a).isNotNull() & as_column(col_b).isNotNull()
        x = F.when(both_finite, as_column(col_a))
        y = F.when(both_finite, as_column(col_b))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = F.when(
            has_variance,
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
        )
        name_cols = [F.lit(col_a).alias("column_a"), F.lit(col_b).alias("column_b")]
        pairs.append(
            F.struct(
                *name_cols, F.count(x).alias("pair_rows"), pearson.alias("correlation")
            )
        )
    return finite_df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))

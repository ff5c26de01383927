"""Parquet reads, full-table overwrites and date partition overwrites."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ledgerlake.functions.columns import as_column
from ledgerlake.sources.files import exists
from ledgerlake.sources.sizing import rebalance_for_write

# A date partition value: a date, an ISO date string, or None for the null partition.
DateLike = date | str | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's date format; years before 0 and after 9999 are signed.
DATE_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"


def measured(df: DataFrame, metric: Column) -> tuple[DataFrame, Callable[[], Any]]:
    """Attach an observed metric and return the DataFrame with a function that fetches the value after the write.

    Call this immediately before writing: only the final stage avoids double-counting retried tasks. The value
    may be None for empty input.
    """
    observation = Observation()
    return df.observe(observation, metric.alias("value")), lambda: observation.get.get(
        "value"
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, keeping all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*map(as_column, schema.names))


def build_date_filter(column: str, dates: Collection[DateLike]) -> Column:
    """Build a predicate that matches the given dates.

    The predicate supports partition pruning. If the column is a date derived from a timestamp, the min/max date
    range is pushed down to that timestamp.
    """
    iso_dates = sorted({str(day) for day in dates if day is not None})
    if not all(re.fullmatch(DATE_PATTERN, iso_date) for iso_date in iso_dates):
        raise ValueError(f"not all of {dates} are dates")
    date_literals = ", ".join(f"DATE '{iso_date}'" for iso_date in iso_dates)
    in_range = f"`{column}` >= least(NULL, {date_literals}) AND `{column}` <= greatest(NULL, {date_literals})"
    predicate = (
        F.expr(f"{in_range} AND `{column}` IN ({date_literals})")
        if iso_dates
        else F.lit(False)
    )
    return predicate | F.col(column).isNull() if None in dates else predicate


def read_partition(
    spark: SparkSession, path: str, date_col: str, day: DateLike
) -> DataFrame:
    """Read a single partition of a date-partitioned table."""
    return spark.read.parquet(path).filter(build_date_filter(date_col, [day]))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others unchanged."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def replace_dates(
    df: DataFrame, path: str, date_col: str, dates: Collection[DateLike] | None = None
) -> set[DateLike]:
    """Overwrite the given date partitions, or the whole table if ``dates`` is None, and return the dates written.

    Rows for other dates are ignored. Unlike a plain dynamic overwrite, this also truncates any requested
    partition that no longer has rows. Truncated partitions are not included in the result.
    """
    if df.schema[date_col].dataType != DateType():
        raise TypeError(f"{date_col} must be a date column")
    requested_dates = {day and str(day) for day in dates or ()}
    filtered = df if dates is None else df.filter(build_date_filter(date_col, dates))
    observed, get_written_dates = measured(
        rebalance_for_write(filtered, date_col), collect_distinct_dates(date_col)
    )
    mode = "static" if dates is None else "dynamic"
    observed.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        date_col
    ).parquet(path)

    written_dates: set[DateLike] = {day for (day,) in get_written_dates() or ()}
    for day in requested_dates - written_dates:
        partition_path = f"{path}/{date_col}={day or NULL_PARTITION}"
        if exists(df.sparkSession, partition_path):
            overwrite_table(df.drop(date_col).limit(0), partition_path)
    return written_dates


def publish_date_partitions(
    df: DataFrame, path: str, date_col: str, dates: Collection[DateLike] | None = None
) -> DataFrame:
    """Overwrite partitions with ``replace_dates`` and read back the whole table."""
    replace_dates(df, path, date_col, dates)
    return read_parquet(df.sparkSession, path, df.schema)


def collect_distinct_dates(column: str, condition: Column | None = None) -> Column:
    """Build an aggregate of distinct dates, optionally limited to rows matching ``condition``.

    Each date is a string wrapped in a struct. The result size is bounded by the number of calendar dates.
    """
    date_struct = F.struct(F.col(column).cast("string").alias("day"))
    return F.collect_set(
        date_struct if condition is None else F.when(condition, date_struct)
    )

"""Helpers for unioning and unpivoting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.columns import as_column
from ledgerlake.functions.text import empty_to_null


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def union_labelled(batches: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union the batches with ``union_batches``, adding each batch's key as the first column."""
    return union_batches(
        batch.select(F.lit(key).alias(label_col), "*") for key, batch in batches.items()
    )


def cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_name`` and string ``value`` rows, so one scan covers all columns."""
    text_df = df.select(
        *id_cols, *[as_column(name).cast("string").alias(name) for name in columns]
    )
    return text_df.unpivot(list(id_cols), None, "column_name", "value")


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def empty_strings_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert empty strings to null in the given columns, as a CSV reader would."""
    return df.withColumns({name: empty_to_null(name) for name in columns})


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if a column is missing; a rule on a missing column must never pass silently."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")

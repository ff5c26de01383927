"""Top-k ranking and deduplication by key.

Spark optimizes a ``row_number`` filter into a window group limit on both sides of the shuffle, so each
map task emits at most k rows per key. Even for a heavily skewed key, the reducer receives no more than
k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_of


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Return the first k rows in the given order, ranked in ``place``. The window runs over only those k rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order: Column, place: str = "place"
) -> DataFrame:
    """Return the first k rows of each group, with their row number in the column named by ``place``."""
    ranked_df = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(place) <= k)


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], keep_unkeyed: bool = False
) -> DataFrame:
    """Keep the latest row per key by ``order``, with nulls sorting lowest. Exactly one row is kept, even on ties.

    Rows with a null key are not treated as duplicates: they are dropped, or passed through with ``keep_unkeyed``.
    """
    return _dedup_by_key(
        df, keys, [F.desc_nulls_last(name) for name in order], keep_unkeyed
    )


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], keep_unkeyed: bool = False
) -> DataFrame:
    """Keep the earliest row per key by ``order``. Otherwise behaves like ``dedup_latest``."""
    return _dedup_by_key(
        df, keys, [F.asc_nulls_first(name) for name in order], keep_unkeyed
    )


def _dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep_unkeyed: bool
) -> DataFrame:
    has_key = all_of(F.col(name).isNotNull() for name in keys)
    deduped_df = top_k_per_group(
        df.filter(has_key), keys, 1, *order, place="_place"
    ).drop("_place")
    return deduped_df.unionByName(df.filter(~has_key)) if keep_unkeyed else deduped_df

"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from ledgerlake.functions.columns import all_of, as_column
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.sources.parquet import measured
from ledgerlake.sources.scratch import materialize_if_needed
from ledgerlake.sources.sizing import fits_broadcast, get_shuffle_partitions

# Keys with at most this many rows are not worth salting. The session config overrides the default.
HOT_KEY_SETTING = "spark.ledgerlake.hotKeyRows"
HOT_KEY_ROWS = 10_000
# A larger key is hot when its row count exceeds the average rows per reducer divided by this factor.
KEYS_PER_REDUCER = 4
# Salts are hash-partitioned. With one salt per reducer, some reducers would get several and others none.
SALTS_PER_REDUCER = 16


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on the key columns that matches every hot key, or None if there are none.

    The threshold is relative to the average rows per reducer, so the number of reducers bounds the number of hot
    keys. Keys are counted by hash, so the extra pass shuffles only two numbers per key. A hash collision merely causes
    a normal key to be treated as hot. The pass is skipped if the input is small enough to broadcast.
    """
    if fits_broadcast(df):
        return None
    spark = df.sparkSession
    max_hot_keys = KEYS_PER_REDUCER * get_shuffle_partitions(spark)
    key_hash = F.xxhash64(
        *[as_column(name).cast(df.schema[name].dataType) for name in keys]
    )
    key_counts, get_total_rows = measured(
        df.groupBy(key_hash.alias("key_hash")).count(), F.sum("count")
    )
    candidates = key_counts.filter(
        F.col("count") > int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    )
    top_keys = candidates.orderBy(F.desc("count")).take(max_hot_keys)
    threshold = get_total_rows() / max_hot_keys if top_keys else 0
    hot_hashes = [key for key, count in top_keys if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; ``how`` is left, inner, left_semi or left_anti.

    A lookup known to be small is broadcast, so ``df`` is not shuffled. A lookup derived from large input is
    materialized first to measure its actual size. If it is still too large, hot keys are salted across all
    reducers and their lookup rows are replicated for every salt. If ``df`` is expensive to compute, pass a table
    with the same keys as ``keys_from`` to detect hot keys from it instead.

    The salt is a hash of the row's hashable columns and its input partition id. This spreads even exact duplicates
    and, unlike a random salt, partitions rows the same way when a task is recomputed.
    """
    lookup = materialize_if_needed(lookup)
    if fits_broadcast(lookup):
        return _join(df, F.broadcast(lookup), keys, how, match_nulls)

    is_hot = hot_key_condition(df if keys_from is None else keys_from, keys)
    if is_hot is None:
        return _join(df, lookup, keys, how, match_nulls)

    num_salts = SALTS_PER_REDUCER * get_shuffle_partitions(df.sparkSession)
    hashable_cols = [
        as_column(field.name) for field in df.schema if _can_hash(field.dataType)
    ]
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted = df.withColumn("_salt", F.when(is_hot, row_salt).otherwise(0))
    replicated_lookup = lookup.withColumn("_salt", F.explode(all_salts))
    return _join(salted, replicated_lookup, [*keys, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregates, each with one row per key, using null-safe equality."""
    return _join(left, right, keys, how, match_nulls=True)


def orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign keys missing from ``parent``, with the number of ``child_rows`` referencing each.

    Aggregates the union of both sides instead of joining them, so a hot key shuffles only one row per task.
    """
    keys = {
        False: child.select(F.col(foreign_key).alias("key")),
        True: parent.select(F.col(parent_key).alias("key")),
    }
    return (
        union_labelled(keys, "is_parent")
        .filter(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("orphan_key"))
        .agg(
            F.count("*").alias("child_rows"), F.bool_or("is_parent").alias("has_parent")
        )
        .filter(~F.col("has_parent"))
        .drop("has_parent")
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    aliases = {name: f"_right_{index}" for index, name in enumerate(keys)}
    key_pairs = [(as_column(name), F.col(alias)) for name, alias in aliases.items()]
    condition = all_of(
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _can_hash(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_can_hash(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _can_hash(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)

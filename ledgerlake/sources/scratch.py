"""Scratch tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import overridden
from ledgerlake.sources.files import new_folder_until_done, create_temp_dir
from ledgerlake.sources.parquet import (
    measured,
    publish_date_partitions,
    overwrite_table,
)
from ledgerlake.sources.sizing import fits_broadcast, is_table_scan

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, label: str = "work") -> str:
    """Return a unique directory path accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` succeeds, or on application exit if there is no scope.
    """
    if scope_dir := _scope.get():
        return f"{scope_dir}/{label}-{uuid4().hex}"
    return create_temp_dir(spark, _shared_root(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on success so that long-running streams do not accumulate them."""
    with new_folder_until_done(spark, _shared_root(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch directory for trial runs that do not set one."""
    return output_dir or create_scratch_dir(spark, "output")


def publish_table(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the named table in the output directory and read it back."""
    return overwrite_table(
        rows, f"{resolve_output_dir(rows.sparkSession, output_dir)}/{name}"
    )


def publish_daily(
    rows: DataFrame, output_dir: str | None, name: str, by: str, run_date: date | None
) -> DataFrame:
    """Overwrite the ``run_date`` partition, or all partitions if it is None, and read back the whole table."""
    path = f"{resolve_output_dir(rows.sparkSession, output_dir)}/{name}"
    return publish_date_partitions(rows, path, by, [run_date] if run_date else None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, computing it once and truncating its lineage."""
    return overwrite_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the row count observed during the write."""
    rows, get_row_count = measured(rows, F.count("*"))
    return materialize(rows), get_row_count() or 0


def materialize_buckets(rows: DataFrame, count: int, by: Column) -> list[DataFrame]:
    """Materialize the DataFrame into ``count`` hash buckets. Each preserves row order and has its own files."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows = rows.withColumn("scratch_part", F.pmod(F.xxhash64(by), F.lit(count)))
    # Allow one concurrent writer per bucket so that tasks do not have to sort by bucket.
    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(count + 1)}
    ):
        rows.write.partitionBy("scratch_part").parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return [
        materialized.filter(F.col("scratch_part") == bucket).drop("scratch_part")
        for bucket in range(count)
    ]


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope(spark):
        return overwrite_table(step(), path)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is broadcastable or a plain scan, so joins are planned on known sizes."""
    return rows if fits_broadcast(rows) or is_table_scan(rows) else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame shared by several outputs and unpersist it on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="ledgerlake-")

"""Spark settings that keep a multi-step operator's disk and memory usage close to that of its largest step."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from ledgerlake.session import overridden

LOW_FOOTPRINT_SETTINGS = {
    # Each step's output is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each batch has several off-heap copies, and both the JVM and Python allocators retain their peak allocation.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def low_footprint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables eager shuffle cleanup, zstd Parquet compression and small Arrow batches."""
    return overridden(spark, LOW_FOOTPRINT_SETTINGS)

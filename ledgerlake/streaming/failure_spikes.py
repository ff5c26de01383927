"""Streaming alerts for merchants whose failure rate within a clock hour exceeds a threshold.

An alert is raised as soon as a window exceeds the threshold, and retracted if later rows bring the rate back down.
Batches must be processed in ingestion order.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import elapsed_units, hour_start, timestamp_ntz_literal
from ledgerlake.functions.numeric import exceeds_percent
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.plans.measures import measures
from ledgerlake.session import overridden
from ledgerlake.sources.scratch import cached
from ledgerlake.sources.sizing import get_shuffle_partitions
from ledgerlake.streaming.batches import start_foreach_batch


def start(
    transactions_df: DataFrame,
    output_dir: str,
    threshold_pct: float = 30,
    tolerance_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``alerts/`` with one row per merchant and hour whose failure rate exceeds ``threshold_pct``."""

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("alert_date", F.col("window_start").cast("date"))
        ) as hourly_df:
            # A window's txn_count increases monotonically, so it serves as the version column.
            exceeds_threshold = exceeds_percent(
                "failed_count", "txn_count", threshold_pct
            )
            _get_alerts_table(batch_df.sparkSession, output_dir).upsert(
                hourly_df, ["txn_count"], keep=exceeds_threshold
            )

    with overridden(
        transactions_df.sparkSession,
        _get_state_store_conf(transactions_df.sparkSession),
    ):
        return start_foreach_batch(
            count_hourly_failures(transactions_df, tolerance_hours),
            upsert_alerts,
            output_dir,
            every,
            mode="update",
        )


def count_hourly_failures(
    transactions_df: DataFrame, tolerance_hours: int = 24
) -> DataFrame:
    """Compute running counts per merchant and event-time hour for rows ingested within the tolerance of their event time.

    One row's event time may lead its ingestion time by the full tolerance, and the next may lag by as much.
    A watermark of twice the tolerance therefore bounds the state without dropping any eligible row.
    """
    event_time = F.col("txn_timestamp")
    ingestion_time = F.col("ingestion_timestamp")
    tolerance = timedelta(hours=tolerance_hours)
    # Watermarks require TIMESTAMP rather than TIMESTAMP_NTZ and initially drop all rows before 1970. Counting minutes
    # from year 1 avoids losing those rows and is independent of the session time zone.
    watermark_time = F.timestamp_seconds(
        elapsed_units("minute", timestamp_ntz_literal(date.min), event_time) * 60
    )
    return (
        transactions_df.filter(
            F.col("merchant_id").isNotNull()
            & ingestion_time.between(event_time - tolerance, event_time + tolerance)
        )
        .withColumns(
            {"instant": watermark_time, "window_start": hour_start(event_time)}
        )
        .withWatermark("instant", f"{2 * tolerance_hours} hours")
        .groupBy("merchant_id", "window_start", F.window("instant", "1 hour"))
        .agg(
            *measures(
                txn_count="total_txns",
                failed_count="failed_txns",
                failure_rate_pct="failure_rate_pct",
            )
        )
        .drop("window")
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the active alerts."""
    return _get_alerts_table(spark, output_dir).read().drop("alert_date")


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap state partitions at the core count and defer eviction until new data arrives.

    Every batch commits every state partition, and the state is small: one row per merchant and open window.
    """
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


def _get_alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/alerts",
        ["merchant_id", "window_start", "alert_date"],
        "alert_date",
    )

"""Entry points for the streaming jobs. Each job ingests new files from a raw table's directory.

If ``every`` is a trigger interval such as ``"1 minute"``, the job runs until it is stopped. Otherwise it processes
the files added since its last run and exits, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.config import load_suite
from ledgerlake.sources.tables import read_table, resolve_table_path
from ledgerlake.streaming import failure_spikes, merchant_revenue, quality_gate, replays
from ledgerlake.streaming.batches import read_csv_stream, read_table_stream


def stream_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    suite: str = "partner_suite",
    header: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Validate, route and load each incoming partner file exactly once.

    If ``header`` is given, ``data_dir`` is read directly as a directory of CSV files with those columns.
    """
    lines_df = (
        read_csv_stream(spark, data_dir, header)
        if header
        else _read_raw_stream(spark, data_dir, "csv_transactions")
    )
    quality_gate.start(
        lines_df, load_suite(suite), output_dir, every
    ).awaitTermination()
    return quality_gate.read_decisions(spark, output_dir)


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate replayed transactions in the feed while preserving later corrections."""
    replays.start(
        _read_raw_stream(spark, data_dir, "raw_transactions"), output_dir, every=every
    ).awaitTermination()
    return replays.read_deduplicated(spark, output_dir)


def stream_failure_spikes(
    spark: SparkSession, data_dir: str, *, output_dir: str, every: str | None = None
) -> DataFrame:
    """Alert on merchants whose failure rate within an hour exceeds 30%."""
    failure_spikes.start(
        _read_raw_stream(spark, data_dir, "raw_transactions"), output_dir, every=every
    ).awaitTermination()
    return failure_spikes.read_alerts(spark, output_dir)


def stream_merchant_revenue(
    spark: SparkSession, data_dir: str, *, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the Silver table and per-merchant totals, applying corrections as upserts."""
    transactions_df = _read_raw_stream(spark, data_dir, "raw_transactions")
    merchants_df = read_table(spark, data_dir, "merchants")
    merchant_revenue.start(
        transactions_df, merchants_df, output_dir, every
    ).awaitTermination()
    return merchant_revenue.read_totals(spark, output_dir)


def _read_raw_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_stream(spark, resolve_table_path(spark, data_dir, table), table)

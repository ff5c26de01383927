"""Entry points for monitoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.config import load_config
from ledgerlake.functions.dates import timestamp_ntz_literal
from ledgerlake.functions.parsing import parse_amount
from ledgerlake.operators import drift
from ledgerlake.operators.reshape import empty_strings_to_null
from ledgerlake.operators.schema_change import SchemaHalt
from ledgerlake.operators.text_scoring import classify_text
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.plans.monitoring import health, operations
from ledgerlake.plans.monitoring.schema_load import (
    load_with_schema_evolution,
    upsert_with_schema_evolution,
)
from ledgerlake.plans.periods import LAST_MONTH_START
from ledgerlake.plans.silver import CORE_COLUMNS, get_latest_transactions, with_run_date
from ledgerlake.sources.files import require_path
from ledgerlake.sources.scratch import materialize, resolve_output_dir
from ledgerlake.sources.tables import SCHEMAS, read_as_stored, read_table, read_tables
from ledgerlake.sources.text_files import CORRUPT_RECORD_COLUMN, read_raw_csv

LANDING_ORDER = ("landed_at", "line_id")
CODE_COLUMNS = ("status", "currency", "payment_method", "merchant_id")


def morning_health_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the morning report on Silver data quality and merchant health, and return its summary."""
    raw, merchants = read_tables(spark, data_dir, "raw_transactions", "merchants")
    return health.write_morning_report(
        raw, merchants, f"{resolve_output_dir(spark, output_dir)}/morning_report"
    )


def distribution_drift(
    spark: SparkSession, data_dir: str, *, current_from: date = LAST_MONTH_START
) -> DataFrame:
    """Measure per-column distribution drift between rows ingested since ``current_from`` and all earlier rows."""
    raw = read_table(spark, data_dir, "raw_transactions")
    is_baseline = F.col("ingestion_timestamp") < timestamp_ntz_literal(current_from)
    return drift.distribution_drift(
        raw.filter(is_baseline),
        raw.filter(~is_baseline),
        ["amount", "merchant_rating", *CODE_COLUMNS],
    )


def value_set_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which string columns have different sets of values in Bronze and Silver."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return drift.value_set_drift(
        raw,
        get_latest_transactions(raw).select(*CORE_COLUMNS),
        sides=("bronze", "silver"),
    )


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment method, currency, status and merchant on the day it is first seen."""
    return drift.new_categories(
        with_run_date(read_table(spark, data_dir, "raw_transactions")),
        CODE_COLUMNS,
        "run_date",
    )


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely the partner CSV records resemble the real transactions, for use as test data."""
    string_columns = (*CODE_COLUMNS, "customer_id")
    real_df, candidate_df = (
        empty_strings_to_null(df, string_columns)
        for df in read_tables(spark, data_dir, "raw_transactions", "csv_transactions")
    )
    return health.compare_datasets(
        real_df,
        candidate_df.withColumn("amount", parse_amount("amount")),
        ["amount", *string_columns],
    )


def evolve_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "raw_transactions",
    expected: str | None = None,
) -> DataFrame:
    """Load a raw table, evolving its schema for safe changes and halting on breaking ones.

    ``expected`` is the DDL schema that downstream consumers rely on. It defaults to the table's declared schema.
    """
    target_dir = f"{resolve_output_dir(spark, output_dir)}/schema_evolution/{table}"
    return load_with_schema_evolution(
        read_as_stored(spark, data_dir, table),
        StructType.fromDDL(expected or SCHEMAS[table]),
        target_dir,
    )


def merge_csv_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    batch_no: int,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert a CSV batch into the target table, handling renamed and added columns, and return the table.

    Keeps the latest record per transaction, with that record's ``batch_no``, and writes a schema drift report to
    ``<table>_drift/``. Raises ``SchemaHalt`` if a required column is missing and ``ValueError`` if any
    line is malformed. Nothing is loaded in either case.
    """
    batch_df = materialize(read_raw_csv(spark, require_path(spark, data_dir)))
    if malformed_count := batch_df.filter(
        F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    ).count():
        raise ValueError(f"{malformed_count} malformed lines in {data_dir}")
    landed_at = F.col("landed_at").cast("timestamp_ntz")
    derived_columns = {
        "line_id": F.col("line_id").cast("bigint"),
        "landed_at": landed_at,
        "landed_on": landed_at.cast("date"),
        "batch_no": F.lit(batch_no),
    }
    target = KeyedTable(spark, table, ["transaction_id"], "landed_on")
    report_path = f"{table}_drift/batch_{batch_no}.json"
    if not upsert_with_schema_evolution(
        batch_df.drop(CORRUPT_RECORD_COLUMN),
        target,
        LANDING_ORDER,
        renames or {},
        report_path,
        derived_columns,
    ):
        raise SchemaHalt(f"batch {batch_no} lacks required columns; see {report_path}")
    return target.read()


def slo_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    checked_at: datetime = datetime(2024, 3, 31, 12),
    levels: str = "service_levels",
) -> DataFrame:
    """Generate freshness, quality, volume and runtime alerts from the job run history."""
    thresholds = operations.ServiceLevels(**load_config(levels))
    return operations.slo_alerts(
        read_table(spark, data_dir, "job_runs"), checked_at, thresholds
    )


def file_delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the expected files arrived for each sender and day."""
    return operations.delivery_completeness(
        read_table(spark, data_dir, "csv_transactions")
    )


def error_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job failures by a stable fingerprint, and return the latest successful fix for each."""
    return operations.error_fingerprints(read_table(spark, data_dir, "job_runs"))


def error_classification(
    spark: SparkSession, data_dir: str, *, keywords: str = "error_keywords"
) -> DataFrame:
    """Classify each job failure by the root cause with the most keyword matches in its traceback."""
    failed_runs = operations.get_failed_runs(read_table(spark, data_dir, "job_runs"))
    return classify_text(failed_runs, "error_text", load_config(keywords)).select(
        "run_id", "label", "hits"
    )


def latest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent job failures."""
    return operations.get_latest_failures(read_table(spark, data_dir, "job_runs"))

"""Bronze layer: all source records as raw strings, with source file and ingestion metadata."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.reshape import empty_strings_to_null
from ledgerlake.sources.files import exists, list_names
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parquet import build_date_filter, overwrite_partitions
from ledgerlake.sources.tables import LANDING_FIELDS, PARTNER_FIELDS
from ledgerlake.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    read_raw_csv,
    nullify_malformed_values,
)

log = logging.getLogger(__name__)

LANDED_HEADER = (*LANDING_FIELDS, *PARTNER_FIELDS)
BRONZE_SCHEMA = (
    "line_id bigint, "
    + "".join(f"{name} string, " for name in PARTNER_FIELDS)
    + f"source_file string, ingestion_timestamp timestamp_ntz, run_id string, {CORRUPT_RECORD_COLUMN} string, run_date date"
)
BRONZE_COLUMNS = (
    "line_id",
    *PARTNER_FIELDS,
    "source_file",
    "ingestion_timestamp",
    "run_date",
    "run_id",
    CORRUPT_RECORD_COLUMN,
)


def ingest_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    run_dates: Sequence[date],
    run_id: str,
    header: Sequence[str] = LANDED_HEADER,
    skip_missing: bool = True,
    single_line: bool = False,
) -> list[date]:
    """Ingest the CSV files in ``<landing_dir>/run_date=<date>/`` into Bronze and return the dates that had files.

    Source data is not filtered, trimmed or cast, and only the ingested partitions are overwritten. A date without
    files is skipped, or fails the load before any write if ``skip_missing`` is false. ``header`` lists the CSV
    columns; missing partner fields are null, and missing landing fields are derived from the file. A malformed
    record is stored raw in ``malformed_text`` with null partner fields, so it fails validation. See
    ``read_raw_csv`` for ``single_line``.
    """
    partition_dirs = {day: f"{landing_dir}/run_date={day}" for day in run_dates}
    existing_dirs = set(list_names(spark, landing_dir))
    missing_dates = [
        day
        for day in partition_dirs
        if f"run_date={day}" not in existing_dirs
        or not list_names(spark, partition_dirs[day])
    ]
    if missing_dates and not skip_missing:
        raise FileNotFoundError(partition_dirs[missing_dates[0]])
    for day in missing_dates:
        log.warning(
            "no files for %s in %s; skipping the day", day, partition_dirs.pop(day)
        )
    if partition_dirs:
        raw = read_raw_csv(
            spark,
            list(partition_dirs.values()),
            header,
            single_line,
            "_file",
            basePath=landing_dir,
        )
        # Each input file contains one date, so the write produces few files per partition without a shuffle.
        overwrite_partitions(_with_provenance(raw, run_id), bronze_dir, "run_date")
    return list(partition_dirs)


def read_bronze(
    spark: SparkSession, bronze_dir: str, run_date: date | None = None
) -> DataFrame:
    """Read Bronze, optionally for a single run date. Return an empty DataFrame if the table does not exist yet."""
    if not exists(spark, bronze_dir):
        return create_local_df(spark, [], BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
    bronze = (
        spark.read.schema(BRONZE_SCHEMA).parquet(bronze_dir).select(*BRONZE_COLUMNS)
    )
    return (
        bronze
        if run_date is None
        else bronze.filter(build_date_filter("run_date", [run_date]))
    )


def as_bronze(landing: DataFrame) -> DataFrame:
    """Adapt a landing table for use as Bronze: convert empty partner fields to null and add ingestion metadata."""
    metadata_columns = {
        "ingestion_timestamp": F.col("landed_at"),
        "run_date": F.col("landed_at").cast("date"),
    }
    return empty_strings_to_null(landing, PARTNER_FIELDS).withColumns(metadata_columns)


def _with_provenance(raw: DataFrame, run_id: str) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in LANDED_HEADER
        if name not in raw.columns
    }
    needs_file_name = (
        F.lit("source_file" in missing_columns)
        | F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    )
    metadata_columns = {
        # Each task reads its file split sequentially, so the generated ID increases with the line number.
        "line_id": F.coalesce(
            F.col("line_id").try_cast("bigint"), F.monotonically_increasing_id()
        ),
        "source_file": F.coalesce(
            "source_file", F.when(needs_file_name, F.col("_file.file_name"))
        ),
        "ingestion_timestamp": F.coalesce(
            F.col("landed_at").try_cast("timestamp_ntz"),
            F.col("_file.file_modification_time").cast("timestamp_ntz"),
        ),
        "run_date": F.col("run_date").cast("date"),
        "run_id": F.lit(run_id),
    }
    cleaned = nullify_malformed_values(raw.withColumns(missing_columns), PARTNER_FIELDS)
    return cleaned.withColumns(metadata_columns).select(*BRONZE_COLUMNS)

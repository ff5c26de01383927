"""Entry points for partner data intake. Two jobs read CSV files directly; the others read the landing table."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.config import load_suite
from ledgerlake.operators.expectations import run_suite
from ledgerlake.operators.repair import clean_text
from ledgerlake.operators.reshape import empty_strings_to_null, union_batches
from ledgerlake.plans.intake import gate, healing, suggestions, triage
from ledgerlake.plans.intake.onboarding import onboard_batch
from ledgerlake.plans.periods import AS_OF, RUN_AT
from ledgerlake.sources.files import list_names
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.scratch import materialize, resolve_output_dir
from ledgerlake.sources.tables import PARTNER_FIELDS, read_table

# Target table schema for healed files. Partners do not send the last column yet.
LOAD_TARGET = """
    line_id bigint, source_file string, transaction_id string, merchant_id string, merchant_name string,
    category string, amount decimal(18,2), currency string, transaction_date string, status string,
    customer_id string, payment_method string, merchant_city string, upi_ref_id string"""

FIELD_FORMATS = {
    "transaction_id": "text",
    "merchant_name": "text",
    "amount": "amount",
    "transaction_date": "date",
    "status": "lower",
    "currency": "upper",
}


def gate_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    run_at: datetime,
    suite: str = "partner_suite",
    single_line: bool = False,
) -> DataFrame:
    """Ingest a directory of CSV files: profile, validate, repair and quarantine, then decide whether each loads.

    With ``single_line``, fields cannot span lines, and large files are split across tasks.
    """
    return gate.run_gate(
        spark, data_dir, load_suite(suite), f"{output_dir}/intake", run_at, single_line
    )


def onboard_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    run_at: datetime,
    single_line: bool = False,
) -> DataFrame:
    """Ingest CSV files with unknown schemas: infer a suite from each profile and run the quality gate with it.

    Each file or subdirectory is a separate batch with its own outputs under ``onboarding/``.
    """
    batch_names = list_names(spark, data_dir)
    if not batch_names:
        raise FileNotFoundError(f"no files in {data_dir}")

    def onboard(name: str) -> DataFrame:
        return onboard_batch(
            spark,
            name,
            f"{data_dir}/{name}",
            f"{output_dir}/onboarding/{name}",
            run_at,
            single_line,
        )

    return union_batches(
        run_in_parallel(spark, *[partial(onboard, name) for name in batch_names])
    )


def intake_repair_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    suite: str = "partner_suite",
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Apply safe fixes to partner rows and split them into loadable and quarantined, with quarantine reasons."""
    validated_df = materialize(
        gate.validate_and_repair(
            _read_csv_transactions(spark, data_dir), load_suite(suite)
        )
    )
    gate.write_gate_outputs(
        validated_df, f"{resolve_output_dir(spark, output_dir)}/intake", run_at
    )
    money_columns = map(gate.MONEY_COLUMN_TEMPLATE.format, PARTNER_FIELDS)
    return validated_df.drop(
        "sender",
        "landed_at",
        "merchant_id",
        "rep_mob",
        "remarks",
        "fixes",
        *money_columns,
    )


def expectation_suite_run(
    spark: SparkSession, data_dir: str, *, suite: str = "partner_suite"
) -> DataFrame:
    """Run an expectation suite on every file and count the failures per rule."""
    return run_suite(
        _read_csv_transactions(spark, data_dir), load_suite(suite), gate.FILE_GROUP_KEYS
    )


def self_heal_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the safe remediations each file needs and escalate files that still fail validation."""
    healing_dir = f"{resolve_output_dir(spark, output_dir)}/healing"
    return healing.heal_files(
        _read_csv_transactions(spark, data_dir),
        StructType.fromDDL(LOAD_TARGET),
        healing_dir,
    )


def triage_rows(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Classify each row as passed, flagged for review, or quarantined."""
    triaged_df = triage.triage_rows(
        read_table(spark, data_dir, "csv_transactions"), as_of
    )
    return triaged_df.select("line_id", "decision", "reason")


def clean_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply safe format fixes to whitespace, thousands separators, slash-separated dates and code casing."""
    transactions_df = read_table(spark, data_dir, "csv_transactions").select(
        "line_id", *FIELD_FORMATS
    )
    return clean_text(transactions_df, FIELD_FORMATS, changed="changed")


def suggest_expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an expectation suite, with severities and safe fixes, from the data."""
    return suggestions.suggest_suite(
        read_table(spark, data_dir, "csv_transactions"), PARTNER_FIELDS
    )


def _read_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_strings_to_null(
        read_table(spark, data_dir, "csv_transactions"), PARTNER_FIELDS
    )

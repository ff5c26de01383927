"""Entry points for the privacy and lineage jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import pii
from ledgerlake.operators.masking import email_domain, mask_columns
from ledgerlake.operators.pii_context import detect_contextual_pii
from ledgerlake.plans.governance import lineage
from ledgerlake.plans.governance.masked_copies import write_masked_copies
from ledgerlake.plans.governance.sensitivity import write_sensitivity_report
from ledgerlake.plans.secrets import resolve_secret
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.scratch import resolve_output_dir, publish_table
from ledgerlake.sources.tables import read_as_stored, read_table
from ledgerlake.sources.text_files import write_json_report

PII_TABLES = (
    "customers",
    "merchants",
    "workforce",
    "csv_transactions",
    "raw_transactions",
)
PAYMENT_TABLES = (
    "customers",
    "merchants",
    "csv_transactions",
    "raw_transactions",
    "ledger_entries",
    "settlements",
)

# Placeholder secret for demo runs.
DEMO_SECRET = "demo-secret"

# Customer PII column -> (masking strategy, output column name).
CUSTOMER_MASKS = {
    "phone": ("covered_last_four", "phone_masked"),
    "aadhaar_number": ("last_four", "aadhaar_last4"),
    "email": ("keep_domain", "email_masked"),
    "pan_number": ("same_shape_token", "pan_token"),
    "account_number": ("token", "account_token"),
    "card_number": ("token", "card_token"),
    "full_name": ("pseudonym", "name_pseudonym"),
}


def pii_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = PII_TABLES,
) -> DataFrame:
    """Detect PII columns from their values rather than their names."""
    findings = pii.pii_scan(_read_tables_with_all_columns(spark, data_dir, tables))
    return write_json_report(
        findings, f"{resolve_output_dir(spark, output_dir)}/pii_scan"
    )


def sensitivity_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = PAYMENT_TABLES,
) -> DataFrame:
    """Classify each table by its most sensitive column and report its load restriction."""
    return write_sensitivity_report(
        _read_tables_with_all_columns(spark, data_dir, tables),
        f"{resolve_output_dir(spark, output_dir)}/sensitivity",
    )


def pii_surface(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PII_TABLES
) -> DataFrame:
    """Summarize where each PII type occurs across the tables, to scope a breach or an erasure request."""
    return pii.summarize_pii_by_type(
        pii.pii_scan(_read_tables_with_all_columns(spark, data_dir, tables))
    )


def contextual_pii_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("customers", "csv_transactions"),
) -> DataFrame:
    """Detect PII that full-match patterns miss, using both column names and content."""
    return detect_contextual_pii(_read_tables_with_all_columns(spark, data_dir, tables))


def mask_pii(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a copy of the customers table with personal identifiers masked and other PII columns dropped."""
    customers_df = read_table(spark, data_dir, "customers").select(
        "customer_id",
        "phone",
        "aadhaar_number",
        email_domain("email").alias("email_domain"),
        "email",
        "pan_number",
        "account_number",
        "card_number",
        "full_name",
        "city",
        "kyc_status",
    )
    strategies = {column: strategy for column, (strategy, _) in CUSTOMER_MASKS.items()}
    masked = mask_columns(
        customers_df,
        strategies,
        resolve_secret(secret, DEMO_SECRET, output_dir),
        identity="customer_id",
    )
    renamed = masked.withColumnsRenamed(
        {column: name for column, (_, name) in CUSTOMER_MASKS.items()}
    )
    return publish_table(renamed, output_dir, "customers_masked")


def mask_detected_pii(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = PII_TABLES,
    secret: str | None = None,
) -> DataFrame:
    """Scan the tables for PII, write copies with all detected columns masked, and return the masked cells."""
    secret = resolve_secret(secret, DEMO_SECRET, output_dir)
    masked_dir = f"{resolve_output_dir(spark, output_dir)}/masked"
    return write_masked_copies(
        _read_tables_with_all_columns(spark, data_dir, tables), secret, masked_dir
    )


def lineage_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    downstream_of: tuple[str, str] = ("core.raw_payments", "merchant_id"),
    upstream_of: tuple[str, str] = ("core.rpt_revenue", "gmv"),
) -> DataFrame:
    """Find every column downstream of one column or upstream of another, with its lineage depth."""
    return lineage.lineage_impact(
        read_table(spark, data_dir, "lineage_edges"), downstream_of, upstream_of
    )


def pii_lineage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace raw PII columns through the lineage graph and flag where they propagate unhashed."""
    return lineage.pii_exposure(read_table(spark, data_dir, "lineage_edges"))


def table_catalogue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Catalogue each warehouse table's columns, column lineage, PII, and direct upstream and downstream tables."""
    return publish_table(
        lineage.table_catalogue(read_table(spark, data_dir, "lineage_edges")),
        output_dir,
        "table_catalogue",
    )


def _read_tables_with_all_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the tables with all stored columns, since columns outside the declared schema may contain PII."""
    dfs = run_in_parallel(
        spark, *[partial(read_as_stored, spark, data_dir, name) for name in tables]
    )
    return dict(zip(tables, dfs, strict=True))

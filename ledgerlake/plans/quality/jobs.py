"""Entry points for data profiling and data quality checks."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import load_checks
from ledgerlake.functions.numeric import MONEY_TOTAL
from ledgerlake.operators import joins, profiling, table_checks
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.plans.periods import AS_OF
from ledgerlake.plans.quality import rules
from ledgerlake.plans.silver import (
    CORE_COLUMNS,
    enrich_merchants,
    read_silver,
    with_run_date,
)
from ledgerlake.sources.files import write_json
from ledgerlake.sources.scratch import resolve_output_dir, publish_table, publish_daily
from ledgerlake.sources.tables import PARTNER_FIELDS, read_as_stored, read_table

log = logging.getLogger(__name__)

# Maps each foreign key to the parent key it references.
RELATIONSHIPS = {
    "raw_transactions.merchant_id": "merchants.merchant_id",
    "raw_transactions.customer_id": "customers.customer_id",
    "delivery_orders.outlet_id": "merchants.merchant_id",
    "settlements.transaction_id": "raw_transactions.transaction_id",
}
SAMPLED_CHECKS = (
    "missing_transaction_id",
    "missing_customer_id",
    "invalid_status",
    "duplicate_transaction_id",
)


def contract_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    contract: str = "transactions_contract",
    strict: bool = False,
) -> DataFrame:
    """Validate each daily batch of raw transactions against the data contract.

    If ``strict`` is set, a failed check raises ``ChecksFailed``.
    If ``run_date`` is given, only that day is read and validated, and only its results are overwritten.
    """
    raw_df = with_run_date(read_table(spark, data_dir, "raw_transactions"))
    results_df = table_checks.run_checks(
        raw_df, load_checks(contract), ["run_date"], MONEY_TOTAL
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/contract_scan"
    saved_df = publish_daily(results_df, folder, "results", "run_date", run_date)
    return _report_check_results(
        saved_df.filter(F.col("run_date") == run_date) if run_date else saved_df,
        folder,
        strict,
    )


def silver_table_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    checks: str = "silver_checks",
    strict: bool = False,
) -> DataFrame:
    """Run table-level checks on Silver. If ``strict`` is set, a failed check raises ``ChecksFailed``."""
    silver_df = enrich_merchants(
        read_silver(spark, data_dir).select(*CORE_COLUMNS),
        read_table(spark, data_dir, "merchants"),
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/silver_checks"
    saved_df = publish_table(
        table_checks.run_checks(silver_df, load_checks(checks)), folder, "results"
    )
    results_df = _report_check_results(saved_df, folder, strict)
    return results_df.select(
        "check_name",
        "measured",
        F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("outcome"),
    )


def failed_row_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 failing rows for the contract's main missing-value, validity and duplicate checks."""
    raw_df = read_table(spark, data_dir, "raw_transactions").select(
        "ingest_seq", "transaction_id", "customer_id", "amount", "status"
    )
    checks = [
        check
        for check in load_checks("transactions_contract")
        if check.name in SAMPLED_CHECKS
    ]
    samples_df = table_checks.failed_row_samples(
        raw_df, checks, order=["transaction_id", "ingest_seq"]
    )
    return samples_df.select(
        "check_name", "ingest_seq", "offending_rows", *raw_df.columns[1:]
    )


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Score each daily batch on null rates, duplicates and schema match, limited to ``run_date`` if given."""
    raw_df = with_run_date(read_as_stored(spark, data_dir, "raw_transactions"))
    scorecard_df = rules.quality_scorecard(
        raw_df, CORE_COLUMNS, key="transaction_id", by="run_date"
    )
    return publish_daily(
        scorecard_df, output_dir, "data_quality_scorecard", "run_date", run_date
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values with no matching row in the parent table."""

    def resolve_column(qualified_name: str) -> tuple[DataFrame, str]:
        table, column = qualified_name.split(".")
        return read_table(spark, data_dir, table), column

    orphans = {
        fk: joins.orphan_keys(*resolve_column(fk), *resolve_column(pk))
        for fk, pk in RELATIONSHIPS.items()
    }
    return union_labelled(orphans, "relationship")


def outlier_rows(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find Silver transactions with an outlier amount or a future date."""
    return rules.outlier_rows(read_silver(spark, data_dir), as_of)


def domain_violations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find raw transactions that violate a payments business rule."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return rules.domain_violations(
        raw_df, read_table(spark, data_dir, "merchants"), as_of
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the partner fields: missing values, distinct values, inferred type and numeric range."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "csv_transactions"), PARTNER_FIELDS
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent values of each partner field except ``amount``."""
    fields = [name for name in PARTNER_FIELDS if name != "amount"]
    return profiling.profile_top_values(
        read_table(spark, data_dir, "csv_transactions"), fields
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw transactions, using approximate distinct counts to reduce cost."""
    return profiling.profile_columns_approx(
        read_table(spark, data_dir, "raw_transactions")
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between Silver's numeric columns."""
    return profiling.profile_correlations(
        read_silver(spark, data_dir), ["amount", "discount_amount", "merchant_rating"]
    )


def silver_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each Silver column."""
    return profiling.null_rates(read_silver(spark, data_dir))


def code_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions for each status, method, currency and gateway value, without normalisation."""
    code_cols = ["status", "payment_method", "currency", "payment_gateway"]
    return profiling.value_distribution(
        read_table(spark, data_dir, "raw_transactions"), code_cols
    )


def _report_check_results(
    results_df: DataFrame, folder: str, strict: bool
) -> DataFrame:
    """Write a summary of the saved check results, then log any failures, or raise if ``strict`` is set.

    The summary is written first so that it is available for debugging a failed run.
    """
    summary = table_checks.summarize_check_results(results_df)
    write_json(results_df.sparkSession, f"{folder}/totals.json", summary)
    if summary["failed"]:
        message = f"{folder.rpartition('/')[2]}: failing checks: {', '.join(summary['failed_checks'])}"
        if strict:
            raise table_checks.ChecksFailed(message)
        log.error(message)
    return results_df

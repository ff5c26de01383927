"""The merchant KPI mart, built on a case-normalized staging view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.measures import has_status, measures
from ledgerlake.plans.silver import CORE_COLUMNS, MERCHANT_DETAILS

CASE_INSENSITIVE_COLUMNS = (
    "transaction_id",
    "merchant_id",
    "customer_id",
    "status",
    "payment_method",
)


def stage_normalized_transactions(raw_df: DataFrame) -> DataFrame:
    """Drop transactions with a test or null merchant ID, and lowercase the ID and code columns."""
    filtered_df = raw_df.filter(~F.col("merchant_id").like("TEST_%")).select(
        *CORE_COLUMNS
    )
    return filtered_df.withColumns(
        {name: F.lower(name) for name in CASE_INSENSITIVE_COLUMNS}
    )


def merchant_kpis(staged_df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute merchant KPIs from completed and failed payments only; pending ones would dilute the failure rate."""
    kpis_df = (
        staged_df.filter(has_status("COMPLETED", "FAILED"))
        .groupBy(F.col("merchant_id").alias("staged_id"))
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            *measures(
                failed_count="failed_txns",
                total_revenue="total_revenue",
                avg_transaction_value="avg_completed_amount",
            ),
            *measures("unique_customers"),
        )
        .withColumn(
            "failure_rate_pct",
            F.try_divide(F.col("failed_count") * 100, "total_transactions"),
        )
    )
    merchant_details_df = merchants.select(
        "merchant_id", *MERCHANT_DETAILS, "onboarding_date"
    )
    return merchant_details_df.join(
        kpis_df, F.lower("merchant_id") == F.col("staged_id")
    ).drop("staged_id")

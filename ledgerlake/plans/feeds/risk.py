"""Risk and compliance feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import first_matching_label
from ledgerlake.functions.dates import timestamp_ntz_literal
from ledgerlake.functions.numeric import exceeds_percent, money_sum, percent
from ledgerlake.plans.measures import measures


def merchant_risk_scores(
    silver: DataFrame,
    threshold_pct: float = 30,
    medium_min_txns: int = 10,
    high_min_txns: int = 30,
) -> DataFrame:
    """Compute each merchant's daily failure rate, with a ``suspicious`` flag and a volume-based confidence level."""
    txn_count = F.col("txn_count")
    return _aggregate_merchant_daily(silver).withColumns(
        {
            "failure_rate_pct": percent("failed_count", txn_count),
            "suspicious": exceeds_percent("failed_count", txn_count, threshold_pct),
            "confidence_level": first_matching_label(
                {
                    "HIGH": txn_count >= high_min_txns,
                    "MEDIUM": txn_count >= medium_min_txns,
                },
                "LOW",
            ),
        }
    )


def merchant_risk_rolling(
    silver: DataFrame, window_days: int = 7, threshold_pct: float = 20
) -> DataFrame:
    """Return the dates on which a merchant's failure rate over ``window_days`` calendar days exceeds the threshold.

    The trailing window runs over daily aggregates, so high-volume merchants do not cause partition skew.
    """
    trailing_window = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(1 - window_days, 0)
    )
    txn_count_col = f"txn_count_{window_days}d"
    failed_count_col = f"failed_count_{window_days}d"
    return (
        _aggregate_merchant_daily(silver)
        .select(
            "merchant_id",
            "transaction_date",
            F.sum("txn_count").over(trailing_window).alias(txn_count_col),
            F.sum("failed_count").over(trailing_window).alias(failed_count_col),
        )
        .filter(exceeds_percent(failed_count_col, txn_count_col, threshold_pct))
        .withColumn("failure_rate_pct", percent(failed_count_col, txn_count_col))
    )


def flag_for_review(silver: DataFrame, review_threshold: float = 50_000) -> DataFrame:
    """Add ``compliance_flag``: ``requires_review`` for amounts above the threshold, otherwise ``standard``."""
    return silver.withColumn(
        "compliance_flag",
        first_matching_label(
            {"requires_review": F.col("amount") > review_threshold}, "standard"
        ),
    )


def compliance_summary(flagged: DataFrame, generated_at: datetime) -> DataFrame:
    """Aggregate daily regulatory totals per payment method across all statuses, with subtotals requiring review."""
    requires_review = F.col("compliance_flag") == "requires_review"
    return flagged.groupBy("transaction_date", "payment_method").agg(
        *measures(txn_count="total_txns", total_amount="total_amount"),
        F.count_if(requires_review).alias("review_count"),
        money_sum("amount", requires_review).alias("review_amount"),
        timestamp_ntz_literal(generated_at).alias("report_generated_at"),
    )


def _aggregate_merchant_daily(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(
            F.col("merchant_id").isNotNull() & F.col("transaction_date").isNotNull()
        )
        .groupBy("merchant_id", "transaction_date")
        .agg(*measures(txn_count="total_txns", failed_count="failed_txns"))
    )

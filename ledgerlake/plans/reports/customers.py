"""Reports on customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import exact, money_per
from ledgerlake.operators.joins import lookup_join
from ledgerlake.plans.measures import has_status, query_measures, measures
from ledgerlake.sources.scratch import materialize


def customer_spend(
    silver_df: DataFrame, customers_df: DataFrame, spend_threshold: float = 1000
) -> DataFrame:
    """Return known customers whose completed spend exceeds ``spend_threshold``, omitting contact details."""
    spend_df = (
        silver_df.filter(has_status("COMPLETED"))
        .groupBy("customer_id")
        .agg(*measures(lifetime_value="total_amount", total_orders="total_txns"))
        .filter(F.col("lifetime_value") > exact(spend_threshold))
    )
    return customers_df.select("customer_id", "full_name", "account_tier").join(
        spend_df, "customer_id"
    )


def above_customer_average(silver_df: DataFrame) -> DataFrame:
    """Return transactions whose amount exceeds the customer's exact mean.

    Aggregates and joins back to avoid skew: a window would send all of the busiest customer's rows to one task.
    """
    payments_df = materialize(
        silver_df.filter(F.col("customer_id").isNotNull()).select(
            "transaction_id", "customer_id", "amount"
        )
    )
    totals_df = query_measures(
        payments_df, ["total_amount", "total_txns"], ["customer_id"]
    )
    return (
        lookup_join(payments_df, totals_df, ["customer_id"], "inner")
        .filter(F.col("amount") * F.col("total_txns") > F.col("total_amount"))
        .select(
            *payments_df.columns,
            money_per("total_amount", "total_txns").alias("customer_mean"),
        )
    )


def repeat_failure_customers(
    silver_df: DataFrame, failure_threshold: int = 3
) -> DataFrame:
    """Return customers with more than ``failure_threshold`` failed payments."""
    return (
        silver_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*measures(failed_count="failed_txns", txn_count="total_txns"))
        .filter(F.col("failed_count") > failure_threshold)
    )

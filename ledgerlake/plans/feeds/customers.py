"""Customer feeds: churn risk, spend segmentation, dormancy and marketing attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import first_matching_label, is_true
from ledgerlake.functions.dates import in_last_days
from ledgerlake.functions.history import entry_as_of
from ledgerlake.functions.numeric import money_sum
from ledgerlake.plans.measures import has_status, measures


def churn_risk(silver: DataFrame, as_of: date, inactive_days: int = 14) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer at ``as_of``. Failed payments count as activity."""
    recency = F.datediff(F.lit(as_of), F.max("transaction_date"))
    return (
        silver.filter(
            F.col("customer_id").isNotNull() & (F.col("transaction_date") <= as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_txn_date"),
            recency.alias("recency_days"),
            *measures(frequency="total_txns", monetary="total_revenue"),
            (recency >= inactive_days).alias("at_risk"),
        )
    )


def customer_segments(
    silver: DataFrame,
    as_of: date,
    lookback_days: int = 30,
    vip_threshold: float = 5000,
    high_min: float = 1000,
    mid_min: float = 200,
) -> DataFrame:
    """Segment recently active customers by spend into VIP, High, Mid or Low."""
    spend = F.col("total_spent")
    segment = first_matching_label(
        {
            "VIP": spend > vip_threshold,
            "High": spend >= high_min,
            "Mid": spend >= mid_min,
        },
        "Low",
    )
    return (
        silver.filter(
            F.col("customer_id").isNotNull()
            & in_last_days("transaction_date", as_of, lookback_days)
        )
        .groupBy("customer_id")
        .agg(*measures(total_spent="total_revenue", txn_frequency="total_txns"))
        .withColumns({"segment": segment, "segment_updated_date": F.lit(as_of)})
    )


def dormant_customers(
    customers: DataFrame,
    silver: DataFrame,
    as_of: date,
    tier: str,
    city: str,
    lookback_days: int = 30,
) -> DataFrame:
    """Return customers in a tier and city with no transactions in the lookback window, or none at all."""
    last_activity = (
        silver.filter(F.col("transaction_date") <= as_of)
        .groupBy("customer_id")
        .agg(F.max("transaction_date").alias("last_txn_date"))
    )
    return (
        customers.filter(
            (F.lower("account_tier") == tier.lower())
            & (F.lower("city") == city.lower())
        )
        .join(last_activity, "customer_id", "left")
        .filter(~is_true(in_last_days("last_txn_date", as_of, lookback_days)))
        .select("customer_id", "kyc_status", "registration_date", "last_txn_date")
    )


def marketing_attribution(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue, discount cost and ROI per channel, using last-touch attribution of payments to offers.

    Payments are pre-aggregated by customer and date. Attribution depends only on those columns, and this
    limits join skew by reducing even the most active customer to one row per date.
    """
    daily_totals = (
        silver.filter(has_status("COMPLETED"))
        .groupBy("customer_id", "transaction_date")
        .agg(*measures("total_txns", "total_amount"))
    )
    attributed = (
        daily_totals.join(customers.select("customer_id", "promotions"), "customer_id")
        .withColumn("offer", entry_as_of("promotions", "sent_date", "transaction_date"))
        .filter(F.col("offer").isNotNull())
    )
    revenue = money_sum("total_amount")
    cost = (
        F.sum(F.col("total_amount") * F.coalesce("offer.discount_pct", F.lit(0))) / 100
    )
    return attributed.groupBy(F.col("offer.channel").alias("channel")).agg(
        F.sum("total_txns").alias("attributed_txns"),
        F.count_distinct("customer_id").alias("customer_count"),
        revenue.alias("revenue"),
        cost.cast("double").alias("discount_cost"),
        F.try_divide((revenue - cost).cast("double"), cost.cast("double")).alias("roi"),
    )

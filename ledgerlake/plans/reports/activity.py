"""Reports on activity over time and across accounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import explode_records
from ledgerlake.functions.sketches import distinct_sketch, value_hash
from ledgerlake.operators.ranking import top_k_per_group
from ledgerlake.plans.measures import measures


def top_by_count(
    silver_df: DataFrame, id_cols: Mapping[str, Column], k: int = 5
) -> DataFrame:
    """Return the top k account IDs by transaction count for each ``account_kind``, excluding null IDs."""
    counts_df = (
        silver_df.select(
            explode_records(
                {"account_kind": kind, "account_id": id_col}
                for kind, id_col in id_cols.items()
            )
        )
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_kind", "account_id")
        .agg(F.count("*").alias("txn_count"))
    )
    ranked_df = top_k_per_group(
        counts_df, ["account_kind"], k, F.desc("txn_count"), F.asc("account_id")
    )
    return ranked_df.select("account_kind", "place", "account_id", "txn_count")


def monthly_method_growth(silver_df: DataFrame) -> DataFrame:
    """Compute month-over-month growth in total amount for each payment method.

    Months with no data for the previous calendar month are excluded. Growth is 0 if the previous amount is 0.
    """
    window = Window.partitionBy("payment_method").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    scaled_change = ((F.col("current_amount") - F.col("previous_amount")) * 100).cast(
        "double"
    )
    return (
        silver_df.filter(
            F.col("payment_method").isNotNull() & F.col("transaction_date").isNotNull()
        )
        .groupBy(
            "payment_method", F.trunc("transaction_date", "month").alias("month_start")
        )
        .agg(*measures(current_amount="total_amount"))
        .withColumn(
            "previous_amount",
            F.when(is_consecutive, F.lag("current_amount").over(window)),
        )
        .filter(F.col("previous_amount").isNotNull())
        .withColumn(
            "growth_pct",
            F.coalesce(
                F.try_divide(scaled_change, F.col("previous_amount").cast("double")),
                F.lit(0.0),
            ),
        )
    )


def active_accounts_approx(silver_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and merchants per day, per month and overall.

    HyperLogLog sketches are built once per day, then merged for the monthly and overall counts to avoid a rescan.
    """
    txn_date = F.col("transaction_date")
    daily_df = (
        silver_df.filter(txn_date.isNotNull())
        .groupBy(txn_date)
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch(value_hash("customer_id")).alias("customers"),
            distinct_sketch(value_hash("merchant_id")).alias("merchants"),
        )
    )
    periods = {"day": txn_date, "month": F.trunc(txn_date, "month"), "all": None}
    return (
        daily_df.select(
            "*",
            explode_records(
                {"grain": grain, "period_start": start}
                for grain, start in periods.items()
            ),
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias(
                "approx_merchants"
            ),
        )
    )

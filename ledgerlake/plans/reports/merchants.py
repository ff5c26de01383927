"""Reports on merchants. Each aggregates Silver by merchant before joining any merchant details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import exact, money_per
from ledgerlake.operators.ranking import top_k
from ledgerlake.plans.measures import (
    FINAL_STATUSES,
    has_status,
    query_measures,
    measures,
    rollup_measures,
    compute_subtotals,
)
from ledgerlake.plans.silver import join_merchant_details
from ledgerlake.sources.scratch import materialize


def merchant_summary(silver_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Aggregate volume, failures and revenue by merchant name and category, combining branches that share both."""
    return (
        join_merchant_details(
            compute_subtotals(silver_df, "merchant_id"),
            merchants_df,
            "merchant_name",
            "category",
            how="inner",
        )
        .groupBy("merchant_name", "category")
        .agg(
            *rollup_measures(
                "total_txns",
                "completed_txns",
                "failed_txns",
                "failure_rate_pct",
                revenue="total_revenue",
            )
        )
    )


def top_merchants(
    silver_df: DataFrame,
    merchants_df: DataFrame,
    start_date: date,
    end_date: date,
    k: int = 10,
) -> DataFrame:
    """Return the top k merchant names by completed revenue from ``start_date`` to ``end_date``, inclusive."""
    completed_in_period = has_status("COMPLETED") & F.col("transaction_date").between(
        start_date, end_date
    )
    totals_by_id_df = query_measures(
        silver_df, ["total_revenue", "total_txns"], ["merchant_id"], completed_in_period
    )
    totals_by_name_df = (
        join_merchant_details(
            totals_by_id_df, merchants_df, "merchant_name", how="inner"
        )
        .groupBy("merchant_name")
        .agg(*rollup_measures("total_revenue", txn_count="total_txns"))
    )
    return top_k(
        totals_by_name_df, k, F.desc("total_revenue"), F.asc_nulls_last("merchant_name")
    )


def top_refund_rate(
    silver_df: DataFrame, merchants_df: DataFrame, as_of: date, k: int = 5
) -> DataFrame:
    """Return the top k merchants by year-to-date refund rate, counting only payments with a final status."""
    year_to_date = F.col("transaction_date").between(date(as_of.year, 1, 1), as_of)
    counts_df = (
        silver_df.filter(has_status(*FINAL_STATUSES) & year_to_date)
        .groupBy("merchant_id")
        .agg(*measures(refund_count="refunded_txns", txn_count="total_txns"))
    )
    refund_rate = (F.col("refund_count") * 100 / F.col("txn_count")).alias(
        "refund_rate_pct"
    )
    enriched_df = join_merchant_details(
        counts_df, merchants_df, "merchant_name", how="inner"
    )
    rates_df = enriched_df.select(
        "merchant_id", "merchant_name", "refund_count", "txn_count", refund_rate
    )
    return top_k(rates_df, k, F.desc("refund_rate_pct"), F.asc("merchant_id"))


def low_ticket_merchants(
    silver_df: DataFrame, min_txns: int = 2, threshold: float = 1000
) -> DataFrame:
    """Return merchants with at least ``min_txns`` transactions and revenue per transaction below ``threshold``.

    The ``reason`` column explains why each merchant was flagged.
    """
    reason = F.format_string(
        f"%d transactions brought only %s in revenue, under {threshold:g} each",
        "txn_count",
        "total_revenue",
    )
    return (
        silver_df.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(*measures(txn_count="total_txns", total_revenue="total_revenue"))
        .filter(
            (F.col("txn_count") >= min_txns)
            & (F.col("total_revenue") < F.col("txn_count") * exact(threshold))
        )
        .withColumns(
            {"avg_ticket": money_per("total_revenue", "txn_count"), "reason": reason}
        )
    )


def find_outlier_merchants(
    silver_df: DataFrame, merchants_df: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top k merchants by absolute z-score of mean amount, among those with at least median volume.

    Spark's exact median is safe here: counts that sum to n have at most about sqrt(2n) distinct values.
    """
    stats_df = silver_df.groupBy("merchant_id").agg(
        *measures(txn_count="total_txns", avg_amount="avg_amount")
    )
    enriched_df = materialize(
        join_merchant_details(stats_df, merchants_df, "merchant_name", how="inner")
    )
    peer_stats = F.struct(
        F.avg("avg_amount").alias("mean"),
        F.stddev_pop("avg_amount").alias("spread"),
        F.median("txn_count").alias("volume"),
    )
    z_score = F.coalesce(
        F.try_divide(F.col("avg_amount") - F.col("peers.mean"), "peers.spread"),
        F.lit(0.0),
    )
    candidates_df = (
        enriched_df.withColumn("peers", enriched_df.agg(peer_stats).scalar())
        .filter(F.col("txn_count") >= F.col("peers.volume"))
        .select(
            "merchant_id",
            "merchant_name",
            "txn_count",
            "avg_amount",
            z_score.alias("z_score"),
        )
    )
    # Round so that floating-point error does not break ties between merchants equally far above and below the mean.
    return top_k(
        candidates_df, k, F.round(F.abs("z_score"), 12).desc(), F.asc("merchant_id")
    )

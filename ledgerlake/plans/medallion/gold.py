"""Gold layer: business-level aggregates built from Silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import commonest, money_per, money_sum
from ledgerlake.operators.joins import join_aggregates, lookup_join
from ledgerlake.operators.order_statistics import exact_median
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.plans.measures import query_measures, measures
from ledgerlake.plans.silver import MERCHANT_DETAILS, join_merchant_details
from ledgerlake.sources.files import exists
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import (
    build_date_filter,
    read_parquet,
    replace_dates,
    overwrite_table,
)
from ledgerlake.sources.scratch import materialize, materialize_if_needed

DAILY_MEASURES = (
    "total_revenue",
    "total_txns",
    "failed_txns",
    "unique_customers",
    "unique_merchants",
    "failure_rate_pct",
)
LTV_INPUTS = ("customer_id", "amount", "status", "transaction_date", "payment_method")


def merchant_daily_performance(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute revenue, volume and failure rate per merchant and date, joining merchant details after aggregation."""
    return _aggregate_merchant_performance(
        silver, merchants, "merchant_id", "transaction_date"
    )


def merchant_performance(
    silver: DataFrame, merchants: DataFrame, report_date: date
) -> DataFrame:
    """Compute all-time revenue, volume and failure rate per merchant, filling missing details with empty strings."""
    totals = _aggregate_merchant_performance(silver, merchants, "merchant_id").fillna(
        "", list(MERCHANT_DETAILS)
    )
    report_date_col = F.lit(report_date).alias("report_date")
    return totals.select(
        "merchant_id",
        *MERCHANT_DETAILS,
        report_date_col,
        "total_revenue",
        "txn_count",
        "failure_rate_pct",
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Compute revenue, volume, exact distinct customer and merchant counts, and failure rate per date."""
    return query_measures(silver, DAILY_MEASURES, ["transaction_date"])


def customer_ltv(silver: DataFrame) -> DataFrame:
    """Compute lifetime value per customer. ``silver`` is scanned more than once, so materialize it first.

    Pre-aggregating by customer and payment method gives the preferred method without collecting
    each customer's values in memory.
    """
    method_totals = silver.groupBy("customer_id", "payment_method").agg(
        *measures("total_revenue", "total_amount", "total_txns"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    totals = method_totals.groupBy("customer_id").agg(
        money_sum("total_revenue").alias("total_spent"),
        F.sum("total_txns").alias("total_txns"),
        money_per(F.sum("total_amount"), F.sum("total_txns")).alias("avg_txn_value"),
        F.min("first_date").alias("first_txn_date"),
        F.max("last_date").alias("last_txn_date"),
        commonest("payment_method", "total_txns").alias("preferred_payment_method"),
    )
    return join_aggregates(
        totals, exact_median(silver, ["customer_id"], "amount"), ["customer_id"]
    ).select(
        "customer_id",
        "total_spent",
        "total_txns",
        "avg_txn_value",
        F.col("median").alias("median_amount"),
        "first_txn_date",
        "last_txn_date",
        "preferred_payment_method",
    )


def refresh_gold(silver: KeyedTable, merchants: DataFrame, gold_dir: str) -> None:
    """Incrementally refresh the three Gold tables from Silver.

    The daily tables are rebuilt only for changed dates, including the previous dates of corrected rows. Lifetime
    value is recomputed only for changed customers if Silver tracks ``customer_id``. Silver retains both sets of
    changes until the refresh succeeds, so an interrupted run does not lose them.
    """
    changed_dates = silver.changed_dates()
    if not changed_dates:
        return
    transactions = silver.read()
    affected_transactions = transactions.filter(
        build_date_filter("transaction_date", changed_dates)
    )

    def refresh_table(table_name: str, df: DataFrame) -> None:
        replace_dates(df, f"{gold_dir}/{table_name}", "transaction_date", changed_dates)

    run_in_parallel(
        silver.spark,
        lambda: refresh_table(
            "merchant_performance",
            merchant_daily_performance(affected_transactions, merchants),
        ),
        lambda: refresh_table("daily_summary", daily_summary(affected_transactions)),
        lambda: _refresh_ltv(
            transactions, silver.changed_values(), f"{gold_dir}/customer_ltv"
        ),
    )
    silver.acknowledge_changes()


def _refresh_ltv(
    silver: DataFrame, changed_customers: DataFrame | None, path: str
) -> None:
    """Recompute LTV for changed customers, or in full if changes are untracked or the table is missing or incomplete."""
    spark = silver.sparkSession
    if changed_customers is None or not exists(spark, f"{path}/_SUCCESS"):
        overwrite_table(customer_ltv(silver), path)
        return
    changed_ids = materialize_if_needed(changed_customers)
    affected_transactions = lookup_join(
        silver.select(*LTV_INPUTS),
        changed_ids,
        ["customer_id"],
        "left_semi",
        match_nulls=True,
    )
    recomputed = customer_ltv(materialize(affected_transactions))
    existing = read_parquet(spark, path, recomputed.schema)
    unchanged = lookup_join(
        existing, changed_ids, ["customer_id"], "left_anti", match_nulls=True
    )
    overwrite_table(materialize(unchanged.unionByName(recomputed)), path)


def _aggregate_merchant_performance(
    silver: DataFrame, merchants: DataFrame, *by: str
) -> DataFrame:
    totals = silver.groupBy(*by).agg(
        *measures("total_revenue", "failure_rate_pct", txn_count="total_txns")
    )
    enriched = join_merchant_details(totals, merchants, *MERCHANT_DETAILS)
    return enriched.select(
        *by, *MERCHANT_DETAILS, "total_revenue", "txn_count", "failure_rate_pct"
    )

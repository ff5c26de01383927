"""Staging, fact and dimension models for the payments warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import first_matching_label
from ledgerlake.functions.dates import elapsed_units
from ledgerlake.functions.numeric import (
    MONEY,
    MONEY_TOTAL,
    money_or_zero,
    money_sum,
    percent,
    rounded_quotient,
)
from ledgerlake.functions.text import sha256_hex
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.plans.measures import has_status, measures
from ledgerlake.plans.silver import (
    ARRIVAL_ORDER,
    CORE_COLUMNS,
    is_valid,
    join_merchant_details,
)
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import overwrite_table

# Minimum trailing GMV for each merchant tier, highest first. Merchants below every threshold are BRONZE.
TIER_THRESHOLDS = {"PLATINUM": 1_000_000, "GOLD": 500_000, "SILVER": 100_000}
LOWEST_TIER = "BRONZE"


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Select transactions with an ID and a positive amount. Deduplication is left to the fact table upsert."""
    return raw.filter(is_valid(allow_zero=False)).select(
        *CORE_COLUMNS, "currency", "failure_reason", *ARRIVAL_ORDER
    )


def stage_payments(
    raw: DataFrame, customers: DataFrame, merchants: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Build the four staging views, dropping rows with a null key."""
    renamed_events = events.withColumnsRenamed(
        {"ts": "event_timestamp", "props": "properties"}
    )
    return {
        "stg_transactions": stage_transactions(raw),
        "stg_customers": customers.filter(F.col("customer_id").isNotNull()).drop(
            "promotions"
        ),
        "stg_merchants": merchants.filter(F.col("merchant_id").isNotNull()).drop(
            "partner_ids"
        ),
        "stg_events": renamed_events.filter(F.col("event_id").isNotNull()),
    }


def fct_transactions(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Enrich staged transactions with customer tier, merchant details and GMV contribution."""
    tiers = customers.select(
        "customer_id", F.col("account_tier").alias("customer_tier")
    )
    details = [
        "merchant_name",
        F.col("category").alias("business_category"),
        F.col("city").alias("merchant_city"),
    ]
    with_tiers = lookup_join(transactions, tiers, ["customer_id"])
    return join_merchant_details(
        with_tiers, merchants, *details, keys_from=transactions
    ).select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "customer_tier",
        "merchant_id",
        "merchant_name",
        "business_category",
        "merchant_city",
        "amount",
        "currency",
        "payment_method",
        F.col("status").alias("transaction_status"),
        "failure_reason",
        F.when(has_status("COMPLETED"), F.col("amount"))
        .otherwise(0)
        .cast(MONEY)
        .alias("gmv_contribution"),
        F.col("ingestion_timestamp").alias("loaded_at"),
        "ingest_seq",
    )


def get_transaction_fact_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``KeyedTable`` for ``fct_transactions``."""
    return KeyedTable(
        spark, f"{output_dir}/fct_transactions", ["transaction_id"], "transaction_date"
    )


def load_transaction_fact(
    fact_table: KeyedTable,
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
) -> None:
    """Upsert staged transactions newer than the table's high-water mark, filtering before the joins."""
    new_transactions = transactions.filter(
        fact_table.newer_than_stored("loaded_at", "ingestion_timestamp")
    )
    fact_table.upsert(
        fct_transactions(new_transactions, customers, merchants),
        ["loaded_at", "ingest_seq"],
    )


def compute_daily_gmv(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate gross merchandise value and failure metrics by date and merchant, excluding unknown merchants."""
    metrics = {
        "transaction_count": "total_txns",
        "gmv_inr": "total_revenue",
        "failed_amount_inr": "failed_amount",
        "failed_count": "failed_txns",
        "failure_rate_pct": "failure_rate_pct",
    }
    totals = transactions.groupBy("transaction_date", "merchant_id").agg(
        *measures(**metrics)
    )
    matched = join_merchant_details(
        totals,
        merchants,
        "merchant_name",
        F.col("category").alias("business_category"),
        how="inner",
    )
    return matched.select(
        "transaction_date",
        "merchant_id",
        "merchant_name",
        "business_category",
        *metrics,
    )


def compute_merchant_tier_30d(
    daily_gmv: DataFrame, as_of: date, thresholds: Mapping[str, float] = TIER_THRESHOLDS
) -> DataFrame:
    """Compute each merchant's metrics and tier from 30 days before ``as_of`` through ``as_of``, inclusive."""
    return (
        daily_gmv.filter(
            F.col("transaction_date").between(as_of - timedelta(days=30), as_of)
        )
        .groupBy("merchant_id")
        .agg(
            money_sum("gmv_inr").alias("gmv_30d_inr"),
            F.sum("transaction_count").alias("transactions_30d"),
            (F.sum(_failure_rate_bps()) / (F.count("*") * 100)).alias(
                "failure_rate_30d_pct"
            ),
            F.max("transaction_date").alias("last_transaction_date"),
        )
        .withColumn(
            "current_tier",
            first_matching_label(
                {
                    tier: F.col("gmv_30d_inr") >= min_gmv
                    for tier, min_gmv in thresholds.items()
                },
                LOWEST_TIER,
            ),
        )
    )


def dim_merchants(merchants: DataFrame, performance: DataFrame) -> DataFrame:
    """Join active merchants to their trailing metrics, defaulting to zeros and the lowest tier if they have none."""
    return (
        merchants.filter("is_active")
        .join(performance, "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "category",
            "city",
            "gstin",
            "contact_email",
            "onboarding_date",
            "sla_threshold_inr",
            F.coalesce("current_tier", F.lit(LOWEST_TIER)).alias("current_tier"),
            money_or_zero("gmv_30d_inr").alias("gmv_30d_inr"),
            F.coalesce("transactions_30d", F.lit(0)).alias("transactions_30d"),
            F.coalesce("failure_rate_30d_pct", F.lit(0.0)).alias(
                "failure_rate_30d_pct"
            ),
            "last_transaction_date",
        )
    )


def compute_daily_revenue_growth(daily_gmv: DataFrame) -> DataFrame:
    """Compute daily totals and GMV growth since the previous date with data.

    The unpartitioned window processes only one row per date.
    """
    totals = daily_gmv.groupBy("transaction_date").agg(
        money_sum("gmv_inr").alias("total_gmv_inr"),
        F.sum("transaction_count").alias("total_transactions"),
        F.count("*").alias("active_merchants"),
        money_sum("failed_amount_inr").alias("total_failed_inr"),
        percent(F.sum(_failure_rate_bps()), F.count("*") * 10_000).alias(
            "avg_failure_rate_pct"
        ),
    )
    return (
        totals.withColumn(
            "previous",
            F.lag("total_gmv_inr").over(
                Window.orderBy(F.asc_nulls_last("transaction_date"))
            ),
        )
        .withColumn(
            "gmv_change", (F.col("total_gmv_inr") - F.col("previous")).cast(MONEY_TOTAL)
        )
        .withColumn(
            "gmv_growth_pct",
            rounded_quotient(F.col("gmv_change") * 100, "previous").cast("double"),
        )
        .drop("previous")
    )


def dim_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Select active customers, truncating birth dates to the month and hashing contact details and tax IDs."""
    return customers.filter("is_active").select(
        "customer_id",
        "account_tier",
        "kyc_status",
        F.trunc("date_of_birth", "month").alias("birth_month"),
        elapsed_units("year", "date_of_birth", F.lit(as_of)).alias("age_years"),
        "registration_date",
        "last_login_at",
        sha256_hex("email").alias("email_hash"),
        sha256_hex("phone").alias("phone_hash"),
        sha256_hex("pan_number").alias("pan_hash"),
    )


def build(
    staged: Mapping[str, DataFrame], as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Write all tables in dependency order and read them back. Independent branches run in parallel."""
    transactions, customers, merchants = (
        staged[f"stg_{name}"] for name in ("transactions", "customers", "merchants")
    )
    spark = transactions.sparkSession
    tables: dict[str, DataFrame] = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = overwrite_table(df, f"{output_dir}/{name}")
        return tables[name]

    def build_gmv_tables() -> None:
        daily_gmv = write_table(
            "int_daily_gmv", compute_daily_gmv(transactions, merchants)
        )
        write_table("fct_daily_revenue", compute_daily_revenue_growth(daily_gmv))
        performance = write_table(
            "int_merchant_performance", compute_merchant_tier_30d(daily_gmv, as_of)
        )
        write_table("dim_merchants", dim_merchants(merchants, performance))

    fact_table = get_transaction_fact_table(spark, output_dir)
    run_in_parallel(
        spark,
        lambda: load_transaction_fact(fact_table, transactions, customers, merchants),
        build_gmv_tables,
        lambda: write_table("dim_customers", dim_customers(customers, as_of)),
    )
    return {"fct_transactions": fact_table.read(), **tables}


def _failure_rate_bps() -> Column:
    """Convert the daily failure rate to integer basis points so its mean is independent of summation order."""
    return F.round(F.col("failure_rate_pct") * 100).cast("long")

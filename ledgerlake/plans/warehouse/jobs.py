"""Entry points for building the three warehouses, either in full or one table at a time.

Incremental jobs first replay a historical load for each of their ``load_dates``, then load the current feed.
Scheduled runs pass an empty ``load_dates`` and so perform a single load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import load_checks
from ledgerlake.functions.numeric import MONEY_TOTAL, money_sum
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.operators.table_checks import run_checks
from ledgerlake.plans.periods import AS_OF, MONTHLY_LOADS, iter_feed_snapshots
from ledgerlake.plans.warehouse import delivery, merchant_kpis, payments, workforce
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import overwrite_table
from ledgerlake.sources.scratch import resolve_output_dir, publish_table
from ledgerlake.sources.tables import read_as_stored, read_table, read_tables
from ledgerlake.sources.text_files import write_json_report

# GMV column of each payments table that has one. Comparing their totals shows where the tables diverge.
GMV_COLUMNS = {
    "fct_transactions": "gmv_contribution",
    "int_daily_gmv": "gmv_inr",
    "int_merchant_performance": "gmv_30d_inr",
    "fct_daily_revenue": "total_gmv_inr",
}
PAYROLL_LOADS = (date(2023, 10, 1), date(2024, 2, 1))


def payments_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the payments warehouse and report each model's row count and total GMV."""
    sources = read_tables(spark, data_dir, "raw_transactions", "customers", "merchants")
    staging_views = payments.stage_payments(
        *sources, read_as_stored(spark, data_dir, "events")
    )
    models = {
        **staging_views,
        **payments.build(staging_views, as_of, resolve_output_dir(spark, output_dir)),
    }

    def summarize_model(name: str) -> DataFrame:
        gmv = (
            money_sum(GMV_COLUMNS[name])
            if name in GMV_COLUMNS
            else F.lit(None).cast(MONEY_TOTAL)
        )
        return models[name].agg(F.count("*").alias("row_count"), gmv.alias("gmv_total"))

    return union_labelled({name: summarize_model(name) for name in models}, "model")


def fct_transactions_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_dates: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Incrementally load the enriched transaction fact table, upserting only rows newer than its high-water mark."""
    raw_df, customers, merchants = read_tables(
        spark, data_dir, "raw_transactions", "customers", "merchants"
    )
    fact_table = payments.get_transaction_fact_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    for snapshot_df in iter_feed_snapshots(
        payments.stage_transactions(raw_df), "ingestion_timestamp", load_dates
    ):
        payments.load_transaction_fact(fact_table, snapshot_df, customers, merchants)
    return fact_table.read().drop("ingest_seq")


def daily_gmv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild gross merchandise value and failure metrics by day and merchant, excluding unmatched merchants."""
    return publish_table(_build_daily_gmv(spark, data_dir), output_dir, "int_daily_gmv")


def dim_merchants_tiered(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the merchant dimension with trailing 30-day performance and a tier."""
    target_dir = resolve_output_dir(spark, output_dir)
    trailing_30d_df = payments.compute_merchant_tier_30d(
        _build_daily_gmv(spark, data_dir), as_of
    )
    performance_df = publish_table(
        trailing_30d_df, target_dir, "int_merchant_performance"
    )
    return publish_table(
        payments.dim_merchants(
            read_table(spark, data_dir, "merchants"), performance_df
        ),
        target_dir,
        "dim_merchants",
    )


def daily_revenue_growth(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily GMV table for finance, with day-on-day change and growth."""
    return publish_table(
        payments.compute_daily_revenue_growth(_build_daily_gmv(spark, data_dir)),
        output_dir,
        "fct_daily_revenue",
    )


def dim_customers_masked(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the customer dimension for analysts, with contact details and tax IDs hashed."""
    return publish_table(
        payments.dim_customers(read_table(spark, data_dir, "customers"), as_of),
        output_dir,
        "dim_customers",
    )


def merchant_kpi_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the merchant KPI mart without test merchants, and write data quality reports for staging and the mart."""
    raw_df, merchants = read_tables(spark, data_dir, "raw_transactions", "merchants")
    target_dir = f"{resolve_output_dir(spark, output_dir)}/merchant_kpis"
    staged_df = merchant_kpis.stage_normalized_transactions(raw_df)

    def check_and_report(name: str, df: DataFrame) -> DataFrame:
        write_json_report(
            run_checks(df, load_checks(f"kpi_{name}_checks")),
            f"{target_dir}/{name}_tests",
        )
        return df

    _, mart_df = run_in_parallel(
        spark,
        lambda: check_and_report("staging", staged_df),
        lambda: check_and_report(
            "mart",
            overwrite_table(
                merchant_kpis.merchant_kpis(staged_df, merchants), f"{target_dir}/mart"
            ),
        ),
    )
    return mart_df


def workforce_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the workforce warehouse and report each model's row count."""
    sources = read_tables(spark, data_dir, "workforce", "payroll")
    tables = workforce.build(*sources, as_of, resolve_output_dir(spark, output_dir))
    return _count_model_rows({**workforce.stage_workforce(*sources), **tables})


def dim_people(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the people dimension with latest review, grade, age, tenure and hashed PII."""
    return publish_table(
        workforce.dim_people(read_table(spark, data_dir, "workforce"), as_of),
        output_dir,
        "dim_people",
    )


def headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild headcount and average tenure by department, location, employment type and grade."""
    return publish_table(
        workforce.headcount(read_table(spark, data_dir, "workforce"), as_of),
        output_dir,
        "int_headcount",
    )


def fct_payroll_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_dates: Sequence[date] = PAYROLL_LOADS,
) -> DataFrame:
    """Incrementally upsert the payroll ledger, with each payslip's department and point-in-time grade."""
    payroll, employees = read_tables(spark, data_dir, "payroll", "workforce")
    ledger_table = workforce.get_payroll_ledger_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    for snapshot_df in iter_feed_snapshots(payroll, "loaded_at", load_dates):
        workforce.load_payroll_ledger(ledger_table, snapshot_df, employees)
    return ledger_table.read()


def delivery_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the food-delivery warehouse and report each model's row count."""
    staging_views = delivery.stage_delivery(
        *read_tables(spark, data_dir, "delivery_orders", "merchants", "customers")
    )
    return _count_model_rows(
        {
            **staging_views,
            **delivery.build(
                staging_views, as_of, resolve_output_dir(spark, output_dir)
            ),
        }
    )


def fct_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_dates: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Incrementally upsert the delivery fact table, with cuisine, ratings and delivery times."""
    orders, merchants = read_tables(spark, data_dir, "delivery_orders", "merchants")
    fact_table = delivery.get_delivery_fact_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    for snapshot_df in iter_feed_snapshots(
        delivery.stage_orders(orders), "loaded_at", load_dates
    ):
        delivery.load_delivery_fact(
            fact_table, snapshot_df, delivery.stage_outlets(merchants)
        )
    return fact_table.read().drop("change_no")


def user_behaviour(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ordering behaviour metrics for each delivery user."""
    return publish_table(
        _build_user_behaviour(spark, data_dir), output_dir, "int_user_behaviour"
    )


def dim_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the delivery user dimension with behaviour metrics, hashed contact details and no addresses."""
    users = delivery.stage_users(read_table(spark, data_dir, "customers"))
    return publish_table(
        delivery.dim_users(users, _build_user_behaviour(spark, data_dir), as_of),
        output_dir,
        "dim_users",
    )


def _build_user_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.compute_user_behaviour(
        delivery.stage_orders(read_table(spark, data_dir, "delivery_orders"))
    )


def _build_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df, merchants = read_tables(spark, data_dir, "raw_transactions", "merchants")
    return payments.compute_daily_gmv(payments.stage_transactions(raw_df), merchants)


def _count_model_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in models.items()},
        "model",
    )

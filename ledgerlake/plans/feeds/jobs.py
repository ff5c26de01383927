"""Entry points for the business feeds. Date-partitioned feeds overwrite only ``run_date`` when it is provided."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import load_config
from ledgerlake.plans.feeds import customers, finance, partners, risk
from ledgerlake.plans.feeds.daily import DailyFeeds
from ledgerlake.plans.periods import AS_OF, RUN_AT
from ledgerlake.plans.secrets import resolve_secret
from ledgerlake.plans.silver import read_silver, with_run_date
from ledgerlake.sources.parquet import build_date_filter
from ledgerlake.sources.scratch import resolve_output_dir, publish_table, publish_daily
from ledgerlake.sources.tables import read_table, read_tables

# Placeholder salts for demo runs.
DEMO_SALTS = {"P1": "salt-one", "P2": "salt-two", "P3": "salt-three", "P5": "salt-five"}


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute recency, frequency and spend per customer, and flag customers inactive for 14 days."""
    return publish_table(
        customers.churn_risk(read_silver(spark, data_dir), as_of),
        output_dir,
        "churn_risk",
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Refresh customer spend segments from the last 30 days of transactions."""
    return publish_table(
        customers.customer_segments(read_silver(spark, data_dir), as_of),
        output_dir,
        "customer_segments",
    )


def dormant_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    tier: str = "GOLD",
    city: str = "Velmora",
) -> DataFrame:
    """Find customers in the given tier and city who have not transacted in 30 days."""
    customers_df = read_table(spark, data_dir, "customers")
    return customers.dormant_customers(
        customers_df, read_silver(spark, data_dir), as_of, tier, city
    )


def marketing_attribution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Attribute revenue to promotion channels and compute each channel's return on discount spend."""
    attribution = customers.marketing_attribution(
        read_silver(spark, data_dir), read_table(spark, data_dir, "customers")
    )
    return publish_table(attribution, output_dir, "marketing_attribution")


def merchant_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Flag merchants whose daily failure rate exceeds 30%, with a confidence level."""
    scores = risk.merchant_risk_scores(read_silver(spark, data_dir))
    return publish_daily(
        scores, output_dir, "merchant_risk_scores", "transaction_date", run_date
    )


def merchant_risk_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a merchant's rolling 7-day failure rate exceeds 20%."""
    return risk.merchant_risk_rolling(read_silver(spark, data_dir))


def compliance_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Compute daily regulatory totals per payment method, with transactions over 50,000 flagged for review."""
    summary = risk.compliance_summary(
        risk.flag_for_review(read_silver(spark, data_dir)), run_at
    )
    return publish_daily(
        summary, output_dir, "compliance_daily_summary", "transaction_date", run_date
    )


def fee_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    rates: str = "fee_rates",
) -> DataFrame:
    """Compute volume, fees and net revenue per payment method and day."""
    fees = finance.fee_analysis(read_silver(spark, data_dir), load_config(rates))
    return publish_daily(fees, output_dir, "fee_analysis", "transaction_date", run_date)


def settlement_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Reconcile completed payments against gateway settlement files and report the variance per gateway and day."""
    reconciled = finance.reconcile(
        read_silver(spark, data_dir), read_table(spark, data_dir, "settlements")
    )
    summary = finance.reconciliation_summary(reconciled)
    return publish_daily(
        summary, output_dir, "reconciliation_summary", "reconciliation_date", run_date
    )


def settlement_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments that are unsettled or have a settlement amount mismatch, for follow-up."""
    reconciled = finance.reconcile(
        read_silver(spark, data_dir), read_table(spark, data_dir, "settlements")
    )
    return reconciled.filter("match_status != 'matched'").drop("settlement_no")


def partner_feed_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    salts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export a daily feed per partner of its own merchants' transactions, with customer IDs masked.

    If ``run_date`` is provided, only records that arrived on that date are exported.
    """
    salts = resolve_secret(salts, DEMO_SALTS, output_dir)
    raw, merchants = read_tables(spark, data_dir, "raw_transactions", "merchants")
    date_filter = build_date_filter("run_date", [run_date]) if run_date else F.lit(True)
    export_dir = f"{resolve_output_dir(spark, output_dir)}/partners"
    return partners.export_feeds(
        with_run_date(raw), merchants, salts, export_dir, run_date
    ).filter(date_filter)


def daily_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    run_date: date,
    backfill: bool = False,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the six daily feeds for ``run_date``, or backfill up to that date, and return the output inventory."""
    feeds = _daily_feeds(spark, data_dir, output_dir, run_at)
    feeds.run(run_date, backfill)
    return feeds.inventory()


def daily_feeds_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date = AS_OF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Backfill the six daily feeds before ``since``, run each remaining date with data, and return the inventory."""
    feeds = _daily_feeds(spark, data_dir, output_dir, run_at)
    feeds.run(since - timedelta(days=1), backfill=True)
    remaining_dates = (
        with_run_date(feeds.raw)
        .filter(F.col("run_date") >= since)
        .select("run_date")
        .distinct()
    )
    for (run_date,) in sorted(remaining_dates.collect()):
        feeds.run(run_date)
    return feeds.inventory()


def _daily_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_at: datetime
) -> DailyFeeds:
    raw, settlements = read_tables(spark, data_dir, "raw_transactions", "settlements")
    return DailyFeeds(
        raw, settlements, f"{resolve_output_dir(spark, output_dir)}/daily_feeds", run_at
    )

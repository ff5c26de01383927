"""Entry points for the reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.order_statistics import approx_median
from ledgerlake.plans.measures import (
    MeasureRequest,
    has_status,
    query_measures,
    evaluate_measure_requests,
)
from ledgerlake.plans.periods import AS_OF
from ledgerlake.plans.reports import activity, customers, merchants, questions, views
from ledgerlake.plans.silver import CORE_COLUMNS, read_silver, join_merchant_details
from ledgerlake.sources.scratch import resolve_output_dir, publish_table
from ledgerlake.sources.tables import read_table

FAILURE_MEASURES = ("total_txns", "failed_txns", "failure_rate_pct")
DASHBOARD_MEASURES = (
    "total_txns",
    "completed_txns",
    "failed_txns",
    "total_amount",
    "total_revenue",
    "avg_amount",
    "avg_completed_amount",
    "failure_rate_pct",
)


def semantic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures overall, by method, by status, by day for UPI and by city for dining."""
    silver_df = read_silver(spark, data_dir).select(*CORE_COLUMNS)
    enriched_df = join_merchant_details(
        silver_df, read_table(spark, data_dir, "merchants"), "category", "city"
    )
    requests = {
        "overall": MeasureRequest(),
        "by_method": MeasureRequest(by="payment_method"),
        "by_status": MeasureRequest(by=F.upper("status")),
        "upi_daily": MeasureRequest(
            by="transaction_date", where=F.col("payment_method") == "UPI"
        ),
        "dining_by_city": MeasureRequest(
            by="city", where=F.col("category") == "Dining"
        ),
    }
    return evaluate_measure_requests(enriched_df, DASHBOARD_MEASURES, requests)


def failure_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per payment method, highest first."""
    rates_df = query_measures(
        read_silver(spark, data_dir), FAILURE_MEASURES, ["payment_method"]
    )
    return rates_df.orderBy(F.desc("failure_rate_pct"), "payment_method")


def daily_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate to help distinguish outages from the baseline."""
    return query_measures(
        read_silver(spark, data_dir), FAILURE_MEASURES, ["transaction_date"]
    )


def average_amount(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("merchant_id", "payment_method"),
) -> DataFrame:
    """Compute the mean amount of all payments and of completed payments, per merchant and payment method by default."""
    return query_measures(
        read_silver(spark, data_dir),
        ["total_txns", "avg_amount", "avg_completed_amount"],
        by,
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed payments by method, gateway and failure reason to help prioritise fixes."""
    measure_names = ["failed_txns", "failed_amount", "unique_customers"]
    group_cols = ["payment_method", "payment_gateway", "failure_reason"]
    return query_measures(
        read_silver(spark, data_dir), measure_names, group_cols, has_status("FAILED")
    )


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise performance for each merchant name and category."""
    return merchants.merchant_summary(
        read_silver(spark, data_dir), read_table(spark, data_dir, "merchants")
    )


def top_merchants(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2024, 1, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank the ten merchant names with the highest completed revenue in a period."""
    return merchants.top_merchants(
        read_silver(spark, data_dir),
        read_table(spark, data_dir, "merchants"),
        since,
        as_of,
    )


def top_refund_rate(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank the five merchants with the highest year-to-date refund rate."""
    return merchants.top_refund_rate(
        read_silver(spark, data_dir), read_table(spark, data_dir, "merchants"), as_of
    )


def low_ticket_merchants(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a table of merchants with multiple transactions and a low average ticket size."""
    return publish_table(
        merchants.low_ticket_merchants(read_silver(spark, data_dir)),
        output_dir,
        "flagged_merchants",
    )


def unusual_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three high-volume merchants whose average amount has the largest absolute z-score."""
    return merchants.find_outlier_merchants(
        read_silver(spark, data_dir), read_table(spark, data_dir, "merchants")
    )


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known customers whose completed spend exceeds 1,000, with their tier."""
    return customers.customer_spend(
        read_silver(spark, data_dir), read_table(spark, data_dir, "customers")
    )


def above_customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount exceeds the customer's average."""
    return customers.above_customer_average(read_silver(spark, data_dir))


def repeat_failure_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with more than three failed transactions."""
    return customers.repeat_failure_customers(read_silver(spark, data_dir))


def customer_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's median amount in a single pass."""
    amounts_df = (
        read_silver(spark, data_dir)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", "amount")
    )
    return approx_median(amounts_df, ["customer_id"], "amount").withColumnRenamed(
        "value_count", "txn_count"
    )


def busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five merchants by count of payments over 100, and the top five customers by transaction count."""
    id_cols = {
        "merchant": F.when(F.col("amount") > 100, F.col("merchant_id")),
        "customer": F.col("customer_id"),
    }
    return activity.top_by_count(read_silver(spark, data_dir), id_cols)


def monthly_method_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in total amount for each payment method."""
    return activity.monthly_method_growth(read_silver(spark, data_dir))


def unique_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and merchants per day, per month and overall."""
    return activity.active_accounts_approx(read_silver(spark, data_dir))


def answer_plain_question(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    question: str = "Which were the top 5 merchants by revenue in March 2024?",
    as_of: date = AS_OF,
) -> DataFrame:
    """Answer a natural-language question using the predefined measures and write an audit record."""
    silver_df = read_silver(spark, data_dir).select(*CORE_COLUMNS)
    audit_dir = f"{resolve_output_dir(spark, output_dir)}/question_audit"
    return questions.ask(
        silver_df, read_table(spark, data_dir, "merchants"), question, as_of, audit_dir
    )


def run_sql(spark: SparkSession, data_dir: str, *, statement: str) -> DataFrame:
    """Run one read-only SQL query over the raw tables, Silver and the daily Gold tables."""
    views.register_views(spark, data_dir)
    return views.run_read_only_query(spark, statement)

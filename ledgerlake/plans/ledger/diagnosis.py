"""Data quality checks and revenue metrics for the ledger."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import any_of
from ledgerlake.functions.numeric import money_sum
from ledgerlake.operators.ranking import top_k

BRANDS = ("Brixolo", "Kavundi", "Melvaro", "Ondrixa", "Quessel", "Tavrino")
# Suffixes that source systems append to brand names.
NAME_SUFFIXES = ("Inc", "Ltd", "Subscription", "Rides", "Delivery")
# Timestamps on or after this date are placeholders. Absolute amounts above HIGH_VALUE are treated as data entry errors.
PLACEHOLDER_TIMES_FROM = "2099-01-01"
HIGH_VALUE = 100_000


def anomaly_counts(ledger: DataFrame) -> DataFrame:
    """Return one row of anomaly counts. The total excludes negative amounts, which are expected for refunds."""
    timestamp = F.col("transaction_timestamp")
    name = F.col("merchant_name")
    is_bad_timestamp = (
        (timestamp >= PLACEHOLDER_TIMES_FROM)
        | timestamp.contains("/")
        | (timestamp.contains("-") & (F.length(timestamp) == 10))
    )
    is_inconsistent_name = any_of(
        [
            *map(name.contains, NAME_SUFFIXES),
            name == F.lower(name),
            name == F.upper(name),
            name != F.trim(name),
        ]
    )
    counts = {
        "duplicate_ids": F.count("transaction_id") - F.count_distinct("transaction_id"),
        "null_ids": F.count_if(F.col("transaction_id").isNull()),
        "null_merchants": F.count_if(name.isNull()),
        "null_customers": F.count_if(F.col("customer_id").isNull()),
        "negative_amounts": F.count_if(F.col("transaction_amount") < 0),
        "bad_timestamps": F.count_if(is_bad_timestamp),
        "inconsistent_merchants": F.count_if(is_inconsistent_name),
    }
    total = reduce(
        operator.add,
        [F.col(anomaly) for anomaly in counts if anomaly != "negative_amounts"],
    )
    counts_df = ledger.agg(
        F.count("*").alias("total_rows"),
        *[count.alias(anomaly) for anomaly, count in counts.items()],
    )
    return counts_df.withColumn("total_anomalies", total)


def ledger_metrics(ledger: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute gross revenue, refunds and net revenue. Null types count as purchases, negative amounts as refunds."""
    amount = F.col("transaction_amount")
    txn_type = F.col("transaction_type")
    is_purchase = txn_type.isNull() | txn_type.isin("PURCHASE", "SUCCESS")
    is_refund = (amount < 0) | (txn_type == "REFUND")
    return ledger.groupBy(*group_by).agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_purchase).alias("purchase_count"),
        money_sum(amount, is_purchase & (amount > 0)).alias("gross_revenue"),
        F.count_if(is_refund).alias("refunds_count"),
        money_sum(amount, is_refund).alias("refunds_amount"),
        F.count_if(txn_type == "CHARGEBACK").alias("chargeback_count"),
        money_sum(amount).alias("net_revenue"),
        F.count_if(F.abs(amount) > HIGH_VALUE).alias("high_value_alerts"),
    )


def top_net_merchants(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k merchants by net revenue. Names are not normalized, and a missing name appears as NULL."""
    totals_df = ledger.groupBy(
        F.coalesce("merchant_name", F.lit("NULL")).alias("merchant")
    ).agg(
        money_sum("transaction_amount").alias("net_revenue"),
        F.count("*").alias("txn_count"),
    )
    return top_k(totals_df, k, F.desc("net_revenue"), F.asc("merchant"))

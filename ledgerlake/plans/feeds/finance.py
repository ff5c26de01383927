"""Finance feeds: processing fees and settlement reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import first_matching_label, map_code
from ledgerlake.functions.numeric import MONEY_TOTAL, exact, money_sum
from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.plans.measures import has_status, measures

MATCH_STATUSES = ("matched", "disputed", "missing")


def fee_analysis(silver: DataFrame, fee_rates_pct: Mapping[str, float]) -> DataFrame:
    """Compute volume, fees and net revenue per date and payment method. A missing rate yields nulls, not a zero fee."""
    rate = map_code(
        "payment_method", {method: exact(pct) for method, pct in fee_rates_pct.items()}
    )
    fee = F.round(F.col("gross_revenue") * rate * exact(0.01), 2).cast(MONEY_TOTAL)
    return (
        silver.groupBy("transaction_date", "payment_method")
        .agg(*measures(txn_count="total_txns", gross_revenue="total_revenue"))
        .withColumns(
            {
                "fee_rate_pct": rate.cast("double"),
                "fee_amount": fee,
                "effective_revenue": (F.col("gross_revenue") - fee).cast(MONEY_TOTAL),
            }
        )
    )


def reconcile(
    silver: DataFrame, settlements: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Join each completed payment to its latest gateway settlement and add a ``match_status``.

    Both sides are unique on the join key (transaction and gateway), so the join cannot be skewed.
    """
    latest = dedup_latest(
        settlements, ["transaction_id", "gateway"], ["settlement_date", "settlement_no"]
    )
    ledger = silver.filter(has_status("COMPLETED")).select(
        "transaction_id",
        F.col("payment_gateway").alias("gateway"),
        "transaction_date",
        "amount",
    )
    is_match = F.abs(F.col("settled_amount") - F.col("amount")) <= exact(tolerance)
    match_status = first_matching_label(
        {"missing": F.col("settlement_no").isNull(), "matched": is_match}, "disputed"
    )
    return ledger.join(latest, ["transaction_id", "gateway"], "left").withColumn(
        "match_status", match_status
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Compute match status counts and net variance (ledger total minus settled total) per gateway and date."""
    return (
        reconciled.groupBy(
            "gateway", F.col("transaction_date").alias("reconciliation_date")
        )
        .agg(
            *[
                F.count_if(F.col("match_status") == status).alias(f"{status}_count")
                for status in MATCH_STATUSES
            ],
            money_sum("amount").alias("ledger_amount"),
            money_sum("settled_amount").alias("settled_amount"),
        )
        .withColumn(
            "net_variance",
            (F.col("ledger_amount") - F.col("settled_amount")).cast(MONEY_TOTAL),
        )
    )

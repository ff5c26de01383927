"""Ledger cleaning steps. Each one drops or modifies data, so it requires manual approval before it runs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.operators.repair import (
    canonicalize_names,
    drop_bad_rows,
    fill_defaults,
    normalize_timestamps,
)
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.plans.ledger.diagnosis import (
    BRANDS,
    HIGH_VALUE,
    PLACEHOLDER_TIMES_FROM,
    ledger_metrics,
)
from ledgerlake.sources.files import read_json, write_json
from ledgerlake.sources.parquet import overwrite_table

DECISIONS = ("APPLY", "REJECT", "INVESTIGATE")


def get_latest_entries(ledger: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """Return the latest entry per transaction, ordered by the raw timestamp string, then by entry number."""
    return dedup_latest(
        ledger, ["transaction_id"], ["transaction_timestamp", "entry_no"], keep_unkeyed
    )


def repair_negatives(ledger: DataFrame, policy: str = "retype") -> DataFrame:
    """Repair negative entries according to ``policy``.

    ``retype`` keeps the sign and relabels misclassified negative entries as REFUND. ``abs`` takes the absolute
    amount, which turns refunds into revenue.
    """
    amount = F.col("transaction_amount")
    txn_type = F.col("transaction_type")
    if policy == "retype":
        return ledger.withColumn(
            "transaction_type",
            F.when((amount < 0) & (txn_type != "CHARGEBACK"), "REFUND").otherwise(
                txn_type
            ),
        )
    if policy == "abs":
        return ledger.withColumn("transaction_amount", F.abs(amount))
    raise ValueError(f"unknown policy {policy!r}; use retype or abs")


# Cleaning step for each issue, in execution order. Timestamps must be normalized before comparison with the cutoff.
TREATMENTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "null_ids": lambda df: df.filter(F.col("transaction_id").isNotNull()),
    "duplicates": lambda df: get_latest_entries(df, keep_unkeyed=True),
    "null_merchants": lambda df: fill_defaults(df, {"merchant_name": "UNKNOWN"}),
    "null_customers": lambda df: fill_defaults(df, {"customer_id": "GUEST"}),
    "time_formats": lambda df: normalize_timestamps(df, "transaction_timestamp"),
    "future_times": lambda df: drop_bad_rows(
        df, F.col("transaction_timestamp") >= PLACEHOLDER_TIMES_FROM
    ),
    "spellings": lambda df: canonicalize_names(df, "merchant_name", BRANDS),
    "negative_amounts": repair_negatives,
    "outliers": lambda df: drop_bad_rows(df, F.abs("transaction_amount") > HIGH_VALUE),
}


def read_decisions(spark: SparkSession, ledger_dir: str) -> dict[str, str]:
    """Return the stored decisions, keyed by issue."""
    return read_json(spark, f"{ledger_dir}/decisions.json") or {}


def record_decisions(
    spark: SparkSession, ledger_dir: str, decisions: Mapping[str, str]
) -> None:
    """Upsert APPLY, REJECT or INVESTIGATE decisions for the given issues, leaving other issues unchanged."""
    for issue, decision in decisions.items():
        if issue not in TREATMENTS or decision not in DECISIONS:
            raise ValueError(f"cannot decide {decision!r} on {issue!r}")
    write_json(
        spark,
        f"{ledger_dir}/decisions.json",
        {**read_decisions(spark, ledger_dir), **decisions},
    )


def apply_treatments(
    bronze_df: DataFrame, approved_issues: Collection[str]
) -> DataFrame:
    """Apply the approved cleaning steps, always in ``TREATMENTS`` order."""
    cleaned_df = bronze_df
    for issue, transform in TREATMENTS.items():
        if issue in approved_issues:
            cleaned_df = transform(cleaned_df)
    return cleaned_df.drop("entry_no").withColumn("quality_flag", F.lit("CLEANED"))


def rebuild_silver(bronze_df: DataFrame, ledger_dir: str) -> DataFrame:
    """Rebuild Silver from unmodified Bronze using the stored decisions, so revoking an approval reverts its step."""
    spark = bronze_df.sparkSession
    decisions = read_decisions(spark, ledger_dir)
    approved_issues = [issue for issue in TREATMENTS if decisions.get(issue) == "APPLY"]
    silver_df = overwrite_table(
        apply_treatments(bronze_df, approved_issues), f"{ledger_dir}/silver"
    )
    skipped_issues = {
        issue: decisions.get(issue, "UNDECIDED")
        for issue in TREATMENTS
        if issue not in approved_issues
    }
    write_json(
        spark,
        f"{ledger_dir}/treatment_report.json",
        {"applied": approved_issues, "skipped": skipped_issues},
    )
    return silver_df


def treatment_impact(bronze_df: DataFrame) -> DataFrame:
    """Compare the raw ledger's metrics with those after the naive and safe repairs of negative amounts.

    Both repairs start from the same deduplicated entries, which Spark shuffles only once.
    """
    deduped_df = get_latest_entries(bronze_df)
    variants = {
        "raw": bronze_df,
        "naive": repair_negatives(deduped_df, "abs"),
        "safe": repair_negatives(deduped_df, "retype"),
    }
    return union_labelled(
        {name: ledger_metrics(df) for name, df in variants.items()}, "variant"
    )

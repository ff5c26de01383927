"""Payments business rules that a schema cannot express, and the daily data quality scorecard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_matching_labels, is_true, explode_records
from ledgerlake.functions.numeric import exact
from ledgerlake.plans.measures import KNOWN_STATUSES, has_status, measures
from ledgerlake.plans.silver import CORE_COLUMNS, join_merchant_details
from ledgerlake.sources.scratch import materialize


def domain_violations(
    raw_df: DataFrame, merchants_df: DataFrame, as_of: date, upi_limit: int = 100_000
) -> DataFrame:
    """Return one row per raw record and violated business rule.

    Nulls are not violations; missing values are covered by the data contract.
    """
    amount = F.col("amount")
    rules = {
        "upi_over_limit": (F.upper("payment_method") == "UPI") & (amount > upi_limit),
        "future_date": F.col("transaction_date") > as_of,
        "unknown_status": ~has_status(*KNOWN_STATUSES),
        "unknown_merchant": F.col("merchant_id").isNotNull() & F.col("known").isNull(),
        "completed_zero": has_status("COMPLETED") & (amount == 0),
    }
    joined_df = join_merchant_details(
        raw_df.select("ingest_seq", *CORE_COLUMNS),
        merchants_df,
        F.lit(True).alias("known"),
    )
    return joined_df.select(
        "ingest_seq",
        F.explode(all_matching_labels(rules)).alias("violation"),
        "transaction_id",
    )


def outlier_rows(
    silver_df: DataFrame, as_of: date, mean_multiplier: float = 3
) -> DataFrame:
    """Return transactions with an amount above ``mean_multiplier`` times the exact overall mean, or a future date."""
    payments_df = materialize(
        silver_df.select("transaction_id", "amount", "transaction_date")
    )
    totals = payments_df.agg(F.struct(*measures("total_amount", "total_txns"))).scalar()
    flags = {
        "amount_outlier": F.col("amount") * totals["total_txns"]
        > totals["total_amount"] * exact(mean_multiplier),
        "future_date": is_true(F.col("transaction_date") > as_of),
    }
    return payments_df.withColumns(flags).filter(
        F.col("amount_outlier") | F.col("future_date")
    )


def quality_scorecard(
    df: DataFrame, expected_cols: Sequence[str], key: str, by: str
) -> DataFrame:
    """Return the null rate per batch and expected column, with the batch's duplicate rate, schema match and score.

    The score is the mean of completeness, uniqueness and schema match, from 0 to 100.
    A missing column is treated as entirely null.
    """
    missing_cols = [name for name in expected_cols if name not in df.columns]
    row_count = F.col("row_count")
    counts_df = (
        df.withColumns({name: F.lit(None).cast("string") for name in missing_cols})
        .groupBy(by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            *[F.count(name).alias(f"filled_{name}") for name in expected_cols],
        )
    )
    null_rates = {
        name: (row_count - F.col(f"filled_{name}")) / row_count
        for name in expected_cols
    }
    duplicate_rate = (F.col(f"filled_{key}") - F.col("distinct_keys")) / row_count
    schema_match = 0 if missing_cols else 1
    completeness = 1 - sum(null_rates.values()) / len(expected_cols)
    return counts_df.select(
        by,
        explode_records(
            {"column_name": name, "null_rate": rate}
            for name, rate in null_rates.items()
        ),
        row_count,
        duplicate_rate.alias("duplicate_rate"),
        F.lit(schema_match).alias("schema_match"),
        ((completeness + (1 - duplicate_rate) + schema_match) * 100 / 3).alias(
            "overall_quality_score"
        ),
    )

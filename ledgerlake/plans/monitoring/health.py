"""The morning data health report for on-call engineers, and realism scoring for test datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.drift import (
    compare_columns,
    global_aggregate,
    value_set_drift,
)
from ledgerlake.operators.profiling import null_rates, value_distribution
from ledgerlake.plans.measures import query_measures, measures
from ledgerlake.plans.silver import (
    CORE_COLUMNS,
    get_latest_transactions,
    join_merchant_details,
)
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.text_files import write_json_report


def profile_summary(silver: DataFrame) -> DataFrame:
    """Return a one-row profile of Silver: row count, completeness, distinct statuses, amount statistics and revenue."""
    non_null_count = sum(F.count(name) for name in CORE_COLUMNS)
    return silver.agg(
        F.count("*").alias("silver_rows"),
        F.try_divide(non_null_count * 100, F.count("*") * len(CORE_COLUMNS)).alias(
            "completeness_pct"
        ),
        F.count_distinct(F.upper("status")).alias("distinct_statuses"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        *measures(amount_mean="avg_amount", total_revenue="total_revenue"),
    )


def gold_health(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return one row with the merchant count, mean and maximum failure rates, and the worst-performing merchant."""
    failure_rates_df = query_measures(
        silver, ["failure_rate_pct"], ["merchant_id"], F.col("merchant_id").isNotNull()
    )
    sort_key = F.struct(-F.col("failure_rate_pct"), "merchant_id")
    return join_merchant_details(failure_rates_df, merchants, "merchant_name").agg(
        F.count("*").alias("merchant_count"),
        F.avg("failure_rate_pct").alias("avg_failure_rate"),
        F.max("failure_rate_pct").alias("max_failure_rate"),
        F.min_by("merchant_id", sort_key).alias("worst_merchant_id"),
        F.min_by("merchant_name", sort_key).alias("worst_merchant_name"),
    )


def write_morning_report(
    raw: DataFrame, merchants: DataFrame, report_dir: str
) -> DataFrame:
    """Write the report's four JSON sections, and return its one-row ``summary``."""
    silver = materialize(get_latest_transactions(raw).select(*CORE_COLUMNS))
    profile_df = profile_summary(silver)
    merchant_health = gold_health(silver, merchants).select(F.struct("*")).scalar()
    sections = {
        "summary": profile_df.withColumn("merchants", merchant_health).select(
            *profile_df.columns, "merchants.*"
        ),
        "null_rates": null_rates(silver),
        "status_counts": value_distribution(silver, ["status"]),
        "drift": value_set_drift(raw, silver, sides=("bronze", "silver")),
    }
    write_tasks = [
        partial(write_json_report, df, f"{report_dir}/{name}")
        for name, df in sections.items()
    ]
    return run_in_parallel(raw.sparkSession, *write_tasks)[0]


def compare_datasets(
    real_df: DataFrame, candidate_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two datasets' null rates, distinct counts and means per column, with an overall ``realism_score``.

    A column's similarity is 1 minus the distance between its distributions, discounted by the difference in null
    rates. The score is the mean similarity, scaled from 0 to 100.
    """
    sides = {"real": "baseline", "candidate": "current"}
    null_rate = {
        name: F.try_divide(
            F.col(f"{side}_rows") - F.col(f"{side}_values"), f"{side}_rows"
        )
        for name, side in sides.items()
    }
    fallback_distance = (F.col("baseline_values") + F.col("current_values") > 0).cast(
        "double"
    )
    null_rate_diff = F.coalesce(
        F.abs(null_rate["real"] - null_rate["candidate"]), F.lit(0.0)
    )
    similarity = (
        1 - F.least(F.coalesce("distance", fallback_distance), F.lit(1.0))
    ) * (1 - null_rate_diff)
    return compare_columns(real_df, candidate_df, columns).select(
        "column_name",
        *[rate.alias(f"{name}_null_rate") for name, rate in null_rate.items()],
        *[
            F.col(f"{side}_{metric}").alias(f"{name}_{metric}")
            for metric in ("distinct", "mean")
            for name, side in sides.items()
        ],
        (global_aggregate(F.avg(similarity)) * 100).alias("realism_score"),
    )

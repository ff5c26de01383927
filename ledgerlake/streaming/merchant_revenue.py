"""Streaming updates to the Silver table and per-merchant totals, with corrections applied as upserts.

Batches may arrive out of order and corrections may be arbitrarily late. Silver holds the state, so nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.measures import query_measures, rollup_measures
from ledgerlake.plans.silver import (
    ARRIVAL_ORDER,
    CORE_COLUMNS,
    is_valid,
    get_silver_table,
    join_merchant_details,
)
from ledgerlake.sources.files import require_path
from ledgerlake.sources.parquet import publish_date_partitions, overwrite_table
from ledgerlake.streaming.batches import start_foreach_batch

DAILY_MEASURES = ("total_revenue", "total_txns", "failed_txns")
TOTAL_COLUMNS = (
    "merchant_id",
    "merchant_name",
    "total_revenue",
    "txn_count",
    "failure_rate_pct",
)


def start(
    transactions_df: DataFrame,
    merchants_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates ``silver/`` and ``merchant_totals/``."""
    valid_df = transactions_df.filter(is_valid()).select(*CORE_COLUMNS, *ARRIVAL_ORDER)
    return start_foreach_batch(
        valid_df,
        lambda batch_df, batch_id: apply_batch(batch_df, merchants_df, output_dir),
        output_dir,
        every,
    )


def apply_batch(valid_df: DataFrame, merchants_df: DataFrame, output_dir: str) -> None:
    """Upsert valid transactions into Silver, recompute daily aggregates for changed dates, and roll up the totals.

    Recomputing the aggregates instead of applying deltas makes the operation idempotent.
    """
    silver_table = get_silver_table(valid_df.sparkSession, f"{output_dir}/silver")
    silver_table.upsert(valid_df, ARRIVAL_ORDER, replace_ties=False)
    changed_dates = silver_table.changed_dates()
    recomputed_df = query_measures(
        silver_table.read(), DAILY_MEASURES, ["merchant_id", "transaction_date"]
    )
    daily_df = publish_date_partitions(
        recomputed_df, f"{output_dir}/merchant_days", "transaction_date", changed_dates
    )
    totals_df = daily_df.groupBy("merchant_id").agg(
        *rollup_measures("total_revenue", "failure_rate_pct", txn_count="total_txns")
    )
    enriched_df = join_merchant_details(totals_df, merchants_df, "merchant_name")
    overwrite_table(enriched_df.select(*TOTAL_COLUMNS), f"{output_dir}/merchant_totals")
    silver_table.acknowledge_changes()


def read_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-merchant totals as of the latest batch."""
    return spark.read.parquet(require_path(spark, f"{output_dir}/merchant_totals"))

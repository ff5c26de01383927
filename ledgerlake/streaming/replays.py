"""Streaming deduplication that drops replayed transactions while preserving later corrections.

A row is a replay if the same ID was ingested at most ten minutes earlier, even if that row was itself a replay.
``dropDuplicatesWithinWatermark`` cannot express this: it measures from the first occurrence and evicts state at
batch boundaries. Instead, each batch writes a small state table of recently seen IDs for the next batch to read.
Batches must be processed in ingestion order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import is_true
from ledgerlake.functions.dates import epoch_minute
from ledgerlake.plans.silver import ARRIVAL_ORDER
from ledgerlake.sources.files import require_path
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import read_parquet, overwrite_table
from ledgerlake.streaming.batches import start_foreach_batch

REPLAY_MINUTES = 10


def start(
    transactions_df: DataFrame,
    output_dir: str,
    window_minutes: int = REPLAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes deduplicated rows to ``kept/`` as soon as they arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two state directories so a retried batch can still read the previous batch's state.
        state_path, previous_state_path = (
            f"{output_dir}/recent/{version % 2}" for version in (batch_id, batch_id - 1)
        )
        seen_ids_df = batch_df.select("transaction_id", "ingestion_timestamp")
        state_df = (
            read_parquet(batch_df.sparkSession, previous_state_path, seen_ids_df.schema)
            if batch_id
            else seen_ids_df.limit(0)
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: overwrite_table(
                deduplicate_batch(batch_df, state_df, window_minutes),
                f"{output_dir}/kept/batch_id={batch_id}",
            ),
            lambda: overwrite_table(
                prune_dedup_state(seen_ids_df.union(state_df), window_minutes),
                state_path,
            ),
        )

    return start_foreach_batch(transactions_df, process_batch, output_dir, every)


def deduplicate_batch(
    batch_df: DataFrame, state_df: DataFrame, window_minutes: int = REPLAY_MINUTES
) -> DataFrame:
    """Drop replays from a batch using the recent IDs and timestamps in ``state_df``. Null IDs are always kept.

    Rows are grouped into time buckets the size of the replay window. Only an ID's first row in each bucket can be
    kept, and only if the previous bucket's last row is outside the replay window. A burst of duplicates is thus
    reduced to one row per bucket before the shuffle.
    """
    has_id = F.col("transaction_id").isNotNull()
    candidates_df = batch_df.filter(has_id).select(
        "transaction_id", *ARRIVAL_ORDER, F.struct("*").alias("row")
    )
    previous_last_seen = F.lag("last_seen").over(
        Window.partitionBy("transaction_id").orderBy("slot")
    )
    return (
        candidates_df.unionByName(state_df, allowMissingColumns=True)
        .groupBy(
            "transaction_id",
            F.floor(epoch_minute("ingestion_timestamp") / window_minutes).alias("slot"),
        )
        .agg(
            F.min_by("row", F.struct(*ARRIVAL_ORDER)).alias("row"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
        .withColumn(
            "is_replay",
            F.col("row.ingestion_timestamp")
            <= previous_last_seen + timedelta(minutes=window_minutes),
        )
        .filter(F.col("row").isNotNull() & ~is_true(F.col("is_replay")))
        .select("row.*")
        .unionByName(batch_df.filter(~has_id))
    )


def prune_dedup_state(
    seen_ids_df: DataFrame, window_minutes: int = REPLAY_MINUTES
) -> DataFrame:
    """Return the latest ingestion timestamp per ID, evicting IDs last seen over ``window_minutes`` before the newest row."""
    cutoff = seen_ids_df.agg(
        F.max("ingestion_timestamp") - timedelta(minutes=window_minutes)
    ).scalar()
    return (
        seen_ids_df.filter(
            F.col("transaction_id").isNotNull()
            & (F.col("ingestion_timestamp") >= cutoff)
        )
        .groupBy("transaction_id")
        .agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))
    )


def read_deduplicated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated rows from all batches."""
    return spark.read.parquet(require_path(spark, f"{output_dir}/kept")).drop(
        "batch_id"
    )

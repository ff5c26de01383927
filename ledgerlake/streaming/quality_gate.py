"""Streaming data quality gate that validates, routes and loads each incoming file exactly once.

A partner file must be fully contained in one micro-batch. Output is partitioned by batch ID, so a retried batch
overwrites its previous output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import first_matching_label
from ledgerlake.operators.expectations import (
    Expectation,
    decide_load_actions,
    quarantine,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.plans.intake.gate import FILE_GROUP_KEYS
from ledgerlake.sources.files import require_path
from ledgerlake.sources.parquet import overwrite_partitions, overwrite_table
from ledgerlake.sources.scratch import cached
from ledgerlake.streaming.batches import start_foreach_batch


def start(
    lines_df: DataFrame,
    suite: Sequence[Expectation],
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Route a stream of partner lines into ``lines/destination=<loaded|quarantined|rejected>/``."""
    return start_foreach_batch(
        lines_df,
        lambda batch_df, batch_id: route_batch(batch_df, batch_id, suite, output_dir),
        output_dir,
        every,
    )


def route_batch(
    batch_df: DataFrame, batch_id: int, suite: Sequence[Expectation], output_dir: str
) -> None:
    """Write a load decision per file, then route each line by its quarantine status and its file's decision."""
    with cached(quarantine(batch_df, suite, FILE_GROUP_KEYS)) as checked_df:
        decisions_df = overwrite_table(
            decide_load_actions(checked_df, FILE_GROUP_KEYS),
            f"{output_dir}/decisions/batch_id={batch_id}",
        )
        destination = first_matching_label(
            {
                "quarantined": F.col("held"),
                "rejected": F.col("load_decision") == "reject_all",
            },
            "loaded",
        )
        routed_df = (
            lookup_join(
                checked_df,
                decisions_df.select(*FILE_GROUP_KEYS, "load_decision"),
                FILE_GROUP_KEYS,
                match_nulls=True,
            )
            .withColumns({"destination": destination, "batch_id": F.lit(batch_id)})
            .drop("held", "load_decision")
        )
        overwrite_partitions(
            routed_df, f"{output_dir}/lines", "destination", "batch_id"
        )


def read_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all lines processed by the quality gate, with their ``destination``."""
    return spark.read.parquet(require_path(spark, f"{output_dir}/lines")).drop(
        "batch_id"
    )


def read_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the load decision for each file."""
    return spark.read.parquet(require_path(spark, f"{output_dir}/decisions"))

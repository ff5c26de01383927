"""Breadth-first search over an edge table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import SALTS_PER_REDUCER, hot_key_condition
from ledgerlake.sources.parquet import measured, read_parquet, overwrite_table
from ledgerlake.sources.scratch import materialize, create_scratch_dir
from ledgerlake.sources.sizing import get_shuffle_partitions


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every other ``node`` reachable from each ``origin``, with its minimum ``depth`` and a ``clear`` flag.

    ``edges`` has ``source``, ``target`` and ``clear`` columns. A node is flagged ``clear`` if some path to it uses
    only clear edges. ``origins`` has one row per ``origin``. Nodes may be of any comparable type.

    All origins are expanded together, one level at a time, until the frontier is empty, so the search terminates on
    cycles without a depth limit. A node is revisited only when a clear path to it is found after a non-clear one.
    Each level is written to the shared scratch directory to truncate lineage and limit recomputation after executor
    loss.

    Broadcast joins are avoided. Node names compress so well that a small file can be a large table in memory, and it
    would pass through the driver again at every level.
    """
    spark = edges.sparkSession
    visits_dir = create_scratch_dir(spark, "visits")
    join_edges = make_edge_joiner(
        materialize(
            edges.groupBy("source", "target").agg(
                F.bool_or("clear").alias("clear_edge")
            )
        )
    )
    start = origins.select(
        "origin",
        F.col("origin").alias("node"),
        F.lit(True).alias("clear"),
        F.lit(0).alias("depth"),
    )
    frontier = visited = overwrite_table(start, f"{visits_dir}/level=0")

    keys_match = (F.col("found.origin") == F.col("seen.origin")) & (
        F.col("found.node") == F.col("seen.node")
    )
    already_visited = keys_match & (F.col("seen.clear") | ~F.col("found.clear"))
    is_clear_path = F.col("clear") & F.col("clear_edge")
    for depth in count(1):
        # Deduplicate converging paths at each level to avoid path explosion.
        neighbours = join_edges(frontier).groupBy(
            "origin", F.col("target").alias("node")
        )
        found = neighbours.agg(
            F.bool_or(is_clear_path).alias("clear"), F.lit(depth).alias("depth")
        )
        seen = visited.alias("seen").hint("merge")
        new_visits, get_count = measured(
            found.alias("found").join(seen, already_visited, "left_anti"), F.count("*")
        )
        frontier = overwrite_table(new_visits, f"{visits_dir}/level={depth}")
        if not get_count():
            break
        visited = read_parquet(spark, visits_dir, start.schema)

    return (
        visited.filter(F.col("depth") > 0)
        .groupBy("origin", "node")
        .agg(F.min("depth").alias("depth"), F.bool_or("clear").alias("clear"))
    )


def make_edge_joiner(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to the materialized edges on ``node`` = ``source``.

    High-degree nodes (hubs) are detected once. Their edges are salted by target to spread them across all reducers,
    and input rows for a hub are replicated for every salt.
    """
    is_hub = hot_key_condition(edges.select(F.col("source").alias("node")), ["node"])
    if is_hub is None:
        return lambda df: df.join(edges.hint("merge"), F.col("node") == F.col("source"))

    num_salts = F.when(
        is_hub, SALTS_PER_REDUCER * get_shuffle_partitions(edges.sparkSession)
    ).otherwise(1)
    salted = edges.withColumnRenamed("source", "node").withColumn(
        "_salt", F.pmod(F.hash("target"), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        lambda df: df.withColumn("_salt", all_salts)
        .join(salted.hint("merge"), ["node", "_salt"])
        .drop("_salt")
    )

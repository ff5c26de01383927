"""DataFrame size checks that need no Spark job, and the repartitioning decisions based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# By default, Spark reads and writes tables up to this size with so few tasks that most cores are idle.
SMALL_TABLE_BYTES = 16 * 1024 * 1024


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the plan's leaf relations. Sources of unknown size count as very large.

    Unlike the optimiser's output estimate, this does not depend on filter or join selectivity estimates.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that the rows are computed from is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return get_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_table_scan(df: DataFrame) -> bool:
    """Return whether the plan only projects columns of one stored table, so a copy would be no smaller or faster."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project":
        projections = [
            plan.projectList().apply(index)
            for index in range(plan.projectList().size())
        ]
        unaliased_exprs = (
            expr.child() if expr.nodeName() == "Alias" else expr for expr in projections
        )
        if all(
            source_expr.nodeName() == "AttributeReference"
            for source_expr in unaliased_exprs
        ):
            plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work. Large inputs are not shuffled."""
    if get_input_bytes(df) <= SMALL_TABLE_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Shuffle by the partition columns so that each partition is written as a few large files, not one per task.

    The rebalance hint splits skewed partitions across tasks, but would also coalesce a small table into a
    single task. Inputs known to be small are hash-partitioned across all cores instead.
    """
    if get_input_bytes(df) <= SMALL_TABLE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df.hint("rebalance", *partition_by)

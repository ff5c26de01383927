from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import sizing
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.scratch import (
    materialize,
    materialize_step,
    create_scratch_dir,
    scratch_scope,
)
from tests.support import get_executed_plan, rows


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert get_first_input_file(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_in_parallel(spark, lambda: materialize(spark.range(1))),
        ]
        assert all(get_first_input_file(df).exists() for df in scoped_dfs)
    assert not any(get_first_input_file(df).exists() for df in scoped_dfs)
    assert get_first_input_file(unscoped_df).exists()


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]


def test_filtered_large_table_is_not_broadcastable(spark):
    assert sizing.fits_broadcast(spark.range(1000))
    assert not sizing.fits_broadcast(spark.range(10**12).filter(F.col("id") == 1))


def test_spread_repartitions_only_small_tables(spark):
    large_df = spark.range(10**12)
    assert sizing.spread(large_df) is large_df
    assert "RoundRobinPartitioning" in get_executed_plan(
        sizing.spread(spark.range(10, numPartitions=1))
    )


def test_large_writes_are_rebalanced_to_split_skewed_partitions(spark):
    large_df = (
        spark.range(10**7).filter(F.col("id") < 3).withColumn("day", F.col("id") * 2)
    )
    assert "REBALANCE_PARTITIONS_BY_COL" in get_executed_plan(
        sizing.rebalance_for_write(large_df, "day")
    )


def test_materialize_step_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_files = []

    def step():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.append(get_first_input_file(intermediate_df))
        return intermediate_df.filter("id > 0")

    assert rows(materialize_step(spark, step)) == [(1,), (2,)]
    assert not intermediate_files[0].exists()

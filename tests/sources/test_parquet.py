import pytest
from pyspark.sql import functions as F

from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parquet import (
    measured,
    publish_date_partitions,
    read_partition,
    replace_dates,
    overwrite_table,
)
from ledgerlake.sources.tables import read_table
from tests.support import get_executed_plan, march, rows


def dated(spark, *records):
    return create_local_df(spark, records, "day date, note string")


@pytest.fixture
def path(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_dates(
        dated(spark, (march(1), "a"), (march(2), "b"), (None, "c")), path, "day"
    )
    return path


def test_rerun_overwrites_only_target_partition(spark, path):
    table_df = publish_date_partitions(
        dated(spark, (march(1), "new"), (march(2), "not due")), path, "day", [march(1)]
    )
    assert rows(table_df, "note") == [("b",), ("c",), ("new",)]


def test_target_partitions_without_new_rows_are_cleared(spark, path):
    assert rows(
        publish_date_partitions(dated(spark), path, "day", [march(1), None])
    ) == [(march(2), "b")]


def test_publish_without_dates_overwrites_entire_table(spark, path):
    assert rows(
        publish_date_partitions(dated(spark, (march(9), "z")), path, "day")
    ) == [(march(9), "z")]


def test_read_partition_prunes_other_partitions(spark, path):
    partition_df = read_partition(spark, path, "day", march(2))
    assert rows(partition_df, "note") == [("b",)]
    assert "PartitionFilters: []" not in get_executed_plan(partition_df)
    assert rows(read_partition(spark, path, "day", None), "note") == [("c",)]


def test_rejects_non_date_partition_columns_and_values(spark, path):
    with pytest.raises(TypeError):
        replace_dates(dated(spark), path, "note")
    with pytest.raises(ValueError):
        replace_dates(dated(spark), path, "day", ["2024-03-01/../../elsewhere"])


def test_partition_after_year_9999_can_be_written_and_cleared(spark, path):
    future_df = dated(spark, (None, "far")).withColumn(
        "day", F.lit("+12024-03-01").cast("date")
    )
    assert (
        publish_date_partitions(future_df, path, "day", ["+12024-03-01"])
        .filter("year(day) = 12024")
        .count()
        == 1
    )
    assert (
        publish_date_partitions(dated(spark), path, "day", ["+12024-03-01"]).count()
        == 3
    )


def test_metrics_are_collected_during_write(spark, tmp_path):
    observed_df, get_total = measured(spark.range(5), F.sum("id"))
    overwrite_table(observed_df, str(tmp_path / "numbers"))
    assert get_total() == 10


def test_read_table_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="merchants"):
        read_table(spark, str(tmp_path), "merchants")

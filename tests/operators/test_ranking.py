import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import (
    dedup_first,
    dedup_latest,
    top_k,
    top_k_per_group,
)
from ledgerlake.sources.literals import create_local_df
from tests.support import get_executed_plan, sort_rows, rows


@pytest.fixture
def versions(spark):
    values = [
        ("a", 1),
        ("a", 3),
        ("a", 3),
        ("a", None),
        ("b", None),
        (None, 1),
        (None, 1),
    ]
    return create_local_df(spark, values, "key string, version int")


def test_dedup_latest_keeps_one_row_per_key(versions):
    assert rows(dedup_latest(versions, ["key"], ["version"])) == [("a", 3), ("b", None)]


def test_dedup_first_treats_null_version_as_oldest(versions):
    assert rows(dedup_first(versions, ["key"], ["version"])) == [
        ("a", None),
        ("b", None),
    ]


def test_keep_unkeyed_preserves_all_null_key_rows(versions):
    deduped_df = dedup_latest(versions, ["key"], ["version"], keep_unkeyed=True)
    assert rows(deduped_df) == sort_rows([("a", 3), ("b", None), (None, 1), (None, 1)])


def test_duplicates_are_dropped_before_shuffle(versions):
    pre_shuffle_plan = get_executed_plan(
        dedup_latest(versions, ["key"], ["version"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_k_ranks_rows_without_global_sort(spark):
    top_df = top_k(spark.range(1000), 2, F.desc("id"))
    assert rows(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)


def test_top_k_per_group_keeps_all_rows_of_groups_smaller_than_k(versions):
    top_df = top_k_per_group(
        versions.dropna(subset="key").distinct(), ["key"], 2, F.desc("version")
    )
    assert rows(top_df, "key", "place", "version") == [
        ("a", 1, 3),
        ("a", 2, 1),
        ("b", 1, None),
    ]

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.joins import hot_key_condition, lookup_join, orphan_keys
from ledgerlake.session import overridden
from ledgerlake.sources.literals import create_local_df
from tests.support import get_executed_plan, sort_rows, rows

FACTS = list(enumerate(["hot"] * 40 + [None] * 10 + ["a", "a", "b", "orphan"]))
NAMES = {"hot": "H", "a": "A", "b": None, None: "nobody", "unused": "U"}


@pytest.fixture
def facts(spark):
    return create_local_df(spark, FACTS, "id int, key string")


@pytest.fixture
def names(spark):
    return create_local_df(spark, NAMES.items(), "key string, name string")


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_dict_lookup(any_size, facts, names, how, match_nulls):
    lookup = {
        key: name for key, name in NAMES.items() if match_nulls or key is not None
    }
    expected = {
        "left": [(row_id, key, lookup.get(key)) for row_id, key in FACTS],
        "inner": [(row_id, key, lookup[key]) for row_id, key in FACTS if key in lookup],
        "left_semi": [(row_id, key) for row_id, key in FACTS if key in lookup],
        "left_anti": [(row_id, key) for row_id, key in FACTS if key not in lookup],
    }
    assert rows(lookup_join(facts, names, ["key"], how, match_nulls)) == sort_rows(
        expected[how]
    )


def test_lookup_join_supports_map_columns(any_size, facts, names):
    tags = F.create_map("id", "key")
    tagged_df = facts.withColumns({"tags": tags, "nested": F.array(F.struct(tags))})
    assert rows(lookup_join(tagged_df, names, ["key"], "inner"), "id") == sort_rows(
        zip([*range(40), 50, 51, 52])
    )


def test_file_backed_lookup_is_not_rematerialized(
    as_if_huge, spark, facts, names, tmp_path
):
    names.write.parquet(f"{tmp_path}/names")
    lookup_df = spark.read.parquet(f"{tmp_path}/names").withColumnRenamed(
        "name", "label"
    )
    assert lookup_join(facts, lookup_df, ["key"]).inputFiles() == lookup_df.inputFiles()


def test_small_lookup_uses_broadcast_join_without_shuffle(facts, names):
    plan = get_executed_plan(lookup_join(facts, names, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_lookup_is_not_broadcast(as_if_huge, facts, names):
    assert "Broadcast" not in get_executed_plan(lookup_join(facts, names, ["key"]))


@pytest.mark.parametrize(
    ("columns", "input_tasks"),
    [(["id", "key"], 3), (["key"], 200)],
    ids=["distinct", "copies"],
)
def test_hot_key_is_spread_across_partitions(
    as_if_huge, spark, names, columns, input_tasks
):
    key = F.when(F.col("id") < 3990, "hot").otherwise("a")
    skewed_df = (
        spark.range(4000, numPartitions=input_tasks)
        .withColumn("key", key)
        .select(*columns)
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = lookup_join(skewed_df, names, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        max_partition_size = (
            joined_df.groupBy("task")
            .agg(F.count("name").alias("rows"))
            .agg(F.max("rows"))
            .first()[0]
        )
    assert max_partition_size < 4000 / 4


def test_detects_hot_keys_only_above_threshold(as_if_huge, facts):
    assert {
        key for (key,) in rows(facts.filter(hot_key_condition(facts, ["key"])), "key")
    } == {"hot", None}
    assert hot_key_condition(facts, ["id"]) is None


def test_counts_orphan_keys_excluding_nulls(facts, names):
    assert rows(orphan_keys(facts, "key", names.filter("key != 'a'"), "key")) == [
        ("a", 2),
        ("orphan", 1),
    ]

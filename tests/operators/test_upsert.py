import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import upsert
from ledgerlake.operators.upsert import KeyedTable, append_new_keys
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parquet import replace_dates
from tests.support import list_parquet_files, sort_rows, march, rows, written_plans

EXISTING_ROWS = [
    ("a", march(1), 1, "old"),
    ("b", march(2), 1, "old"),
    ("c", None, 1, "old"),
]


def batch(spark, *values):
    return create_local_df(
        spark, values, "key string, day date, version int, note string"
    )


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], "day")
    table.upsert(batch(spark, *EXISTING_ROWS), ["version"])
    table.acknowledge_changes()
    return table


def test_successive_upserts_keep_latest_row_per_key(spark, table):
    rng = random.Random(3)
    expected = {row[0]: row for row in EXISTING_ROWS}
    versions = iter(rng.sample(range(2, 1000), 36))
    for _ in range(3):
        values = [
            (
                rng.choice("abcdefgh"),
                rng.choice([None, *map(march, (1, 2, 3))]),
                next(versions),
                "",
            )
            for _ in range(12)
        ]
        table.upsert(batch(spark, *values, *values[:3]), ["version"])
        for row in values:
            expected[row[0]] = max(
                row, expected.get(row[0], row), key=lambda candidate: candidate[2]
            )
        assert rows(table.read()) == sort_rows(expected.values())


def test_upsert_replaces_on_tie_and_ignores_older_versions(spark, table):
    table.upsert(
        batch(spark, ("a", march(1), 1, "tie"), ("b", march(2), 0, "older")),
        ["version"],
    )
    assert rows(table.read(), "key", "note") == [
        ("a", "tie"),
        ("b", "old"),
        ("c", "old"),
    ]


def test_date_change_rewrites_only_old_and_new_partitions(spark, table, tmp_path):
    unchanged_partition = tmp_path / "table" / "day=2024-03-02"
    files_before = sorted(unchanged_partition.iterdir())
    table.upsert(
        batch(spark, ("a", march(5), 2, "moved"), ("c", march(5), 2, "dated")),
        ["version"],
    )
    assert table.changed_dates() == {"2024-03-01", "2024-03-05", None}
    assert sorted(unchanged_partition.iterdir()) == files_before
    assert rows(spark.read.parquet(table.path), "key", "day") == [
        ("a", march(5)),
        ("b", march(2)),
        ("c", march(5)),
    ]


def test_upsert_appends_new_keys_and_rerun_without_replace_ties_is_noop(
    spark, table, tmp_path
):
    updates_df = batch(spark, ("d", march(1), 1, "new"), ("b", march(2), 0, "older"))
    before = list_parquet_files(tmp_path / "table")
    table.upsert(updates_df, ["version"])
    after = list_parquet_files(tmp_path / "table")
    table.upsert(updates_df, ["version"], replace_ties=False)
    assert before < after == list_parquet_files(tmp_path / "table")
    assert table.changed_dates() == {"2024-03-01"}


def test_upsert_evaluates_batch_once(spark, table):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            evaluated_rows.add(len(record_batch))
            yield record_batch

    updates_df = batch(spark, ("a", march(5), 2, "moved"), ("d", None, 1, "new"))
    table.upsert(updates_df.mapInArrow(count_rows, updates_df.schema), ["version"])
    assert evaluated_rows.value == 2


def test_upsert_keeps_high_water_mark_current(spark, table):
    feed_df = batch(
        spark, *[(f"k{version}", None, version, "") for version in range(5)]
    )

    def get_newer_versions(**options):
        return rows(
            feed_df.filter(table.newer_than_stored("version", **options)), "version"
        )

    assert get_newer_versions(or_equal=True) == [(1,), (2,), (3,), (4,)]
    table.upsert(feed_df.filter("version = 3"), ["version"])
    table.upsert(feed_df.filter("version = 0"), ["version"])
    assert get_newer_versions() == [(4,)]
    table.upsert(feed_df.limit(0), ["version"], withdraw=F.col("version") == 3)
    assert get_newer_versions() == [(2,), (3,), (4,)]


def test_withdraw_and_keep_predicates_delete_rows(spark, table):
    table.upsert(
        batch(spark, ("b", march(2), 2, "void")),
        ["version"],
        withdraw=F.col("key") == "a",
        keep=F.col("note") != "void",
    )
    assert rows(table.read(), "key") == [("c",)]


def test_interrupted_upsert_is_rolled_back(spark, table, monkeypatch):
    def fail_after_first_partition(df, path, partition_col, dates):
        replace_dates(df, path, partition_col, [march(1)])
        raise OSError("lost the file system")

    updates_df = batch(spark, ("a", march(5), 2, "moved"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upsert, "replace_dates", fail_after_first_partition)
        table.upsert(updates_df, ["version"])

    reopened = KeyedTable(spark, table.path, ["key"], "day")
    assert rows(reopened.read()) == sort_rows(EXISTING_ROWS)
    reopened.upsert(batch(spark, ("d", march(9), 1, "new")), ["version"])
    assert rows(spark.read.parquet(table.path), "key", "note") == [
        ("a", "old"),
        ("b", "old"),
        ("c", "old"),
        ("d", "new"),
    ]


def test_read_reflects_upsert_from_another_instance(spark, table):
    table.read()
    KeyedTable(spark, table.path, ["key"], "day").upsert(
        batch(spark, ("a", march(1), 2, "new")), ["version"]
    )
    assert ("a", "new") in rows(table.read(), "key", "note")


def test_high_water_mark_is_exclusive_and_unset_before_first_load(
    spark, table, tmp_path
):
    feed_df = batch(spark, ("x", None, 1, ""), ("y", None, 2, ""))
    assert rows(feed_df.filter(table.newer_than_stored("version")), "key") == [("y",)]
    empty_table = KeyedTable(spark, str(tmp_path / "unloaded"), ["key"], "day")
    assert feed_df.filter(empty_table.newer_than_stored("version")).count() == 2


def test_upsert_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        KeyedTable(spark, str(tmp_path / "theirs"), ["key"], "day").upsert(
            batch(spark, *EXISTING_ROWS), ["version"]
        )
    assert (tmp_path / "theirs" / "precious.txt").exists()


def test_append_new_keys_skips_existing_keys(spark, tmp_path):
    path = str(tmp_path / "appended")
    incoming_df = batch(spark, ("a", march(9), 2, "ignored"), ("d", march(1), 1, "new"))
    assert [
        append_new_keys(df, path, ["key"], "day")
        for df in (batch(spark, *EXISTING_ROWS), incoming_df, incoming_df)
    ] == [3, 1, 0]
    assert rows(spark.read.parquet(path), "key", "note") == [
        ("a", "old"),
        ("b", "old"),
        ("c", "old"),
        ("d", "new"),
    ]


def test_small_update_does_not_reshuffle_staged_batch(spark, table):
    updates = [("a", march(5), 2, "moved"), ("d", None, 1, "new")]
    with written_plans(spark) as plans:
        table.upsert(
            batch(spark, *updates, ("b", march(2), None, "older")), ["version"]
        )
    assert rows(table.read()) == sort_rows([*updates, *EXISTING_ROWS[1:]])
    assert (
        sum("hashpartitioning(key" in plan and "note#" in plan for plan in plans[1:])
        == 0
    )


def test_nulls_sort_lowest_in_every_ordering_column(spark, tmp_path):
    versions = [(version, note) for version in (None, 1) for note in (None, "x")]
    rank_pairs = {f"{old}{new}": (old, new) for old in range(4) for new in range(4)}
    table = KeyedTable(spark, str(tmp_path / "ordered"), ["key"], "day")
    for batch_index in (0, 1):
        values = [
            (key, march(batch_index + 1), *versions[ranks[batch_index]])
            for key, ranks in rank_pairs.items()
        ]
        table.upsert(batch(spark, *values), ["version", "note"])
    expected = [
        (key, march(1 + (new >= old)), *versions[max(old, new)])
        for key, (old, new) in rank_pairs.items()
    ]
    assert rows(table.read()) == sort_rows(expected)

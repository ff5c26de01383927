import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import profiling
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, rows


@pytest.fixture
def unseen(spark):
    values = [
        ("-0.02", "1"),
        (" 0.01 ", "2"),
        ("0.01", "b"),
        ("0.02", "b"),
        ("", " "),
        ("n/a", "3"),
    ]
    return create_local_df(spark, values, "mostly string, `just.half` string")


def test_infers_numeric_type_only_when_most_values_are_numeric(unseen):
    profile = {
        row.column_name: row
        for row in profiling.profile_columns(unseen, unseen.columns).collect()
    }
    assert profile["mostly"][1:] == (
        6,
        1,
        16.7,
        5,
        83.3,
        "numeric",
        Decimal("-0.02"),
        Decimal("0.02"),
        Decimal("0.01"),
        1,
    )
    assert profile["just.half"][1:] == (
        6,
        0,
        0.0,
        5,
        83.3,
        "string",
        None,
        None,
        None,
        None,
    )


def test_top_values_break_ties_by_smallest_value_and_exclude_missing(unseen):
    assert rows(profiling.profile_top_values(unseen, unseen.columns, k=2)) == [
        ("just.half", 1, "b", 2),
        ("just.half", 2, " ", 1),
        ("mostly", 1, " 0.01 ", 1),
        ("mostly", 2, "-0.02", 1),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark):
    id_col = F.col("id")
    columns = {
        "many": id_col.cast("string"),
        "some": F.floor(id_col / 100),
        "empty": F.lit(""),
        "none": F.lit(None).cast("date"),
    }
    profile = profiling.profile_columns_approx(
        spark.range(300_000).withColumns(columns).drop("id")
    )
    expected = {"many": 300_000, "some": 3000, "empty": 1, "none": 0}
    assert collect_as_dict(profile, "column_name", "approx_distinct") == pytest.approx(
        expected, rel=0.05
    )
    assert collect_as_dict(profile, "column_name", "null_count") == {
        "many": 0,
        "some": 0,
        "empty": 0,
        "none": 300_000,
    }


def test_correlations_use_finite_pairs_and_are_null_for_constant_columns(spark):
    values = [
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, 8.0, 0.1),
        (9.0, float("nan"), None),
        (None, float("inf"), 0.1),
    ]
    correlations = profiling.profile_correlations(
        create_local_df(spark, values, "x double, y double, z double"), ["z", "y", "x"]
    )
    pearson = pytest.approx(statistics.correlation([1, 2, 4], [2, 1, 8]))
    assert rows(correlations) == [
        ("x", "y", 3, pearson),
        ("x", "z", 3, None),
        ("y", "z", 3, None),
    ]


def test_null_rates_and_distributions_distinguish_null_from_empty_string(spark):
    codes = create_local_df(spark, [["a"], [""], [None]], "code string")
    assert rows(profiling.null_rates(codes)) == [("code", 3, 1, 33.33)]
    assert collect_as_dict(
        profiling.value_distribution(codes, ["code"]), "value", "row_count"
    ) == {"a": 1, "": 1, "UNKNOWN": 1}

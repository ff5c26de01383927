import pytest

from ledgerlake.operators.expectations import (
    Expectation,
    decide_load_actions,
    quarantine,
    run_suite,
)
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, evaluate_expression, rows

KEY_RULES = [
    Expectation("not_null", "id", "critical"),
    Expectation("unique", "id", "critical"),
]


def lines(spark, **ids_by_file):
    values = [(file, value) for file, ids in ids_by_file.items() for value in ids]
    return create_local_df(
        spark,
        [(line_number, *line) for line_number, line in enumerate(values)],
        "line int, file string, id string",
    )


@pytest.mark.parametrize(
    ("rule", "passing", "failing"),
    [
        (Expectation("not_null", "value"), ["a", "0"], [None, "", " \t"]),
        (
            Expectation("between", "value", minimum=0, maximum=10),
            ["0", " 10.00 "],
            [None, "-0.01", "10.01", "ten"],
        ),
        (Expectation("between", "value", minimum=0), ["9999999"], ["-1"]),
        (
            Expectation("in_set", "value", values=["INR"]),
            ["INR"],
            [None, "inr", "INR "],
        ),
        (Expectation("in_set", "value"), ["anything", None], []),
        (
            Expectation("regex", "value", pattern=r"\d\d"),
            ["12"],
            [None, "123", "12\n", "a12"],
        ),
        (
            Expectation("regex", "value", pattern=r"\d\d", whole=False),
            ["12", "12\nand more"],
            ["a12"],
        ),
        (
            Expectation("length", "value", minimum=2, maximum=3),
            ["😀😀", "abc"],
            [None, "a", "abcd"],
        ),
    ],
)
def test_rules_flag_only_invalid_values(spark, rule, passing, failing):
    assert evaluate_expression(spark, rule.failure(), passing + failing) == [
        False
    ] * len(passing) + [True] * len(failing)


@pytest.mark.parametrize(
    "arguments", [("positive", "id"), ("not_null", "id", "mild"), ("regex", "id")]
)
def test_rejects_malformed_rules(arguments):
    with pytest.raises(ValueError):
        Expectation(*arguments)


@pytest.mark.parametrize("operator", [run_suite, quarantine])
def test_rule_on_missing_column_raises(spark, operator):
    with pytest.raises(ValueError, match="missing columns: amount"):
        operator(lines(spark), [Expectation("not_null", "amount")])


def test_unique_flags_all_duplicates_per_file_including_nulls(spark):
    results = run_suite(
        lines(spark, dirty=["a", "a", "A", None, None], clean=["a"]),
        KEY_RULES,
        ["file"],
    )
    assert rows(results, "file", "rule_no", "failed_rows", "passed") == [
        ("clean", 1, 0, True),
        ("clean", 2, 0, True),
        ("dirty", 1, 2, False),
        ("dirty", 2, 4, False),
    ]


def test_quarantines_only_critical_failures_with_reasons_in_suite_order(
    any_size, spark
):
    suite = [*KEY_RULES, Expectation("length", "id", "high", maximum=1)]
    validated_df = quarantine(
        lines(spark, one=["a"] * 4 + [None, None, " ", "long"], other=["a"]),
        suite,
        ["file"],
    )
    assert collect_as_dict(
        validated_df.filter("held"), "line", "quarantine_reason"
    ) == {
        **dict.fromkeys(range(4), "unique:id"),
        4: "not_null:id; unique:id",
        5: "not_null:id; unique:id",
        6: "not_null:id",
    }
    assert collect_as_dict(
        validated_df.filter("NOT held"), "line", "quarantine_reason"
    ) == {7: None, 8: None}


def test_rejects_file_only_above_twenty_percent_quarantined(spark):
    validated_df = quarantine(
        lines(spark, clean="ab", fifth="abcd ", quarter="abc "), KEY_RULES, ["file"]
    )
    decisions = decide_load_actions(validated_df, ["file"])
    assert rows(
        decisions, "file", "held_pct", "load_decision", "alert_required", "loaded_rows"
    ) == [
        ("clean", 0.0, "load_clean", False, 2),
        ("fifth", 20.0, "quarantine_and_load", True, 4),
        ("quarter", 25.0, "reject_all", True, 0),
    ]

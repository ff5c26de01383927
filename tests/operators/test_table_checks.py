import re
from decimal import Decimal

import pytest

from ledgerlake.config import load_checks
from ledgerlake.operators.table_checks import (
    Check,
    summarize_check_results,
    failed_row_samples,
    run_checks,
)
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, get_executed_plan, rows

CONTRACT = [
    Check("has_rows", "row_count", at_least=1),
    Check("id_filled", "missing_count", "id"),
    Check("status_filled", "missing_count", "status"),
    Check("ids_repeated", "duplicate_count", "id"),
    Check("surplus_rows", "surplus_count", "id"),
    Check("least_amount", "min", "amount", at_least=0),
    Check("known_status", "invalid_count", "status", valid_values=["PAID"]),
]


@pytest.fixture
def orders(spark):
    values = [
        ("a", 5, "PAID"),
        ("a", 5, "PAID"),
        ("a", 5, "PAID"),
        ("b", -2, "paid"),
        ("c", 0, None),
    ]
    records = [
        (line_no, key, Decimal(amount), status)
        for line_no, (key, amount, status) in enumerate(values)
    ]
    return create_local_df(
        spark, records, "line int, id string, amount decimal(18,2), status string"
    )


def test_run_checks_computes_metrics_and_reports_failures(orders):
    results_df = run_checks(orders, CONTRACT)
    assert collect_as_dict(results_df, "check_name", "measured") == {
        "has_rows": 5,
        "id_filled": 0,
        "status_filled": 1,
        "ids_repeated": 1,
        "surplus_rows": 2,
        "least_amount": -2,
        "known_status": 1,
    }
    failed_checks = [
        "ids_repeated",
        "known_status",
        "least_amount",
        "status_filled",
        "surplus_rows",
    ]
    assert summarize_check_results(results_df) == {
        "passed": 2,
        "failed": 5,
        "failed_checks": failed_checks,
    }


def test_empty_table_fails_checks_that_require_rows(orders):
    assert summarize_check_results(run_checks(orders.limit(0), CONTRACT))[
        "failed_checks"
    ] == ["has_rows", "least_amount"]


def test_contract_file_can_set_failure_threshold(orders, tmp_path):
    path = tmp_path / "contract.toml"
    path.write_text(
        'checks = [{ name = "few_gaps", metric = "missing_count", column = "status", at_most = 1 }]'
    )
    assert rows(run_checks(orders, load_checks(str(path)))) == [("few_gaps", 1.0, True)]


def test_samples_contain_first_failed_rows_and_total_count(any_size, orders):
    checks = [
        check
        for check in CONTRACT
        if check.name in ("id_filled", "ids_repeated", "known_status")
    ]
    samples_df = failed_row_samples(orders, checks, order=["line"], size=2)
    assert rows(samples_df, "check_name", "line", "offending_rows") == [
        ("ids_repeated", 0, 3),
        ("ids_repeated", 1, 3),
        ("known_status", 3, 1),
    ]


@pytest.mark.parametrize("arguments", [("x", "mode", "id"), ("x", "missing_count")])
def test_rejects_invalid_check_definitions(arguments):
    with pytest.raises(ValueError):
        Check(*arguments)


def test_per_value_aggregation_computes_single_count(orders):
    aggregates = re.findall(
        r"keys=\[id#\d+\], functions=\[(.*?)\]",
        get_executed_plan(run_checks(orders, CONTRACT)),
    )
    assert aggregates
    assert all(
        re.fullmatch(r"(partial_)?count\([^()]*\)", agg_functions)
        for agg_functions in aggregates
    )


def test_surplus_count_is_per_batch_and_ignores_nulls(spark):
    values = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (1, None),
        (1, None),
        (2, "a"),
        (3, None),
        (None, "b"),
        (None, "b"),
    ]
    df = create_local_df(spark, values, "batch int, id string")
    checks = [Check("surplus", "surplus_count", "id")]
    assert collect_as_dict(run_checks(df, checks, ["batch"]), "batch", "measured") == {
        1: 2,
        2: 0,
        3: 0,
        None: 1,
    }
    assert rows(run_checks(df.limit(0), checks)) == [("surplus", 0.0, True)]

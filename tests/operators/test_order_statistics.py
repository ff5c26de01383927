import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest

from ledgerlake.operators.order_statistics import (
    approx_median,
    exact_median,
    running_totals,
)
from ledgerlake.session import overridden
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, sort_rows, rows


@pytest.fixture
def groups():
    rng = random.Random(1)
    sizes = {"one": 1, "two": 2, "three": 3, "even": 40, "odd": 41, None: 3000}
    samples = {
        key: [Decimal(rng.randrange(-500, 500)) / 100 for _ in range(size)]
        for key, size in sizes.items()
    }
    return {
        **samples,
        "equal": [Decimal(7)] * 10,
        "huge": [Decimal("9999999999999999.97")],
    }


@pytest.fixture
def amounts(spark, groups):
    values = [
        (key, amount)
        for key, group_amounts in groups.items()
        for amount in group_amounts
    ]
    return create_local_df(
        spark, [*values, ("odd", None)], "key string, amount decimal(18,2)"
    )


def test_exact_median_matches_stdlib(any_size, amounts, groups):
    expected = [
        (key, float(statistics.median(values)), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert {
        tuple(row) for row in exact_median(amounts, ["key"], "amount").collect()
    } == set(expected)


def test_approx_median_returns_input_value_within_rank_tolerance(amounts, groups):
    estimates = approx_median(amounts, ["key"], "amount")
    assert collect_as_dict(estimates, "key", "value_count") == {
        key: len(values) for key, values in groups.items()
    }
    for key, estimate in collect_as_dict(estimates, "key", "approx_median").items():
        size = len(groups[key])
        ranks = [
            rank
            for rank, amount in enumerate(sorted(groups[key]), start=1)
            if amount == estimate
        ]
        assert any(0.49 * size <= rank <= 0.51 * size + 1 for rank in ranks)


def test_running_totals_accumulate_across_partitions(spark):
    weights = {"a": list(range(200)), None: [5, 0, 7]}
    counts = [
        (key, step, weight)
        for key, group_weights in weights.items()
        for step, weight in enumerate(group_weights)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = running_totals(
            create_local_df(spark, counts, "key string, step int, n int"),
            ["key"],
            ["step"],
            ["n"],
        )
    expected = [
        (key, step, running_total, sum(group_weights))
        for key, group_weights in weights.items()
        for step, running_total in enumerate(accumulate(group_weights))
    ]
    assert rows(totals, "key", "step", "n_so_far", "n_total") == sort_rows(expected)

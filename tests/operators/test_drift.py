import math
import random
from collections import Counter

import pytest

from ledgerlake.operators import drift
from ledgerlake.plans.monitoring.health import compare_datasets
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, march, rows

SCHEMA = "number double, code string"


def kolmogorov_smirnov(first, second):
    def empirical_cdf(x, values):
        return sum(value <= x for value in values) / len(values)

    return max(
        abs(empirical_cdf(x, first) - empirical_cdf(x, second)) for x in first + second
    )


def jensen_shannon(first, second):
    distributions = [
        Counter(
            {value: count / len(sample) for value, count in Counter(sample).items()}
        )
        for sample in (first, second)
    ]
    mixture = distributions[0] + distributions[1]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / mixture[value])
            for pmf in distributions
            for value, prob in pmf.items()
        )
        / 2
    )


def test_distances_match_reference_and_are_symmetric(spark):
    rng = random.Random(2)
    old = [(float(rng.randrange(30)), rng.choice("aabc")) for _ in range(300)]
    new = [(float(rng.randrange(5, 40)), rng.choice("bcdd")) for _ in range(200)]
    invalid_rows = [(None, None), (float("nan"), None), (float("inf"), None)]
    (old_numbers, old_codes), (new_numbers, new_codes) = zip(*old, strict=True), zip(
        *new, strict=True
    )
    expected = {
        "number": kolmogorov_smirnov(old_numbers, new_numbers),
        "code": jensen_shannon(old_codes, new_codes),
    }

    dfs = [
        create_local_df(spark, values + invalid_rows, SCHEMA) for values in (old, new)
    ]
    for baseline, current in (dfs, reversed(dfs)):
        report = drift.distribution_drift(baseline, current, ["number", "code"])
        assert collect_as_dict(report, "column_name", "distance") == pytest.approx(
            expected
        )


def test_no_drift_at_threshold_or_for_all_null_column(spark):
    baseline = create_local_df(
        spark, [(float(number), "a") for number in range(10)], SCHEMA
    )
    current = create_local_df(
        spark, [(float(number), None) for number in range(1, 11)], SCHEMA
    )
    report = drift.distribution_drift(baseline, current, ["number", "code"])
    assert rows(report) == [
        ("code", 10, 0, None, False, 0.0),
        ("number", 10, 10, 0.1, False, 0.0),
    ]


def test_value_sets_ignore_frequencies_and_nulls(spark):
    schema = "same string, changed string, amount int"
    baseline = create_local_df(
        spark, [("a", "x", 1), ("a", "y", 2), (None, "y", 3)], schema
    )
    current = create_local_df(
        spark, [("a", "x", 9), ("a", "X", 9), ("a", "z", 9)], schema
    )
    assert rows(drift.value_set_drift(baseline, current)) == [
        ("changed", 2, 3, 1, 2, True, 0.33),
        ("same", 1, 1, 0, 0, False, 0.33),
    ]


def test_new_categories_are_reported_once_excluding_first_batch(spark):
    values = [
        (march(1), "UPI"),
        (march(2), "UPI"),
        (march(2), "upi"),
        (march(2), "upi"),
        (march(3), "upi"),
        (march(3), None),
    ]
    new_categories_df = drift.new_categories(
        create_local_df(spark, values, "day date, method string"), ["method"], "day"
    )
    assert rows(new_categories_df) == [("method", "upi", march(2), 2)]


def test_realism_score_is_100_for_identical_and_0_for_disjoint_data(spark):
    real_df = create_local_df(spark, [(1.0, "a"), (2.0, "b"), (None, "b")], SCHEMA)
    disjoint_df = create_local_df(spark, [(9.0, "z")], SCHEMA)
    scores = [
        compare_datasets(real_df, candidate, real_df.columns).first().realism_score
        for candidate in (real_df, disjoint_df)
    ]
    assert scores == [100, pytest.approx(0)]

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import learning
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, evaluate_expression


def test_logistic_regression_recovers_positive_rate_per_group(spark):
    examples = [(0, i < 20) for i in range(100)] + [(1, i < 70) for i in range(100)]
    train_df = create_local_df(spark, examples, "value int, outcome boolean")
    probability = learning.fit_logistic(
        train_df, [F.col("value")], F.col("outcome"), penalty=0
    )
    assert evaluate_expression(spark, probability, [0, 1], "int") == pytest.approx(
        [0.2, 0.7], abs=0.01
    )


@pytest.mark.parametrize(
    ("examples", "base_rate"), [([], 0.5), ([(1, True), (2, True)], 0.75)]
)
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, examples, base_rate
):
    train_df = create_local_df(spark, examples, "value int, outcome boolean")
    assert evaluate_expression(
        spark,
        learning.fit_logistic(train_df, [F.col("value")], F.col("outcome")),
        [5],
        "int",
    ) == [base_rate]


def test_naive_bayes_sums_smoothed_log_odds_and_ignores_rare_and_unseen_tokens(spark):
    train_df = create_local_df(
        spark,
        [("good", True)] * 3 + [("bad", False)] * 3 + [("rare", True)],
        "text string, liked boolean",
    )
    tokens = F.split("text", " ")
    model = learning.fit_naive_bayes(train_df, tokens, F.col("liked"))
    test_df = create_local_df(
        spark, [["good good"], ["good bad"], ["rare new"]], "text string"
    )
    scores = collect_as_dict(
        learning.score_naive_bayes(test_df, ["text"], tokens, model), "text", "log_odds"
    )
    assert scores == pytest.approx(
        {"good good": math.log(4), "good bad": 0, "rare new": 0}, abs=1e-6
    )


def test_decision_list_uses_highest_confidence_token(spark):
    examples = [
        ("city cafe", "dining", 5),
        ("city clinic", "health", 6),
        ("park cafe", "dining", 4),
    ]
    tokens = F.split("text", " ")
    model = learning.fit_decision_list(
        create_local_df(spark, examples, "text string, kind string, n int"),
        tokens,
        F.col("kind"),
        F.col("n"),
    )
    test_df = create_local_df(
        spark, [["cafe city"], ["city"], ["garage"]], "text string"
    )
    labels = collect_as_dict(
        learning.apply_decision_list(test_df, ["text"], tokens, model), "text", "label"
    )
    assert labels == {"cafe city": "dining", "city": "health", "garage": None}

"""Evaluate model predictions on held-out rows and check for label leakage."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.models import jobs, payments, wording
from ledgerlake.plans.silver import read_silver
from ledgerlake.plans.warehouse.delivery import stage_ratings
from ledgerlake.sources.tables import read_table
from tests.support import auc, collect_as_dict, march, rows, get_sample_data_dir, table

SCORE_RANGES = {
    jobs.fraud_verdict_model: ("fraud_score", 0),
    jobs.churn_prediction_model: ("churn_probability", 0),
    jobs.comment_sentiment_model: ("sentiment", -1),
}


@pytest.fixture
def data_dir():
    return get_sample_data_dir("sf0.01")


def test_fraud_model_meets_holdout_auc_without_label_leakage(spark, data_dir):
    scored_df = jobs.fraud_verdict_model(spark, data_dir)
    assert (
        auc(rows(scored_df.dropna(), F.col("verdict") == "FRAUD", "fraud_score")) >= 0.7
    )

    training_spans_df = read_table(spark, data_dir, "model_traces").join(
        scored_df, "transaction_id", "left_anti"
    )
    leak_free_df = payments.fraud_scores(
        read_silver(spark, data_dir), training_spans_df.drop("reply"), march(1)
    )
    assert collect_as_dict(
        leak_free_df, "transaction_id", "fraud_score"
    ) == collect_as_dict(scored_df, "transaction_id", "fraud_score")


def test_churn_model_meets_holdout_auc_without_future_data(spark, data_dir):
    scored_df = jobs.churn_prediction_model(spark, data_dir)
    assert auc(rows(scored_df, "churned", "churn_probability")) >= 0.75

    leak_free_df = payments.churn_probabilities(
        read_silver(spark, data_dir).filter(F.col("transaction_date") <= march(17)),
        march(17),
    )
    assert collect_as_dict(
        leak_free_df, "customer_id", "churn_probability"
    ) == collect_as_dict(scored_df, "customer_id", "churn_probability")


def test_sentiment_model_meets_holdout_auc_and_is_case_insensitive(spark, data_dir):
    scored_df = jobs.comment_sentiment_model(spark, data_dir)
    assert (
        auc(
            rows(
                scored_df.filter("food_rating IN (1, 2, 4, 5)"),
                F.col("food_rating") > 3,
                "sentiment",
            )
        )
        >= 0.85
    )

    ratings_df = stage_ratings(read_table(spark, data_dir, "delivery_orders"))
    uppercase_df = ratings_df.withColumn(
        "user_comment", F.translate("user_comment", ascii_lowercase, ascii_uppercase)
    )
    assert rows(wording.score_comment_sentiment(uppercase_df, march(1))) == rows(
        scored_df
    )


def test_category_model_meets_holdout_accuracy(spark, data_dir):
    predictions = rows(
        jobs.transaction_category_model(spark, data_dir).dropna(),
        "category",
        "predicted_category",
    )
    assert (
        sum(actual == predicted for actual, predicted in predictions)
        >= 0.9 * len(predictions)
        > 0
    )


def test_predicts_category_for_unseen_name_and_null_for_blank_name(spark):
    training_rows = [
        ("Oak Cafe", "Dining"),
        ("Elm Cafe", "dining "),
        ("Elm Clinic", "health"),
    ]
    holdout_rows = [(" ASH CLINIC", None), ("😀", None), (" ", None)]
    records = [
        {
            "line_id": line_id,
            "merchant_name": name,
            "category": category,
            "landed_at": datetime(2024, 3, 1 if category else 2),
        }
        for line_id, (name, category) in enumerate(holdout_rows + training_rows)
    ]
    predictions_df = wording.predict_categories(
        table(spark, "csv_transactions", *records), march(2)
    )
    assert collect_as_dict(predictions_df, "line_id", "predicted_category") == {
        0: "health",
        1: "dining",
        2: None,
    }


@pytest.mark.parametrize("job", SCORE_RANGES)
def test_edge_case_rows_are_scored_within_range(spark, awkward_dir, job):
    score_column, min_score = SCORE_RANGES[job]
    scores = rows(job(spark, awkward_dir), score_column)
    assert scores and all(min_score <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize("job", [*SCORE_RANGES, jobs.transaction_category_model])
def test_returns_no_predictions_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()

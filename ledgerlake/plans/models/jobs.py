"""Entry points for the prediction models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.models import payments, wording
from ledgerlake.plans.periods import LAST_MONTH_START
from ledgerlake.plans.silver import read_silver
from ledgerlake.plans.warehouse.delivery import stage_ratings
from ledgerlake.sources.tables import read_table


def fraud_verdict_model(
    spark: SparkSession, data_dir: str, *, score_from: date = LAST_MONTH_START
) -> DataFrame:
    """Train a fraud model on manual review verdicts and score new transactions."""
    return payments.fraud_scores(
        read_silver(spark, data_dir),
        read_table(spark, data_dir, "model_traces"),
        score_from,
    )


def churn_prediction_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 3, 17)
) -> DataFrame:
    """Use transaction history to predict which customers will be inactive for the 14 days after the cutoff."""
    return payments.churn_probabilities(read_silver(spark, data_dir), cutoff)


def comment_sentiment_model(
    spark: SparkSession, data_dir: str, *, score_from: date = LAST_MONTH_START
) -> DataFrame:
    """Train a sentiment model on rated comments and score new comments from -1 to 1."""
    return wording.score_comment_sentiment(
        stage_ratings(read_table(spark, data_dir, "delivery_orders")), score_from
    )


def transaction_category_model(
    spark: SparkSession, data_dir: str, *, score_from: date = date(2024, 3, 28)
) -> DataFrame:
    """Train a classifier on merchant names and predict the category of incoming transactions."""
    return wording.predict_categories(
        read_table(spark, data_dir, "csv_transactions"), score_from
    )

"""Fraud and churn scores from Silver."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_true
from ledgerlake.functions.dates import in_last_days, timestamp_ntz_literal
from ledgerlake.operators.learning import fit_logistic
from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.plans.measures import has_status
from ledgerlake.sources.scratch import materialize


def fraud_scores(silver: DataFrame, spans: DataFrame, score_from: date) -> DataFrame:
    """Compute a ``fraud_score`` for transactions ingested on or after ``score_from``, training on earlier labelled ones.

    Features come only from the transaction itself. A scored row's ``verdict`` is returned for evaluation only.
    """
    labelled_spans = spans.filter(F.col("verdict").isin("FRAUD", "LEGITIMATE"))
    labels = dedup_latest(
        labelled_spans, ["transaction_id"], ["started_at", "span_id"]
    ).select("transaction_id", "verdict")
    features = {
        "size": _log_bucket(F.col("amount")),
        "at_night": is_true(F.hour("txn_timestamp") < 6),
        "foreign_currency": is_true(F.upper(F.trim("currency")) != "INR"),
        "failed": is_true(has_status("FAILED")),
        "no_device": F.col("device_id").isNull(),
        "by_card": is_true(F.upper("payment_method").endswith("CARD")),
    }
    is_new = (F.col("ingestion_timestamp") >= timestamp_ntz_literal(score_from)).alias(
        "is_new"
    )
    transaction_features = silver.withColumns(features).select(
        "transaction_id", is_new, *features
    )
    dataset = materialize(transaction_features.join(labels, "transaction_id", "left"))
    training_set = dataset.filter(~F.col("is_new") & F.col("verdict").isNotNull())
    score = fit_logistic(
        training_set, [F.col(name) for name in features], F.col("verdict") == "FRAUD"
    )
    return dataset.filter("is_new").select(
        "transaction_id", "verdict", score.alias("fraud_score")
    )


def churn_probabilities(
    silver: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each customer's ``churn_probability``: the probability of no activity for ``horizon_days`` after the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff.
    The actual outcome is returned as ``churned`` and does not affect the prediction.
    """
    horizon = timedelta(days=horizon_days)
    histories = materialize(
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _aggregate_customer_history(cutoff - horizon, horizon_days).alias(
                "earlier"
            ),
            _aggregate_customer_history(cutoff, horizon_days).alias("now"),
        )
    )
    training_set, scoring_set = (
        histories.select("customer_id", f"{snapshot}.*").filter(F.col("payments") > 0)
        for snapshot in ("earlier", "now")
    )
    # Expected number of payments during the inactive period, based on the customer's historical rate.
    expected_payments = (
        F.col("idle_days") * F.col("payments") / (F.col("known_days") + horizon_days)
    )
    features = [
        _log_bucket(count)
        for count in (
            F.col("idle_days"),
            F.col("recent"),
            F.col("less_recent"),
            expected_payments,
        )
    ]
    probability = fit_logistic(training_set, features, F.col("churned"))
    return scoring_set.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _aggregate_customer_history(as_of: date, horizon_days: int) -> Column:
    """Aggregate a customer's activity features as of a date and the churn label for the next horizon into a struct."""
    txn_date = F.col("transaction_date")
    observed_date = F.when(txn_date <= as_of, txn_date)
    return F.struct(
        F.count(observed_date).alias("payments"),
        F.datediff(F.lit(as_of), F.max(observed_date)).alias("idle_days"),
        F.datediff(F.lit(as_of), F.min(observed_date)).alias("known_days"),
        F.count_if(in_last_days(txn_date, as_of, horizon_days)).alias("recent"),
        F.count_if(in_last_days(txn_date, as_of, 3 * horizon_days)).alias(
            "less_recent"
        ),
        (
            F.count_if(
                in_last_days(
                    txn_date, as_of + timedelta(days=horizon_days), horizon_days
                )
            )
            == 0
        ).alias("churned"),
    )


def _log_bucket(size: Column) -> Column:
    """Bucket a non-negative value on a log scale, with four buckets per doubling, to reduce the effect of outliers."""
    return F.round(F.log2(size.cast("double") + 1) * 4)

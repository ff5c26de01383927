"""Lightweight classifiers trained on counts, so a training set of any size is aggregated only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import commonest, count_sum
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.parquet import measured
from ledgerlake.sources.scratch import materialize


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    penalty: float = 0.02,
) -> Column:
    """Fit a ridge logistic regression and return the predicted probability as an expression over the same features.

    Features must be non-null and low-cardinality. Identical examples are first aggregated into one weighted row, so
    the optimiser iterates over a small table. With fewer than two classes, returns the smoothed base rate.
    """
    inputs = [feature.cast("double") for feature in features]
    weighted = examples.groupBy(
        F.array(*inputs).alias("inputs"), label.cast("int").alias("label")
    ).count()
    class_counts = [
        count_sum(F.when(F.col("label") == value, F.col("count"))) for value in (0, 1)
    ]
    weighted, get_class_counts = measured(weighted, F.array(*class_counts))
    weighted = materialize(weighted)
    negatives, positives = get_class_counts() or (0, 0)
    if not negatives or not positives:
        return F.lit((positives + 1) / (negatives + positives + 2))

    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        weighted.withColumn("features", array_to_vector(F.col("inputs")))
    )
    # Round the coefficients for reproducible scores, since their last digits depend on task completion order.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        feature * weight for feature, weight in zip(inputs, weights, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def fit_naive_bayes(
    examples: DataFrame, tokens: Column, label: Column, min_count: int = 3
) -> DataFrame:
    """Compute each ``token``'s ``log_odds`` for a boolean label, with add-one smoothing. Rare tokens are dropped."""
    counts = materialize(
        examples.select(
            label.alias("label"), F.explode(F.array_distinct(tokens)).alias("token")
        )
        .groupBy("token")
        .agg(
            (F.count_if("label") + 1).alias("yes"),
            (F.count_if(~F.col("label")) + 1).alias("no"),
        )
        .filter(F.col("yes") + F.col("no") - 2 >= min_count)
    )
    overall_odds = counts.agg(F.sum("yes") / F.sum("no")).scalar()
    # Cast to decimal so that scores do not depend on summation order.
    log_odds = F.log(F.col("yes") / F.col("no") / overall_odds).cast("decimal(12,6)")
    return counts.select("token", log_odds.alias("log_odds"))


def score_naive_bayes(
    df: DataFrame, keys: Sequence[str], tokens: Column, model: DataFrame
) -> DataFrame:
    """Return each row's identifying ``keys`` and the summed ``log_odds`` of its tokens, or 0 if all are unknown."""
    token_scores = _look_up_tokens(df, keys, tokens, model)
    return token_scores.groupBy(*keys).agg(
        F.coalesce(F.sum("log_odds").cast("double"), F.lit(0.0)).alias("log_odds")
    )


def fit_decision_list(
    examples: DataFrame, tokens: Column, label: Column, weight: Column
) -> DataFrame:
    """Compute each ``token``'s most frequent ``label`` and its smoothed ``reliability`` (Yarowsky, 1994).

    The model has one row per token, regardless of the number of labels.
    """
    reliability = F.max("weight") / (F.sum("weight") + 1)
    return (
        examples.withColumn("token", F.explode(F.array_distinct(tokens)))
        .groupBy("token", label.alias("label"))
        .agg(F.sum(weight).alias("weight"))
        .groupBy("token")
        .agg(
            commonest("label", "weight").alias("label"),
            reliability.alias("reliability"),
        )
    )


def apply_decision_list(
    df: DataFrame, keys: Sequence[str], tokens: Column, model: DataFrame
) -> DataFrame:
    """Return each row's identifying ``keys`` and its most reliable token's ``label``, or null if all are unknown."""
    token_labels = _look_up_tokens(df, keys, tokens, model)
    return token_labels.groupBy(*keys).agg(
        F.max_by("label", F.struct("reliability", "token")).alias("label")
    )


def _look_up_tokens(
    df: DataFrame, keys: Sequence[str], tokens: Column, model: DataFrame
) -> DataFrame:
    return lookup_join(
        df.select(*keys, F.explode_outer(F.array_distinct(tokens)).alias("token")),
        model,
        ["token"],
    )

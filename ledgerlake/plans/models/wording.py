"""Text classification: comment sentiment, and category prediction from merchant names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import timestamp_ntz_literal
from ledgerlake.functions.text import ascii_words, empty_to_null, word_bigrams
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.learning import (
    apply_decision_list,
    fit_decision_list,
    fit_naive_bayes,
    score_naive_bayes,
)
from ledgerlake.sources.scratch import materialize

# Unigrams and bigrams are correlated features, so their summed log-odds are scaled down before conversion to a score.
EVIDENCE_SCALE = 10


def score_comment_sentiment(ratings: DataFrame, score_from: date) -> DataFrame:
    """Score ``sentiment`` from -1 to 1 for comments loaded on or after ``score_from``.

    Trains a naive Bayes model on earlier comments, labelling four or five stars as positive and one or two as
    negative. Three-star ratings are neutral and excluded from training.
    """
    keys = ["order_id", "rating_no", "food_rating"]
    is_new = (F.col("loaded_at") >= timestamp_ntz_literal(score_from)).alias("is_new")
    commented_df = ratings.filter(F.col("user_comment") != "")
    comments_df = materialize(
        commented_df.select(*keys, is_new, ascii_words("user_comment").alias("words"))
    )
    tokens = F.concat("words", word_bigrams("words"))
    train_df = comments_df.filter(
        ~F.col("is_new") & F.col("food_rating").isin(1, 2, 4, 5)
    )
    model = fit_naive_bayes(train_df, tokens, F.col("food_rating") >= 4)
    scored_df = score_naive_bayes(comments_df.filter("is_new"), keys, tokens, model)
    return scored_df.select(
        *keys, F.tanh(F.col("log_odds") / EVIDENCE_SCALE).alias("sentiment")
    )


def predict_categories(lines: DataFrame, score_from: date) -> DataFrame:
    """Return a ``predicted_category`` for lines landed on or after ``score_from``, training on earlier lines.

    The features are the full merchant name and each of its words. Every name also includes the empty token, so a
    name with no known words falls back to the most frequent category. Each distinct name is classified once.
    """
    name, category = (
        empty_to_null(F.lower(F.trim(column)))
        for column in ("merchant_name", "category")
    )
    is_new = F.col("landed_at") >= timestamp_ntz_literal(score_from)
    normalised_df = lines.select(
        "line_id", "landed_at", name.alias("name"), category.alias("category")
    )
    history_df = normalised_df.filter(~is_new)
    new_df = normalised_df.filter(is_new)
    words = F.regexp_extract_all("name", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokens = F.concat(F.array(F.lit(""), F.concat(F.lit("="), "name")), words)
    train_df = (
        history_df.dropna(subset=["name", "category"])
        .groupBy("name", "category")
        .count()
    )
    model = fit_decision_list(train_df, tokens, F.col("category"), F.col("count"))
    predictions_df = apply_decision_list(
        new_df.select("name").dropna().distinct(), ["name"], tokens, model
    )
    return lookup_join(new_df, predictions_df, ["name"]).select(
        "line_id", "category", F.col("label").alias("predicted_category")
    )

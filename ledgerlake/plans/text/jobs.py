"""Entry points for the model reply and customer comment jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import load_config
from ledgerlake.operators.text_retrieval import (
    search_by_embedding,
    search_texts,
    summarize_and_answer,
)
from ledgerlake.operators.text_scoring import (
    batch_score,
    generate_columns,
    text_sentiment,
)
from ledgerlake.plans.text import decisions
from ledgerlake.plans.warehouse.delivery import stage_ratings
from ledgerlake.sources.tables import read_table

RATING_KEY = ("order_id", "rating_no")


def model_reply_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's free-form replies into typed decisions, and flag those that cannot be parsed."""
    return decisions.extract_typed_decisions(
        read_table(spark, data_dir, "model_traces")
    )


def decision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report span counts, tokens, latency and accuracy against human verdicts by span kind and model."""
    return decisions.compute_decision_accuracy(
        read_table(spark, data_dir, "model_traces")
    )


def fraud_threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legitimate customers who would be blocked at each fraud confidence threshold."""
    return decisions.compute_threshold_impact(
        read_table(spark, data_dir, "model_traces")
    )


def batch_score_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Callable[[str], object] | None = None,
    result_type: str = "bigint",
) -> DataFrame:
    """Score all comments, calling the model once per distinct text and recording errors. Defaults to a word count."""
    scored_df = batch_score(
        _read_comments(spark, data_dir),
        "user_comment",
        model or _make_word_counter(500),
        result_type,
    )
    return scored_df.drop("user_comment")


def comment_sentiment_lexicon(
    spark: SparkSession, data_dir: str, *, lexicon: str = "sentiment_lexicon"
) -> DataFrame:
    """Score comment sentiment from -1 to 1 using a lexicon."""
    return text_sentiment(
        _read_comments(spark, data_dir), "user_comment", load_config(lexicon)
    ).drop("user_comment")


def generative_text_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = "Was the rider late, early or quick?",
    synonyms: str = "comment_synonyms",
    language: str = "Hindi",
    model: Callable[[str], str] | None = None,
) -> DataFrame:
    """Summarise every comment and answer a question from it.

    Without a language model, the summary and answer are clauses extracted from the comment. With a model, both are
    generated, and the comment is also translated into ``language``.
    """
    comments = _read_comments(spark, data_dir)
    if model is None:
        return summarize_and_answer(
            comments, "user_comment", question, load_config(synonyms)
        )
    prompts = {
        "summary": "Summarise this customer comment in one sentence.",
        "answer": f"Answer from this customer comment alone: {question}",
        "translation": f"Translate this customer comment into {language}.",
    }
    return generate_columns(comments, "user_comment", prompts, model)


def semantic_text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    phrase: str = "the food came cold and late",
    k: int = 10,
    synonyms: str = "comment_synonyms",
    embed: Callable[[str], Sequence[float]] | None = None,
) -> DataFrame:
    """Return the top ``k`` comments by semantic similarity to ``phrase``, with their order ID and rating number.

    Similarity uses embeddings from ``embed`` if provided; otherwise it uses synonyms and word co-occurrence.
    """
    comments = _read_comments(spark, data_dir)
    if embed:
        return search_by_embedding(comments, "user_comment", phrase, embed, k)
    return search_texts(
        comments, "user_comment", phrase, k, synonyms=load_config(synonyms)
    )


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = stage_ratings(read_table(spark, data_dir, "delivery_orders"))
    return ratings.filter(F.col("user_comment").isNotNull()).select(
        *RATING_KEY, "user_comment"
    )


def _make_word_counter(max_length: int) -> Callable[[str], int]:
    """Return a stub model that counts words and, like a hosted model, rejects inputs longer than ``max_length``."""

    def count_words(text: str) -> int:
        if len(text) > max_length:
            raise ValueError("too long")
        return len(re.findall("[A-Za-z]+", text))

    return count_words

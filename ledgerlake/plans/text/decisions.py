"""Parse LLM payment decisions and evaluate them against human verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import explode_records
from ledgerlake.functions.json_text import (
    json_number,
    json_string,
    extract_json_object_text,
    parse_strict_json_object,
)
from ledgerlake.functions.numeric import count_sum, exact
from ledgerlake.sources.sizing import spread

THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


def parse_replies(spans: DataFrame) -> DataFrame:
    """Add a ``parsed`` flag and the reply's ``decision``, ``reason`` and ``confidence`` (null on a type mismatch)."""
    fields = {
        "parsed": F.col("answer").isNotNull(),
        "decision": json_string(F.col("answer.decision")),
        "reason": json_string(F.col("answer.reason")),
        "confidence": json_number(F.col("answer.confidence")),
    }
    parsed_reply = parse_strict_json_object(
        extract_json_object_text("reply"), ["decision", "reason", "confidence"]
    )
    return (
        spread(spans)
        .withColumn("answer", parsed_reply)
        .withColumns(fields)
        .drop("answer")
    )


def extract_typed_decisions(spans: DataFrame, excerpt_length: int = 100) -> DataFrame:
    """Return one decision per LLM span. Unparseable replies become ERROR, with a reply excerpt as the reason."""
    is_parsed = F.col("parsed")
    return parse_replies(spans.filter(F.col("span_kind") == "LLM")).select(
        "span_id",
        is_parsed,
        F.coalesce("decision", F.lit("ERROR")).alias("decision"),
        F.when(is_parsed, F.col("reason"))
        .otherwise(F.substring("reply", 1, excerpt_length))
        .alias("reason"),
        F.when(is_parsed, F.col("confidence")).otherwise(0.0).alias("confidence"),
    )


def compute_decision_accuracy(spans: DataFrame) -> DataFrame:
    """Aggregate span counts, tokens, latency and accuracy against human verdicts by span kind and model."""
    correct_count = F.count_if(F.col("decision") == F.col("verdict"))
    return (
        parse_replies(spans)
        .groupBy("span_kind", "model_name")
        .agg(
            F.count("*").alias("span_count"),
            F.count("verdict").alias("reviewed_spans"),
            correct_count.alias("correct_spans"),
            F.count_if(F.col("verdict").isNotNull() & F.col("decision").isNull()).alias(
                "undecided_spans"
            ),
            F.try_divide(correct_count, F.count("verdict")).alias("accuracy"),
            (count_sum("input_tokens") + count_sum("output_tokens")).alias(
                "total_tokens"
            ),
            count_sum("latency_ms").alias("total_latency_ms"),
        )
    )


def compute_threshold_impact(
    spans: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count flagged spans, blocked customers, and caught and missed frauds at each FRAUD confidence threshold.

    Counts for all thresholds are aggregated into one row per customer, so the spans are read and shuffled once.
    """
    fraud_score = F.when(F.upper("decision") == "FRAUD", F.col("confidence"))
    is_fraud = F.col("verdict") == "FRAUD"
    flag_conditions = [F.col("score") >= threshold for threshold in thresholds]
    customer_stats_df = (
        parse_replies(spans)
        .select("customer_id", "verdict", fraud_score.alias("score"))
        .groupBy("customer_id")
        .agg(
            F.max("score").alias("top_score"),
            F.max(F.when(F.col("verdict") == "LEGITIMATE", F.col("score"))).alias(
                "top_wrong_score"
            ),
            F.count_if(is_fraud).alias("frauds"),
            F.array(*[F.count_if(is_flagged) for is_flagged in flag_conditions]).alias(
                "flagged"
            ),
            F.array(
                *[F.count_if(is_flagged & is_fraud) for is_flagged in flag_conditions]
            ).alias("caught"),
        )
    )
    has_customer_id = F.col("customer_id").isNotNull()
    return customer_stats_df.agg(
        explode_records(
            {
                "threshold": exact(threshold).cast("decimal(3,2)"),
                "flagged_spans": count_sum(F.col("flagged")[index]),
                "blocked_customers": F.count_if(
                    has_customer_id & (F.col("top_score") >= threshold)
                ),
                "legitimate_customers_blocked": F.count_if(
                    has_customer_id & (F.col("top_wrong_score") >= threshold)
                ),
                "frauds_caught": count_sum(F.col("caught")[index]),
                "frauds_missed": count_sum(F.col("frauds") - F.col("caught")[index]),
            }
            for index, threshold in enumerate(thresholds)
        )
    )

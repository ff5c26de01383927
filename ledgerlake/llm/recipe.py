"""Configuration shared by the corpus jobs and the pipeline: crawl policy, source weights and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common.running_totals import with_exclusive_running_total
from ledgerlake.llm.toxicity import ToxicityModel, train_toxicity
from ledgerlake.sources.tables import read_as_stored

# Crawl policy rules, as (host, path prefix, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Documents excluded from each model's training set, as (number of folds, held-out fold).
TOXICITY_HOLD_OUT = (3, 1)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    train_labels = read_as_stored(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    return train_toxicity(read_as_stored(spark, data_dir, "documents"), train_labels)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``SOURCE_WEIGHTS``, in code point order with nulls last."""
    ranked = with_exclusive_running_total(
        docs.select("source").distinct(), "rank", F.lit(1), [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("rank") % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. CRC32 lets any tool reproduce the split; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)

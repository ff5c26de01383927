"""Corpus jobs that run on a data directory containing ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import recipe
from ledgerlake.llm.decontamination import flag_contamination
from ledgerlake.llm.language_model import score_texts
from ledgerlake.llm.line_dedup import dedup_lines
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.simhash import near_duplicate_groups
from ledgerlake.llm.toxicity import score_toxicity
from ledgerlake.llm.url_filter import classify_urls
from ledgerlake.llm.warc import normalise_archives
from ledgerlake.llm.winnowing import find_earliest_matches
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.tables import read_as_stored


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, so that a model is not evaluated on its training data."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_as_stored(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing passages of 50 bytes or more that occur in earlier documents."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mixture with the recipe's source weights."""
    docs_df = _read_documents(spark, data_dir)
    return mix_sources(docs_df, recipe.source_weights(docs_df)).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third is ``held_out`` from training for evaluation."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), recipe.toxicity_model(spark, data_dir)
    )
    held_out = recipe.in_fold(*recipe.TOXICITY_HOLD_OUT).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", F.size("passages").alias("n_passages")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL against the crawl policy; pages that match no rule are allowed."""
    rules_df = create_local_df(
        spark, recipe.URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_as_stored(spark, data_dir, "pages"), rules_df)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 6/7 of the corpus; unnatural text scores low per token."""
    return score_texts(
        _read_documents(spark, data_dir),
        learn_from=~recipe.in_fold(*recipe.LANGUAGE_MODEL_HOLD_OUT),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(_read_documents(spark, data_dir))


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions at which a document shares a winnowed fingerprint with an earlier document."""
    return find_earliest_matches(_read_documents(spark, data_dir))


def seekable_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Rewrite a directory of ``.warc.gz`` files with one gzip member per record, and index them."""
    return normalise_archives(spark, data_dir, output_dir)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "documents")

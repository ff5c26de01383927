"""Train word log-odds and their probability calibration from document-level labels."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.llm.common.arrays import RollingHash, factorize
from ledgerlake.llm.common.texts import (
    Texts,
    chunk_slices,
    spans,
    make_text_udf,
    utf8,
    values,
)
from ledgerlake.llm.toxicity.model import ExtremeValueLaw, ToxicityModel
from ledgerlake.llm.toxicity.segments import Lexicon, term_hashes
from ledgerlake.sources.scratch import materialize, materialize_with_count

SKETCH_HASHES, SKETCH_WORDS = 8, 3
NEWTON_STEPS = 50


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 200_000,
    prior_strength: float = 1.0,
    min_odds: float = 20.0,
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1; other labels are ignored.

    At most ``max_examples`` labelled ids are sampled by hash, and the lexicon keeps at most the top ``max_terms`` terms.
    These limits bound all broadcast and collected data. An id with both labels is treated as toxic. Exact and near
    duplicates count as one example; otherwise every rare word in a heavily duplicated toxic text would look toxic.

    Each term (a word or a stem) counts once per example. Its log-odds compare two multinomials under a Dirichlet prior
    that adds ``prior_strength`` pseudo-counts per term, split in proportion to class size (Monroe, Colaresi and Quinn,
    2008). Terms that are significantly, and at least ``min_odds`` times, more likely in toxic text form the lexicon;
    all others are pooled. Calibration scans each example using leave-one-out counts.

    With one class or no examples, the lexicon is empty and every text's score is the smoothed fraction of toxic examples.
    """
    examples, example_count = _sample_examples(docs, labels, max_examples)
    lexicon, toxic_loo_lexicon, clean_loo_lexicon = _fit_lexicons(
        examples, example_count, max_terms, prior_strength, min_odds
    )
    toxic_scans = examples.filter("toxic").select(
        "toxic", toxic_loo_lexicon.scan("text").alias("scan")
    )
    clean_scans = examples.filter("NOT toxic").select(
        "toxic", clean_loo_lexicon.scan("text").alias("scan")
    )
    scans = materialize(toxic_scans.unionByName(clean_scans))

    null_distribution = _fit_extreme_value_law(scans.filter("NOT toxic"))
    evidence_counts = scans.groupBy(
        F.round(null_distribution.evidence(F.col("scan")), 2).alias("evidence"), "toxic"
    ).count()
    return ToxicityModel(
        lexicon,
        null_distribution,
        *_fit_platt_scaling(sorted(evidence_counts.collect())),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int]:
    """Sample labelled documents, drop near duplicates, and return their ``text`` and boolean ``toxic`` with their count."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("label") == 1).alias("toxic")
    )
    sample = materialize(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    texts = docs.select("doc_id", "text")

    sketch = make_text_udf(_minhash_sketches, "array<bigint>")("text").alias("sketch")
    sketches = materialize(
        texts.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "toxic", sketch)
        .distinct()
    )
    hashes = sketches.select("doc_id", "toxic", F.explode("sketch").alias("mark"))
    first_ids = hashes.groupBy("toxic", "mark").agg(F.min("doc_id").alias("first_id"))
    overlap_ratio = F.avg((F.col("first_id") < F.col("doc_id")).cast("int")).alias(
        "seen_before"
    )
    duplicates = (
        hashes.join(first_ids, ["toxic", "mark"])
        .groupBy("doc_id")
        .agg(overlap_ratio)
        .filter("seen_before >= 0.5")
    )
    deduplicated, count = materialize_with_count(
        sketches.drop("sketch").distinct().join(duplicates, "doc_id", "left_anti")
    )
    return (
        texts.join(F.broadcast(deduplicated), "doc_id").select("text", "toxic"),
        count,
    )


def _minhash_sketches(texts: Texts) -> pa.Array:
    """Compute a bottom-k MinHash sketch of each text's word shingles."""
    words = texts.plain_words()
    shingles = RollingHash(words.hashes()).of_grams(SKETCH_WORDS).view(np.int64)
    shingles_per_text = (
        shingles[start : max(end - SKETCH_WORDS + 1, start)]
        for start, end in spans(words.bounds)
    )
    return pa.array(
        [np.unique(hashes)[:SKETCH_HASHES] for hashes in shingles_per_text],
        pa.list_(pa.int64()),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies per chunk."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        words = Texts.of(values(chunk["text"])).plain_words()
        terms = term_hashes(words)[:, words.ids].ravel()
        row_ids = np.tile(np.repeat(np.arange(len(chunk)), np.diff(words.bounds)), 2)
        term_ids, first_indices = factorize(terms)
        _, pair_indices = factorize(term_ids * len(chunk) + row_ids)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[row_ids[pair_indices]]
        toxic, clean = (
            np.bincount(term_ids[pair_indices[mask]], minlength=len(first_indices))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": terms[first_indices], "toxic": toxic, "clean": clean}
        )


def _fit_lexicons(
    examples: DataFrame,
    example_count: int,
    max_terms: int,
    prior_strength: float,
    min_odds: float,
) -> list[Lexicon]:
    """Fit the full lexicon and the leave-one-out (LOO) lexicons for toxic and clean examples."""
    partial_counts = examples.withColumn("text", utf8("text")).mapInArrow(
        _count_terms, "term long, toxic long, clean long"
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return [Lexicon(np.empty(0, np.int64), np.empty(0), -1.0)] * 3
    toxic_rate = total_toxic / (total_toxic + total_clean)
    # With more examples, more terms look toxic by chance, so the likelihood ratio threshold scales with the sample size.
    min_llr = math.log(10 * example_count)

    def compute_log_odds(toxic: Column, clean: Column) -> Column:
        odds = (toxic / toxic_rate + prior_strength) / (
            clean / (1 - toxic_rate) + prior_strength
        )
        llr = _log_likelihood_term(
            toxic, (toxic + clean) * toxic_rate
        ) + _log_likelihood_term(clean, (toxic + clean) * (1 - toxic_rate))
        return F.when((odds >= min_odds) & (llr >= min_llr), F.log(odds))

    toxic, clean = F.col("toxic"), F.col("clean")
    score_cols = {
        "whole": compute_log_odds(toxic, clean),
        "less_toxic": compute_log_odds(toxic - 1, clean),
        "less_clean": compute_log_odds(toxic, F.greatest(clean - 1, F.lit(0))),
    }
    candidates = (
        counts.filter(toxic > 0).withColumns(score_cols).dropna(subset="less_clean")
    )
    top_terms = sorted(
        candidates.orderBy(F.desc("less_clean"), "term").take(max_terms),
        key=lambda row: row.term,
    )
    return [
        _build_lexicon(
            [row for row in top_terms if row[col] is not None],
            col,
            total_toxic,
            total_clean,
        )
        for col in score_cols
    ]


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one class's contribution to the log-likelihood ratio (LLR)."""
    return F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)


def _build_lexicon(
    rows: list[Row], score_col: str, total_toxic: int, total_clean: int
) -> Lexicon:
    background_toxic = 1 - sum(row.toxic for row in rows) / (total_toxic + 1)
    background_clean = 1 - sum(row.clean for row in rows) / (total_clean + 1)
    terms = np.array([row.term for row in rows], np.int64)
    log_odds = np.array([row[score_col] for row in rows], float)
    return Lexicon(terms, log_odds, math.log(background_toxic / background_clean))


def _fit_extreme_value_law(clean_scans: DataFrame) -> ExtremeValueLaw:
    """Fit the null distribution by maximum likelihood.

    One pseudo-segment of score 1 is added so that the fit is defined even when there are no segments.
    """
    score_sum = F.aggregate(
        "scan.segments", F.lit(0.0), lambda acc, segment: acc + segment.log_odds
    )
    totals = clean_scans.agg(
        F.sum("scan.words"),
        F.sum(F.size("scan.segments")),
        F.sum(score_sum.cast("decimal(28,9)")),
    )
    word_count, segment_count, total_score = (
        float(total or 0) + 1 for total in totals.first()
    )
    return ExtremeValueLaw(
        rate=segment_count / word_count, decay=segment_count / total_score
    )


def _fit_platt_scaling(evidence_counts: list[Row]) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope from example counts grouped by evidence and label."""
    evidence, toxic, count = np.array(evidence_counts, float).reshape(-1, 3).T
    toxic_count = count @ toxic
    clean_count = count @ (1 - toxic)
    target = np.where(
        toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        fitted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            count * fitted * (1 - fitted)
        ) @ features + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, features.T @ (count * (target - fitted)))
    return float(weights[0]), float(weights[1])

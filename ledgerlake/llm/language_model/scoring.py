"""Train an n-gram model on a corpus and score that corpus with it.

The model is unpruned, so it grows with the corpus and is never collected in one place. Counts are aggregated in shards,
one order at a time. Each block of documents receives only the states and arcs its texts can reach, and traverses them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_true
from ledgerlake.llm.common.blocks import Block, BlockStore
from ledgerlake.llm.common.footprint import low_footprint_settings
from ledgerlake.llm.language_model.ngrams import (
    START,
    BlockNgrams,
    OrderTotals,
    ngram_stat_count,
    sum_entries,
)

SCORE_COLUMNS = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double"""


def score_texts(
    docs_df: DataFrame,
    learn_from: Column,
    order: int = 3,
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Score every row's full text with a model trained on the rows where ``learn_from`` is true.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens), and two
    log10 probabilities: ``base_score`` from an add-one smoothed unigram baseline and ``score`` from the model.

    A null or blank text has only the end token. Duplicate rows are each trained on and scored, and ids are only passed
    through. Rows where ``learn_from`` is null are held out; with no training rows, every token maps to the unknown
    token and both scores are 0. Other columns are ignored, and empty input gives an empty result. Each task holds
    ``block_bytes`` of text, or one larger document, in memory at a time.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    input_df = docs_df.select(
        F.col("doc_id").cast("long"), is_true(learn_from).alias("learn"), "text"
    )
    totals: list[OrderTotals] = []
    with low_footprint_settings(docs_df.sparkSession):
        store = BlockStore.of(input_df, block_bytes)
        for step, size in enumerate(range(order, 0, -1)):
            store = store.consult(
                partial(_build_ngram_requests, size=size, order=order),
                sum_entries,
                2 * block_bytes,
            )
            totals.insert(
                0,
                OrderTotals(
                    *store.reply_totals(
                        step, ngram_stat_count(size, order), OrderTotals.tally
                    )
                ),
            )
    return store.map(partial(_scores, totals=totals), SCORE_COLUMNS)


def _build_ngram_requests(
    block: Block, size: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    return BlockNgrams(block, order).questions(size)


def _scores(block: Block, totals: Sequence[OrderTotals]) -> Iterator[pa.RecordBatch]:
    ngrams = BlockNgrams(block, len(totals))
    occurrences = ngrams.facts(1).occurrences[ngrams.numbers(1)]
    train_tokens = totals[0].occurrences
    vocab_size = totals[0].distinct

    def sum_per_text(symbol_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(ngrams.symbols == START, 0, symbol_values), ngrams.bounds[:-1]
        )

    yield pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "held_out": ~block.rows["learn"].to_numpy(zero_copy_only=False),
            "n_tokens": np.diff(ngrams.bounds) - 1,
            "n_known": sum_per_text(occurrences > 0),
            "train_tokens": np.full(len(block.texts), train_tokens),
            "base_score": sum_per_text(
                np.log10((occurrences + 1) / (train_tokens + vocab_size + 1))
            ),
            "score": sum_per_text(ngrams.automaton(totals).traverse(ngrams.symbols)),
        }
    )

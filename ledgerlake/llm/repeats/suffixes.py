"""Select the candidate suffixes that can start a maximal repeat, so that only those need to be sorted.

Here, a prefix is the first ``min_length`` bytes of a suffix. A maximal repeat starts with a prefix that occurs after
different bytes. Two rounds of hash lookups find all occurrences of those prefixes:

1. Consecutive prefixes that share a minimizer form a run, and equal prefixes have equal minimizers. If a minimizer has
   a single run, its prefixes are unique. If all its runs and their preceding bytes are equal, they lie inside a repeat.
2. The prefixes in the remaining runs are compared individually by their preceding byte.

Hashes only filter candidates; repeats are measured on the actual bytes. A suffix is truncated where its prefixes stop
being shared, or at the ``horizon``. To keep longer repeats fully covered, long shared spans get continuation anchors,
flagged as ``relay``, at short intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.common.arrays import (
    HASH_BASE,
    RollingHash,
    factorize,
    concat_ranges,
    sliding_argmin,
)
from ledgerlake.llm.common.blocks import Block, BlockStore
from ledgerlake.llm.common.texts import owners, single_text_window_mask
from ledgerlake.llm.repeats.intervals import DIVERSE

# Corpus-wide status of a key: it occurs once, always in the same context, or in different contexts.
UNIQUE, UNIFORM, VARIED = 0, 1, 2
SUFFIX_BATCH_SIZE = 20_000
# Prefixes per batch when computing minimizers, sized so that the working arrays fit in the CPU cache.
PREFIX_BATCH_SIZE = 16_000
# Number of leading bytes, read as one integer, used to rank n-grams when selecting a minimizer.
LEAD_BYTES = 8

SUFFIX_COLUMNS = "suffix binary, left long, relay boolean, doc_order long, block long, row long, start long"


@dataclass(frozen=True)
class RepeatRule:
    """Settings for repeat detection.

    Repeats have at least ``min_length`` bytes; listing those of ``horizon`` bytes or more requires extra sort passes.
    A task holds ``block_bytes`` of text, or one longer document, at a time.
    """

    min_length: int = 50
    horizon: int = 256
    block_bytes: int = 512 * 1024

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.horizon < 3 * self.min_length:
            raise ValueError(
                "the least length must be positive, and the horizon at least three times as long"
            )


def candidate_suffixes(store: BlockStore, rule: RepeatRule) -> DataFrame:
    """Return each candidate ``suffix`` with its ``left`` context, ``relay`` flag and position."""
    store = store.consult(
        lambda block: _BlockPrefixes(block, rule).run_questions(),
        _resolve_context_requests,
        16 * rule.block_bytes,
    )
    store = store.consult(
        lambda block: _BlockPrefixes(block, rule).head_questions(),
        _resolve_context_requests,
        8 * rule.block_bytes,
    )
    return store.map(partial(_extract_suffixes, rule=rule), SUFFIX_COLUMNS)


class _BlockPrefixes:
    """The prefixes of one block, grouped into runs that share a minimizer."""

    def __init__(self, block: Block, rule: RepeatRule) -> None:
        self._block, self._rule = block, rule
        self._symbols = block.texts.symbols()
        self._bounds = block.texts.bounds
        self._rolling = RollingHash(self._symbols)
        gram = (rule.min_length + 1) // 2
        is_prefix = single_text_window_mask(self._bounds, rule.min_length)
        minimizers = _minimizers(block.texts.data, gram, rule.min_length)
        continues_run = np.zeros(len(is_prefix) + 1, bool)
        continues_run[1:-1] = (
            is_prefix[:-1] & is_prefix[1:] & (minimizers[:-1] == minimizers[1:])
        )
        self._starts = np.flatnonzero(is_prefix & ~continues_run[:-1])
        self._sizes = np.flatnonzero(is_prefix & ~continues_run[1:]) + 1 - self._starts
        gram_starts = minimizers[self._starts].astype(np.int64)
        self._run_keys = self._rolling.of_spans(gram_starts, gram_starts + gram)

    def run_questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a lookup request per minimizer, with a hash of its runs and their preceding bytes as the context."""
        ends = self._starts + self._sizes + self._rule.min_length - 1
        contexts = self._rolling.of_spans(np.maximum(self._starts - 1, 0), ends).view(
            np.int64
        )
        contexts[self.left_of(self._starts) == DIVERSE] = DIVERSE
        contexts[self._relay_runs] = DIVERSE
        return _build_context_requests(self._run_keys, contexts)

    def head_questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a lookup request per prefix in the ``VARIED`` runs, with the preceding byte as the context."""
        positions, keys = self._examined
        return _build_context_requests(
            keys, np.where(self.is_relay(positions), DIVERSE, self.left_of(positions))
        )

    def chosen(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each suffix whose prefix is ``VARIED``."""
        positions, keys = self._examined
        statuses = self._verdicts_on(keys, step=1)
        is_shared = self._maybe_shared.copy()
        is_shared[positions] = statuses != UNIQUE
        starts = positions[statuses == VARIED]
        last_shared = np.flatnonzero(is_shared[:-1] & ~is_shared[1:])
        ends = last_shared[np.searchsorted(last_shared, starts)] + self._rule.min_length
        text_ends = self._bounds[owners(self._bounds, starts) + 1]
        return starts, np.minimum.reduce([ends, text_ends, starts + self._rule.horizon])

    def left_of(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's left context: the preceding byte plus one, or ``DIVERSE`` at the start of a text."""
        at_start = self._flags(self._bounds)[positions]
        return np.where(
            at_start, DIVERSE, self._symbols[positions - 1].astype(np.int64) + 1
        )

    def is_relay(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position is an anchor continuing a repeat that may have started beyond the horizon."""
        return self._flags(self._relays)[positions]

    @cached_property
    def _relays(self) -> np.ndarray:
        """The start positions of the anchor runs that lie in a shared span longer than the horizon."""
        span_bounds = np.flatnonzero(np.diff(self._maybe_shared, prepend=False))
        anchors = self._starts[self._relay_runs]
        anchors = anchors[self._maybe_shared[anchors]]
        spans = owners(span_bounds, anchors)
        return anchors[
            span_bounds[spans + 1] - span_bounds[spans] + self._rule.min_length - 1
            > self._rule.horizon
        ]

    @cached_property
    def _relay_runs(self) -> np.ndarray:
        """The anchor run (smallest key) in each window of a text. Duplicate passages usually select the same runs."""
        window_size = (self._rule.horizon - self._rule.min_length) // 2
        windows = (
            self._starts
            - (self._starts - self._bounds[owners(self._bounds, self._starts)])
            % window_size
        )
        offsets = np.flatnonzero(np.diff(windows, prepend=-1))
        min_keys = np.repeat(
            np.minimum.reduceat(self._run_keys, offsets),
            np.diff(offsets, append=len(windows)),
        )
        min_runs = np.flatnonzero(self._run_keys == min_keys)
        return min_runs[np.diff(windows[min_runs], prepend=-1) != 0]

    @cached_property
    def _run_verdicts(self) -> np.ndarray:
        return self._verdicts_on(self._run_keys, step=0)

    @cached_property
    def _maybe_shared(self) -> np.ndarray:
        return self._flags(self._heads_of(self._run_verdicts != UNIQUE))

    @cached_property
    def _examined(self) -> tuple[np.ndarray, np.ndarray]:
        positions = self._heads_of(self._run_verdicts == VARIED)
        return positions, self._rolling.of_spans(
            positions, positions + self._rule.min_length
        )

    def _flags(self, positions: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self._symbols) + 1, bool)
        mask[positions] = True
        return mask

    def _heads_of(self, run_mask: np.ndarray) -> np.ndarray:
        return concat_ranges(self._starts[run_mask], self._sizes[run_mask])

    def _verdicts_on(self, keys: np.ndarray, step: int) -> np.ndarray:
        codes, first_indices = factorize(keys)
        return self._block.replies(step, keys[first_indices], 1)[codes, 0]


def _minimizers(data: bytes, gram: int, window: int) -> np.ndarray:
    """Return the minimizer offset for each sliding window of ``window`` bytes. Equal windows select the same n-gram."""
    gram_keys = np.ndarray(len(data), "<u8", data + bytes(LEAD_BYTES), strides=1)
    # The shift discards bytes past the end of an n-gram shorter than LEAD_BYTES.
    factor = np.uint64((HASH_BASE << 8 * max(LEAD_BYTES - gram, 0)) % 2**64)
    minimizers = np.empty(max(len(data) - window + 1, 0), np.uint32)
    for start in range(0, len(minimizers), PREFIX_BATCH_SIZE):
        end = min(start + PREFIX_BATCH_SIZE, len(minimizers))
        minimizers[start:end] = (
            sliding_argmin(
                gram_keys[start : end + window - gram] * factor, window - gram + 1
            )
            + start
        )
    return minimizers


def _common_contexts(
    numbers: np.ndarray, firsts: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    common = contexts[firsts]
    common[numbers[contexts != common[numbers]]] = DIVERSE
    return common


def _build_context_requests(
    keys: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, first_indices = factorize(keys)
    counts = np.minimum(np.bincount(codes), 2)
    return keys[first_indices], np.column_stack(
        [counts, _common_contexts(codes, first_indices, contexts)]
    )


def _resolve_context_requests(
    numbers: np.ndarray, firsts: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    counts, contexts = entries.T
    shared_statuses = np.where(
        _common_contexts(numbers, firsts, contexts) == DIVERSE, VARIED, UNIFORM
    )
    return np.where(np.bincount(numbers, counts) > 1, shared_statuses, UNIQUE)[
        numbers, None
    ]


def _extract_suffixes(block: Block, rule: RepeatRule) -> Iterator[pa.RecordBatch]:
    prefixes = _BlockPrefixes(block, rule)
    texts = block.texts
    starts, ends = prefixes.chosen()
    rows = owners(texts.bounds, starts)
    metadata = pa.record_batch(
        {
            "left": prefixes.left_of(starts),
            "relay": prefixes.is_relay(starts),
            "doc_order": block.rows["doc_order"].take(rows),
            "block": np.full(len(rows), block.id),
            "row": rows,
            "start": starts - texts.bounds[rows],
        }
    )
    for batch_slice in (
        slice(offset, offset + SUFFIX_BATCH_SIZE)
        for offset in range(0, len(rows), SUFFIX_BATCH_SIZE)
    ):
        spans = zip(
            starts[batch_slice].tolist(), ends[batch_slice].tolist(), strict=True
        )
        suffixes = [texts.data[start:end] for start, end in spans]
        yield metadata[batch_slice].add_column(
            0, "suffix", pa.array(suffixes, pa.binary())
        )

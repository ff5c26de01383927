"""Extract the n-grams of a block of documents, compute partial counts for the shards, and build its automaton.

The model is interpolated Kneser-Ney (Chen and Goodman, 1998). Highest-order n-grams use raw counts, and lower orders
use continuation counts (the number of distinct preceding words). To compute distinct counts across the corpus, a shard
assigns each n-gram to one of the requesting blocks, and only that owner contributes it to the next lower order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.common.arrays import HASH_BASE, factorize, offsets, scramble
from ledgerlake.llm.common.blocks import Block
from ledgerlake.llm.common.texts import hash_strings
from ledgerlake.llm.language_model.automaton import ROOT, BackoffAutomaton

# Start- and end-of-text tokens. They contain a space, so they cannot collide with a word.
BOUNDARY_TOKENS = [b" start", b" end"]
START, END = range(len(BOUNDARY_TOKENS))


class NgramStats(NamedTuple):
    """Corpus-wide statistics for each n-gram in a block.

    ``count`` is the Kneser-Ney count. With the n-gram as a history, ``total`` is the sum of its extensions' counts and
    ``followers`` is the number of distinct next tokens. Unigrams also have their raw count in ``occurrences``.
    """

    owned: np.ndarray
    count: np.ndarray
    total: np.ndarray | None = None
    followers: np.ndarray | None = None
    occurrences: np.ndarray | None = None


@dataclass(frozen=True)
class OrderTotals:
    """Totals for one order: ``distinct`` n-grams, n-grams with a count of one and of two, and the summed counts."""

    distinct: int
    once: int
    twice: int
    count: int
    occurrences: int

    @staticmethod
    def tally(responses: np.ndarray) -> list[int]:
        """Compute the totals for a batch of shard responses; the last column holds occurrences only for unigrams."""
        owned = responses[responses[:, 0] == 1]
        counts = owned[:, 1]
        return [
            len(owned),
            np.sum(counts == 1),
            np.sum(counts == 2),
            counts.sum(),
            owned[:, -1].sum(),
        ]

    @property
    def discount(self) -> float:
        """Ney's discount estimate, with one added to ``once`` and ``twice`` to keep it strictly between 0 and 1."""
        return (self.once + 1) / (self.once + 1 + 2 * (self.twice + 1))


def ngram_stat_count(size: int, order: int) -> int:
    """Return the number of ``NgramStats`` fields in a shard response for n-grams of this size."""
    return 2 if size == order else 5 if size == 1 else 4


def sum_entries(
    numbers: np.ndarray, firsts: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Build a shard's response: a flag marking the owner of each observed n-gram, then the sums over all blocks."""
    sums = np.column_stack(
        [np.bincount(numbers, column) for column in entries.T]
    ).astype(np.int64)
    owned = np.zeros(len(numbers), np.int64)
    owned[firsts] = sums[:, 0] > 0
    return np.column_stack([owned, sums[numbers]])


class BlockNgrams:
    """A block flattened into ``symbols``: each text's start token, words and end token, with offsets in ``bounds``."""

    def __init__(self, block: Block, order: int) -> None:
        self._block, self._order = block, order
        words = block.texts.split()
        self.bounds = offsets(np.diff(words.bounds) + len(BOUNDARY_TOKENS))
        self.symbols = np.full(self.bounds[-1], -1)
        self.symbols[self.bounds[:-1]], self.symbols[self.bounds[1:] - 1] = START, END
        self.symbols[self.symbols < 0] = words.ids + len(BOUNDARY_TOKENS)
        self._hashes = hash_strings(BOUNDARY_TOKENS + words.spellings)[self.symbols]
        self._levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def numbers(self, size: int) -> np.ndarray:
        """Return the id of the n-gram ending at each position; the empty n-gram has id 0."""
        return self._level(size)[0] if size else np.zeros(len(self.symbols), np.int64)

    def facts(self, size: int) -> NgramStats:
        """Return the statistics aggregated by the shards for n-grams of this size."""
        keys = self._level(size)[2]
        stats = NgramStats(
            *self._block.replies(
                self._order - size, keys, ngram_stat_count(size, self._order)
            ).T
        )
        return stats._replace(occurrences=stats.count) if self._order == 1 else stats

    def questions(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's n-gram keys and partial counts for this size. Higher orders must be aggregated first."""
        ngram_ids, _, keys = self._level(size)
        train_mask = np.repeat(
            self._block.rows["learn"].to_numpy(zero_copy_only=False),
            np.diff(self.bounds),
        )
        occurrences = np.bincount(
            ngram_ids[train_mask & (self.symbols != START)], minlength=len(keys)
        )
        if size == self._order:
            return keys, occurrences[:, None]

        higher_stats = self.facts(size + 1)
        ends = self._level(size + 1)[1][higher_stats.owned == 1]
        count = np.bincount(ngram_ids[ends], minlength=len(keys))
        total = np.bincount(
            ngram_ids[ends - 1], higher_stats.count[higher_stats.owned == 1], len(keys)
        ).astype(np.int64)
        followers = np.bincount(ngram_ids[ends - 1], minlength=len(keys))
        return keys, np.column_stack(
            [count, total, followers, occurrences][
                : ngram_stat_count(size, self._order) - 1
            ]
        )

    def automaton(self, totals: Sequence[OrderTotals]) -> BackoffAutomaton:
        """Build the part of the corpus-wide automaton that this block's texts can reach, with log10 weights."""
        state_offsets = offsets(
            [1, *(len(self._level(size)[1]) for size in range(1, self._order))]
        )

        def get_state_ids(size: int, positions: np.ndarray) -> np.ndarray:
            return state_offsets[size] + self.numbers(size)[positions]

        # Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.
        probs = np.array([1 / (totals[0].distinct + 1)])
        unknown_log_prob = np.log10(probs[0])
        total = np.array([totals[0].count])
        followers = np.array([totals[0].distinct])
        arcs = []
        failure_targets = [np.array([ROOT])]
        failure_weights = []
        for size, discount in enumerate(
            (order_totals.discount for order_totals in totals), start=1
        ):
            ends = self._level(size)[1]
            stats = self.facts(size)
            history_ids = self.numbers(size - 1)[ends - 1]
            suffix_ids = self.numbers(size - 1)[ends]
            backoff = np.where(
                total > 0, discount * followers / np.maximum(total, 1), 1.0
            )
            discounted_probs = np.maximum(stats.count - discount, 0) / np.maximum(
                total[history_ids], np.maximum(stats.count, 1)
            )
            probs = discounted_probs + backoff[history_ids] * probs[suffix_ids]

            seen_ends = ends[stats.count > 0]
            targets = get_state_ids(min(size, self._order - 1), seen_ends)
            arcs.append(
                (
                    get_state_ids(size - 1, seen_ends - 1),
                    self.symbols[seen_ends],
                    targets,
                    np.log10(probs[stats.count > 0]),
                )
            )
            failure_weights.append(np.log10(backoff))
            failure_targets.append(get_state_ids(size - 1, ends))
            total, followers = stats.total, stats.followers

        failure_weights[ROOT] += unknown_log_prob
        arrays = map(
            np.concatenate,
            [*zip(*arcs, strict=True), failure_targets[:-1], failure_weights],
        )
        return BackoffAutomaton(
            *arrays,
            boundary=START,
            start=get_state_ids(self._order - 1, 0),
            memory=self._order - 1,
        )

    def _level(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's n-gram id and each n-gram's first position and key. History resets at start tokens."""
        if size not in self._levels:
            keys = self._hashes
            for _ in range(size - 1):
                keys = scramble(np.roll(keys, 1) * np.uint64(HASH_BASE) + self._hashes)
                keys[self.bounds[:-1]] = self._hashes[0]
            ngram_ids, first_positions = factorize(keys)
            self._levels[size] = ngram_ids, first_positions, keys[first_positions]
        return self._levels[size]

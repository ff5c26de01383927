"""Detect benchmark contamination in documents using sliding-window SimHash.

An item-sized window slides over every document one word at a time, and each window gets a SimHash of its word
bigrams. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item fingerprint within a Hamming
radius of it. Each candidate is then verified with the exact weighted Jaccard similarity of word shingles.

Item sizes are rounded down to three significant bits, which leaves four window sizes per doubling of the length.
Every window of the rounded size in an item is indexed, and similarity is computed over the item's full size.

No radius guarantees full recall, so the SimHash candidates only set the initial best similarity. The shingles that a
window shares with an item give an upper bound on its similarity, and every window with a high enough bound is also
verified. The result equals a brute-force comparison of each item with every window, including windows truncated at
either end of a document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.llm.common.arrays import (
    RollingHash,
    bit_flip_masks,
    offsets,
    concat_ranges,
)
from ledgerlake.llm.common.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    join_decisions,
)
from ledgerlake.llm.common.footprint import low_footprint_settings
from ledgerlake.llm.common.texts import (
    Texts,
    Words,
    owners,
    spans,
    make_text_udf,
    utf8,
    single_text_window_mask,
)
from ledgerlake.operators.reshape import union_batches
from ledgerlake.sources.scratch import materialize

BLOCKS, BLOCK_BITS = 4, 16
# Sized so that a batch's bit counters fit in the CPU cache.
WINDOW_BATCH_SIZE = 8192
# Prefilter cells per item shingle; enough to reject most non-matching shingles without a binary search.
CELLS_PER_SHINGLE = 16
MATCHES_TYPE = "array<struct<item_id: bigint, similarity: double, start_byte: bigint, end_byte: bigint>>"
MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start_byte": pa.int64(),
        "end_byte": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a passage to an item, and the limit on benchmark text indexed per corpus pass.

    ``index_bytes`` bounds what is sent to each executor. A larger benchmark takes more passes and gives the same rows.
    ``radius`` only affects which windows are verified first, never the result.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    index_bytes: int = 4 * 1024 * 1024


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best match per document and item: ``doc_id``, ``item_id``, ``similarity`` and its byte span.

    Case, punctuation and spacing are ignored, and no similar passage is missed. Ties go to the earliest passage.
    Null items, items with fewer words than a shingle, and null or empty documents never match. Duplicate rows count
    once, null ids are reported as null, and other columns are ignored. The result is empty if either input is empty.
    No text is shuffled.
    """
    return _find_matches(docs_df, benchmark_df, rule).drop(*DOC_KEY_COLUMNS)


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best ``similarity`` (0 if none)."""
    matches_by_doc = _find_matches(docs_df, benchmark_df, rule).groupBy(
        *DOC_KEY_COLUMNS
    )
    summary_df = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged_df = join_decisions(
        docs_df.select("doc_id", "text"), summary_df, "left"
    ).fillna(0, ["n_items", "similarity"])
    return flagged_df.select(
        "row.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "similarity",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches to an item, preserving all columns."""
    contaminated_df = (
        _find_matches(docs_df, benchmark_df, rule).select(*DOC_KEY_COLUMNS).distinct()
    )
    return join_decisions(docs_df, contaminated_df, "left_anti").select("row.*")


class HammingIndex:
    """An index for finding all 64-bit fingerprints within a Hamming radius of a query.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of their four blocks.
    Each block is indexed under every value within that distance, so a query needs only four exact lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        flip_masks = bit_flip_masks(range(BLOCK_BITS), radius // BLOCKS).astype(
            np.int64
        )
        cells = (self._cells(fingerprints)[:, None] ^ flip_masks).ravel()
        self._fingerprints = fingerprints
        self._radius = radius
        self._members = (np.argsort(cells) // (BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._bounds = offsets(
            np.bincount(cells, minlength=BLOCKS << BLOCK_BITS)
        ).astype(np.int32)
        self._occupied = np.diff(self._bounds) > 0

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of each pair within the radius; pairs may repeat."""
        cells = self._cells(queries)
        hits = np.flatnonzero(self._occupied.take(cells))
        starts = self._bounds[cells[hits]]
        sizes = self._bounds[cells[hits] + 1] - starts
        query_idx = np.repeat(hits // BLOCKS, sizes)
        stored_idx = self._members[concat_ranges(starts, sizes)]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return query_idx[within_radius], stored_idx[within_radius]

    @staticmethod
    def _cells(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, BLOCKS)
            + (np.arange(BLOCKS) << BLOCK_BITS)
        ).ravel()


def window_fingerprints(
    word_hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each window size in words, yield the SimHash of the word bigrams in every window.

    The 64 bit counters are prefix sums, packed several to a machine word. They overflow into each other, but the
    difference of two sums is exact because no counter can overflow within a single window.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    bigrams = RollingHash(word_hashes).of_grams(2)
    bits = (
        np.unpackbits(bigrams.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
        .view(np.uint64)
    )
    prefix_sums = np.zeros((len(bigrams) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    for size in sizes:
        bit_counts = (prefix_sums[size - 1 :] - prefix_sums[: 1 - size]).view(
            counter_dtype
        )
        yield np.packbits(bit_counts > (size - 1) // 2).view(np.uint64)


def weighted_similarity(
    left: Sequence[str], right: Sequence[str], shingle_words: int
) -> float:
    """Return the weighted Jaccard similarity of two passages, weighting each shingle occurrence by character count."""
    left_weights, right_weights = Counter(), Counter()
    for weights, words in ((left_weights, left), (right_weights, right)):
        for shingle in zip(
            *(words[offset:] for offset in range(shingle_words)), strict=False
        ):
            weights[shingle] += sum(map(len, shingle))
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


class _ShingleIndex:
    """An inverted index for finding every window that shares enough shingle weight with an item to possibly match."""

    def __init__(self, items: Words, rule: MatchRule) -> None:
        self._size = rule.shingle_words
        self._min_similarity = rule.min_similarity
        starts = np.flatnonzero(single_text_window_mask(items.bounds, self._size))
        char_offsets = offsets(
            np.fromiter(map(len, items.spellings), np.int64)[items.ids]
        )
        item_idx = owners(items.bounds, starts)
        weights = char_offsets[starts + self._size] - char_offsets[starts]
        self._counts = np.bincount(item_idx)
        self._totals = np.bincount(item_idx, weights)
        entries = np.unique(
            np.column_stack(
                [self._shingles(items.hashes())[starts], item_idx, weights]
            ),
            axis=0,
        )
        self._keys, self._items, self._weights = entries.T.copy()
        self._mask = (1 << (CELLS_PER_SHINGLE * len(entries)).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self._keys & self._mask] = True

    def windows(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, aligned start word, similarity upper bound) for each candidate window."""
        rows, items, positions, weights = self._shared(hashes, bounds)
        starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(items, prepend=-1))
        ends = np.append(starts, len(rows))[1:]
        prefix_sums = offsets(weights)
        is_candidate = (prefix_sums[ends] - prefix_sums[starts]) / self._totals[
            items[starts]
        ] >= self._min_similarity
        for start, end in zip(starts[is_candidate], ends[is_candidate], strict=True):
            row = int(rows[start])
            item = int(items[start])
            hits = positions[start:end]
            window_starts = np.arange(hits[0] - self._counts[item] + 1, hits[-1] + 1)
            start_sums, end_sums = prefix_sums[
                start
                + np.searchsorted(
                    hits, [window_starts, window_starts + self._counts[item]]
                )
            ]
            upper_bounds = (end_sums - start_sums) / self._totals[item]
            for window in np.flatnonzero(upper_bounds >= self._min_similarity):
                yield row, item, int(window_starts[window]), min(
                    upper_bounds[window], 1.0
                )

    def _shared(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, position and weight of shared shingles, sorted by item and position."""
        keys = self._shingles(hashes)
        positions = np.flatnonzero(
            self._occupied.take(keys & self._mask)
            & single_text_window_mask(bounds, self._size)
        )
        starts = np.searchsorted(self._keys, keys[positions])
        sizes = np.searchsorted(self._keys, keys[positions], side="right") - starts
        entries = concat_ranges(starts, sizes)
        order = np.argsort(self._items[entries], kind="stable")
        positions = np.repeat(positions, sizes)[order]
        entries = entries[order]
        return (
            owners(bounds, positions),
            self._items[entries],
            positions,
            self._weights[entries],
        )

    def _shingles(self, hashes: np.ndarray) -> np.ndarray:
        return RollingHash(hashes).of_grams(self._size).view(np.int64)


class _ItemIndex:
    """A search index over one size-limited chunk of the benchmark."""

    def __init__(self, items: Sequence[Row], rule: MatchRule) -> None:
        self._rule = rule
        self._ids = [item.item_id for item in items]
        self._words = Texts.of(item.text for item in items).plain_words()
        hashes = self._words.hashes()
        windows_by_size = defaultdict(list)
        for start, end in spans(self._words.bounds):
            if end - start >= max(rule.shingle_words, 2):
                size = _window_size(end - start)
                (fingerprints,) = window_fingerprints(hashes[start:end], [size])
                windows_by_size[size].append(
                    (fingerprints, start + np.arange(len(fingerprints)))
                )
        self._indexes, self._starts = {}, {}
        for size, windows in windows_by_size.items():
            fingerprints, self._starts[size] = map(
                np.concatenate, zip(*windows, strict=True)
            )
            self._indexes[size] = HammingIndex(fingerprints, rule.radius)
        self._shingles = _ShingleIndex(self._words, rule)

    def search(self, texts: Texts) -> pa.Array:
        """Return the best verified match for each item in each text."""
        words = texts.plain_words()
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        hashes, best_ranks = words.hashes(), {}
        simhash_hits = (
            (*candidate, 1.0)
            for candidate in sorted(set(self._candidates(words, hashes)))
        )
        for row, item, window_start, upper_bound in chain(
            simhash_hits, self._shingles.windows(hashes, words.bounds)
        ):
            best_rank = best_ranks.get(
                (row, item), (self._rule.min_similarity, -np.inf)
            )
            if (upper_bound, -window_start) <= best_rank:
                continue
            item_words = _decode_words(
                self._words, *self._words.bounds[item : item + 2]
            )
            start = max(window_start, words.bounds[row])
            end = min(window_start + len(item_words), words.bounds[row + 1])
            similarity = weighted_similarity(
                item_words, _decode_words(words, start, end), self._rule.shingle_words
            )
            if (similarity, -window_start) > best_rank:
                best_ranks[row, item] = similarity, -window_start
                span = (
                    words.starts[start] - texts.bounds[row],
                    words.ends[end - 1] - texts.bounds[row],
                )
                best_matches[row][item] = (self._ids[item], similarity, *span)
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(MATCH_ARROW_TYPE),
        )

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, aligned start word) for each pair of windows within the Hamming radius."""
        sizes = list(self._indexes)
        for batch_start in range(0, len(hashes) if sizes else 0, WINDOW_BATCH_SIZE):
            batch_hashes = hashes[
                batch_start : batch_start + WINDOW_BATCH_SIZE + max(sizes) - 1
            ]
            for size, fingerprints in zip(
                sizes, window_fingerprints(batch_hashes, sizes), strict=True
            ):
                window_idx, stored_idx = self._indexes[size].near(
                    fingerprints[:WINDOW_BATCH_SIZE]
                )
                if len(window_idx):
                    starts = batch_start + window_idx
                    item_starts = self._starts[size][stored_idx]
                    rows = owners(words.bounds, starts)
                    items = owners(self._words.bounds, item_starts)
                    candidates = np.column_stack(
                        [
                            rows,
                            items,
                            starts - (item_starts - self._words.bounds[items]),
                        ]
                    )
                    yield from map(
                        tuple,
                        candidates[starts + size <= words.bounds[rows + 1]].tolist(),
                    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule
) -> DataFrame:
    match_dfs = []
    for items in _chunk_benchmark(benchmark_df, rule.index_bytes):
        search_udf = make_text_udf(_ItemIndex(items, rule).search, MATCHES_TYPE)
        matches_df = docs_df.select(
            "doc_id", *doc_key_columns(), search_udf("text").alias("matches")
        )
        with low_footprint_settings(docs_df.sparkSession):
            match_dfs.append(
                materialize(
                    matches_df.select(
                        "doc_id", *DOC_KEY_COLUMNS, F.inline("matches")
                    ).distinct()
                )
            )
    return union_batches(match_dfs)


def _chunk_benchmark(benchmark_df: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the distinct items in chunks, holding one in memory at a time. Always yields at least one chunk."""
    chunk, chunk_bytes = [], 0
    for item in (
        benchmark_df.select("item_id", utf8("text").alias("text"))
        .distinct()
        .toLocalIterator()
    ):
        if chunk and chunk_bytes + len(item.text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += len(item.text) + 1
    yield chunk


def _window_size(word_count: int) -> int:
    dropped_bits = max(word_count.bit_length() - 3, 0)
    return word_count >> dropped_bits << dropped_bits


def _decode_words(words: Words, start: int, end: int) -> list[str]:
    return [words.spellings[word_id] for word_id in words.ids[start:end].tolist()]

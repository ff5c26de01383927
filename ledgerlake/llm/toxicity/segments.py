"""Score a text's words by log-odds and find all maximal scoring segments (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ledgerlake.llm.common.texts import Texts, Words, hash_strings, spans, make_text_udf

# Words too rare to score individually fall back to a prefix of this length, which their other forms share.
STEM_LETTERS = 4

SCAN_TYPE = "struct<words: bigint, segments: array<struct<start_byte: bigint, end_byte: bigint, log_odds: double>>>"
SEGMENT_ARROW_TYPE = pa.struct(
    {"start_byte": pa.int64(), "end_byte": pa.int64(), "log_odds": pa.float64()}
)
SCAN_ARROW_TYPE = pa.struct(
    {"words": pa.int64(), "segments": pa.list_(SEGMENT_ARROW_TYPE)}
)


class Segment(NamedTuple):
    """The slice ``start:end`` of the scores, with the cumulative sum ``before`` and ``after`` it.

    ``lower`` is the index of the nearest preceding segment that starts at a lower cumulative sum, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find the highest-scoring contiguous segment and, recursively, those on either side of it, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    segments: list[Segment] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        before = prefix_sums[position]
        after = prefix_sums[position + 1]
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            to_merge = segments[lower]
            del segments[lower:]
            start = to_merge.start
            before = to_merge.before
            lower = to_merge.lower
        segments.append(Segment(start, position + 1, before, after, lower))
    return segments


def term_hashes(words: Words) -> np.ndarray:
    """Return a two-row array with the hash of each distinct word and the hash of its stem."""
    stems = (f"{word[:STEM_LETTERS]}-" for word in words.spellings)
    return np.stack([hash_strings(words.spellings), hash_strings(stems)]).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of toxic ``terms``, their ``log_odds``, and the pooled ``background`` log-odds of all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    def scan(self, text: Column | str) -> Column:
        """Return a text's word count (``words``) and its maximal ``segments`` with their byte spans and ``log_odds``."""
        return make_text_udf(self._scan, SCAN_TYPE)(text)

    def _scan(self, texts: Texts) -> pa.Array:
        words = texts.plain_words()
        scores = self._scores(words)
        scans = []
        for (word_start, word_end), text_offset in zip(
            spans(words.bounds), texts.bounds[:-1], strict=True
        ):
            starts, ends = (
                words.starts[word_start:word_end],
                words.ends[word_start:word_end],
            )
            segments = [
                (
                    starts[segment.start] - text_offset,
                    ends[segment.end - 1] - text_offset,
                    segment.after - segment.before,
                )
                for segment in maximal_segments(scores[word_start:word_end])
            ]
            scans.append((word_end - word_start, segments))
        return pa.array(scans, SCAN_ARROW_TYPE)

    def _scores(self, words: Words) -> np.ndarray:
        scores = np.full(len(words.spellings), self.background)
        for terms in term_hashes(words)[::-1] if len(self.terms) else ():
            indices = np.searchsorted(self.terms, terms) % len(self.terms)
            scores = np.where(
                self.terms[indices] == terms, self.log_odds[indices], scores
            )
        return scores[words.ids]

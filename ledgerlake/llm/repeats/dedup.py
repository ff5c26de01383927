"""Build the suffix array of a corpus, find its maximal repeats, and remove duplicate substrings.

The array is built with a Spark range sort, which yields evenly sized partitions (slices) regardless of skew. Each
slice is scanned as a stream, and the few intervals that touch a slice boundary are completed in a second scan.

Deduplication only needs the first ``horizon`` bytes of each suffix. To report longer repeats at their full length,
intervals that reach the horizon are re-sorted by the following bytes, doubling the depth until every repeat has ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby, starmap
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.common.blocks import Block, BlockStore
from ledgerlake.llm.common.documents import MAX_DOC_ID, doc_order
from ledgerlake.llm.common.footprint import low_footprint_settings
from ledgerlake.llm.common.texts import values
from ledgerlake.llm.repeats.intervals import DIVERSE, Interval, scan_intervals
from ledgerlake.llm.repeats.suffixes import (
    SUFFIX_COLUMNS,
    RepeatRule,
    candidate_suffixes,
)
from ledgerlake.operators.reshape import union_batches
from ledgerlake.sources.scratch import materialize, materialize_buckets

SORT_PASSES = 2
# Rank layout, from high bits to low: part (sort pass), slice, offset within the slice.
PART_SHIFT, SLICE_SHIFT = 56, 33
BATCH_ROWS = 10_000
BATCH_BYTES = 4 * 1024 * 1024
# Beyond the horizon, the already compared prefix of a suffix is replaced by the first rank of its interval.
RANK_BYTES = 8

INTERVAL_SCHEMA = pa.schema(
    {
        "prefix": pa.binary(),
        **dict.fromkeys(
            ["first_rank", "last_rank", "occurrences", "first_doc", "left"], pa.int64()
        ),
        **dict.fromkeys(["relay", "partial"], pa.bool_()),
    }
)
INTERVAL_COLUMNS = from_arrow_schema(INTERVAL_SCHEMA)
LEAF_COLUMNS = INTERVAL_SCHEMA.names[:-1]
GROUP = ["first_rank", "length", "last_rank", "first_doc"]
POSITION_COLUMNS = ["doc_order", "block", "row", "start"]
REMAINDER_COLUMNS = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class RepeatIndex:
    """The materialized suffix array and repeat intervals of a corpus, up to a depth of ``horizon`` bytes."""

    store: BlockStore
    suffix_array: DataFrame
    intervals: DataFrame
    horizon: int

    def groups(self) -> DataFrame:
        """Return one row per repeat, keyed by ``first_rank`` and ``length``, with ``occurrences`` and ``first_doc_id``.

        The result contains exactly the ``maximal`` repeats, each at its full length even if it exceeds the horizon.
        """
        _, repeats = self._whole
        first_doc_id = _doc_id("first_doc").alias("first_doc_id")
        return repeats.select(
            "first_rank", "length", "occurrences", first_doc_id, "maximal"
        )

    def occurrences(self, groups: DataFrame | None = None) -> DataFrame:
        """Return the ``doc_id`` and ``start`` of every occurrence of the given ``groups`` (all groups by default)."""
        suffix_array, repeats = self._whole
        selected = (
            repeats if groups is None else repeats.join(groups, GROUP[:2], "left_semi")
        )
        matches = self._at_each_suffix(suffix_array, selected)
        return matches.select(
            "first_rank", "length", _doc_id("doc_order").alias("doc_id"), "start"
        )

    def later_copies(self) -> DataFrame:
        """Return the span of the longest repeat at each position that also occurs in a document with a smaller id."""
        matches = self._at_each_suffix(
            self.suffix_array, self.intervals, copies_only=True
        )
        return matches.select(
            "block", "row", "start", (F.col("start") + F.col("length")).alias("end")
        )

    @cached_property
    def _whole(self) -> tuple[DataFrame, DataFrame]:
        """The ranked suffix positions and maximal repeats across all depths. Each depth uses a separate rank range."""
        arrays = [self.suffix_array]
        intervals = self.intervals
        depth = self.horizon
        repeats = [intervals.where("maximal")]
        with low_footprint_settings(intervals.sparkSession):
            while not (unfinished := intervals.where("unfinished")).isEmpty():
                positions = self._at_each_suffix(arrays[-1], unfinished)
                suffixes = self.store.map(
                    partial(_extend_suffixes, depth=depth),
                    SUFFIX_COLUMNS,
                    mail=positions,
                )
                arrays.append(
                    _rank_suffixes(
                        suffixes, RANK_BYTES, first_part=len(arrays) * SORT_PASSES
                    )
                )
                intervals = materialize(
                    _repeat_intervals(arrays[-1], RANK_BYTES, RANK_BYTES + depth)
                )
                repeats.append(
                    intervals.where("maximal").withColumn(
                        "length", F.col("length") - RANK_BYTES + depth
                    )
                )
                depth *= 2
        return union_batches(
            [array.select("rank", *POSITION_COLUMNS) for array in arrays]
        ), union_batches(repeats)

    @staticmethod
    def _at_each_suffix(
        suffix_array: DataFrame, intervals: DataFrame, copies_only: bool = False
    ) -> DataFrame:
        """Range-join each suffix position to every interval that contains its rank.

        With ``copies_only``, keep only the longest repeat that also occurs in an earlier document.
        """
        slices = F.sequence(
            F.shiftright("first_rank", SLICE_SHIFT),
            F.shiftright("last_rank", SLICE_SHIFT),
        )
        interval_starts = intervals.select(F.explode(slices).alias("slice"), *GROUP)
        rank_columns = {
            "slice": F.shiftright("rank", SLICE_SHIFT),
            "first_rank": F.col("rank"),
        }
        positions = suffix_array.withColumns(rank_columns).select(
            *rank_columns, *POSITION_COLUMNS
        )
        events = interval_starts.unionByName(
            positions, allowMissingColumns=True
        ).repartition("slice")
        events = events.sortWithinPartitions(
            "slice", "first_rank", F.asc_nulls_last("length")
        ).fillna(0)
        schema = ", ".join(f"{name} long" for name in GROUP + POSITION_COLUMNS)
        return events.select("slice", *GROUP, *POSITION_COLUMNS).mapInArrow(
            partial(_find_covering_repeats, copies_only=copies_only), schema
        )


def index_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> RepeatIndex:
    """Index repeats of at least ``min_length`` bytes in the UTF-8 texts, both within and across documents.

    Repeats never cross a text boundary, and null text is treated as empty. Each row is a separate text, even if it is
    a duplicate or has a null id. Other columns are ignored, and an empty input yields no repeats.
    """
    with low_footprint_settings(docs.sparkSession):
        store = BlockStore.of(
            docs.select(F.col("doc_id").cast("long"), doc_order(), "text"),
            rule.block_bytes,
        )
        suffix_array = _rank_suffixes(candidate_suffixes(store, rule), rule.min_length)
        intervals = _repeat_intervals(suffix_array, rule.min_length, rule.horizon)
        return RepeatIndex(store, suffix_array, intervals, rule.horizon)


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove every byte covered by a repeat that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes, which may contain partial
    UTF-8 characters. Repeats are detected on the original input. Null ids sort last, and rows that share an id are not
    deduplicated against each other. Other edge cases are handled as in ``index_repeats``.
    """
    index = index_repeats(docs, rule)
    with low_footprint_settings(docs.sparkSession):
        duplicate_spans = materialize(index.later_copies())
    return index.store.map(
        _remove_duplicate_spans, REMAINDER_COLUMNS, mail=duplicate_spans
    )


def _extend_suffixes(block: Block, depth: int) -> Iterator[pa.RecordBatch]:
    """Extend each suffix in ``block.mail`` by up to ``depth`` more bytes.

    The first ``depth`` bytes, which are shared across its interval, are replaced by the interval's first rank.
    """
    data = block.texts.data
    bounds = block.texts.bounds
    for positions in block.mail.to_batches(BATCH_BYTES // depth + 1):
        ranks, rows, starts = (
            positions[name].to_numpy() for name in ("first_rank", "row", "start")
        )
        offsets = bounds[rows] + starts
        ends = np.minimum(offsets + 2 * depth, bounds[rows + 1])
        extensions = zip(
            ranks.tolist(), (offsets + depth).tolist(), ends.tolist(), strict=True
        )
        suffixes = [
            rank.to_bytes(RANK_BYTES) + data[start:end]
            for rank, start, end in extensions
        ]
        yield pa.record_batch(
            {
                "suffix": pa.array(suffixes, pa.binary()),
                "left": np.where(
                    starts == 0,
                    DIVERSE,
                    block.texts.symbols()[offsets - 1].astype(np.int64) + 1,
                ),
                "relay": np.zeros(len(positions), bool),
                "doc_order": positions["doc_order"],
                "block": np.full(len(positions), block.id),
                "row": rows,
                "start": starts,
            }
        )


def _rank_suffixes(
    suffixes: DataFrame, min_length: int, first_part: int = 0
) -> DataFrame:
    """Sort and rank the suffixes one part at a time to limit shuffle disk usage. No repeat spans two parts."""
    # Presorting makes similar suffixes adjacent, which improves shuffle compression.
    runs = suffixes.sortWithinPartitions("suffix")
    ranked_parts = []
    for part, bucket in enumerate(
        materialize_buckets(runs, SORT_PASSES, F.substring("suffix", 1, min_length))
    ):
        rank = F.monotonically_increasing_id() + ((first_part + part) << PART_SHIFT)
        sorted_bucket = bucket.repartitionByRange(
            "suffix", "block"
        ).sortWithinPartitions("suffix")
        ranked_parts.append(materialize(sorted_bucket.withColumn("rank", rank)))
    return union_batches(ranked_parts)


def _repeat_intervals(
    suffix_array: DataFrame, min_length: int, horizon: int
) -> DataFrame:
    """Find repeat intervals. Left-maximal ones are flagged ``maximal``, or ``unfinished`` if they reach the horizon."""
    leaves = suffix_array.select(
        "suffix", "rank", "rank", F.lit(1), "doc_order", "left", "relay"
    )
    scan = partial(_scan_batches, min_length=min_length)
    length = F.length("prefix").cast("long")
    scanned = leaves.toDF(*LEAF_COLUMNS).mapInArrow(
        partial(scan, in_slices=True), INTERVAL_COLUMNS
    )
    scanned = materialize(
        scanned.withColumns(
            {"length": length, "prefix": F.when(F.col("partial"), F.col("prefix"))}
        )
    )

    partials = (
        scanned.where("partial")
        .select(*LEAF_COLUMNS)
        .repartition(F.substring("prefix", 1, min_length))
    )
    merged = partials.sortWithinPartitions("prefix").mapInArrow(
        partial(scan, in_slices=False), INTERVAL_COLUMNS
    )
    repeats = scanned.where("NOT partial").unionByName(
        merged.withColumn("length", length)
    )
    is_left_diverse = F.col("left") == DIVERSE
    below_horizon = F.col("length") < horizon
    flags = {
        "maximal": is_left_diverse & below_horizon,
        "unfinished": is_left_diverse & ~below_horizon,
    }
    return repeats.withColumns(flags).select(*GROUP, "occurrences", *flags)


def _scan_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, in_slices: bool
) -> Iterator[pa.RecordBatch]:
    """Yield repeats and partial intervals. A task may receive several slices, which are detected by rank gaps."""
    leaves = starmap(Interval, _iter_tuples(map(_merge_equal_suffixes, batches)))
    for run in _contiguous_runs(leaves) if in_slices else [leaves]:
        intervals = scan_intervals(run, min_length, in_slices)
        selected = (
            node
            for node in intervals
            if (node.occurrences if node.partial else node.is_repeat())
        )
        for rows in batched(
            map(attrgetter(*INTERVAL_SCHEMA.names), selected), BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), INTERVAL_SCHEMA)


def _merge_equal_suffixes(leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each run of equal suffixes into one leaf, which avoids most stack operations in the scan."""
    prefix, first_rank, last_rank, occurrences, first_doc, left, relay = leaves.columns
    continues_run = pc.and_(
        pc.equal(prefix[1:], prefix[:-1]),
        pc.equal(first_rank[1:], pc.add(last_rank[:-1], 1)),
    )
    starts = np.flatnonzero(~np.append(False, continues_run))

    def agg_runs(ufunc: np.ufunc, column: pa.Array) -> np.ndarray:
        return ufunc.reduceat(np.asarray(column), starts)

    common_left = np.where(
        agg_runs(np.minimum, left) == agg_runs(np.maximum, left),
        left.take(starts),
        DIVERSE,
    )
    ranks = [first_rank.take(starts), agg_runs(np.maximum, last_rank)]
    aggs = [
        agg_runs(np.add, occurrences),
        agg_runs(np.minimum, first_doc),
        common_left,
        agg_runs(np.logical_or, relay),
    ]
    return pa.record_batch([prefix.take(starts), *ranks, *aggs], LEAF_COLUMNS)


def _contiguous_runs(leaves: Iterator[Interval]) -> Iterator[Iterator[Interval]]:
    ranks_seen = 0

    def count_skipped_ranks(leaf: Interval) -> int:
        nonlocal ranks_seen
        ranks_seen += leaf.occurrences
        return leaf.last_rank - ranks_seen

    return (run for _, run in groupby(leaves, count_skipped_ranks))


def _find_covering_repeats(
    batches: Iterator[pa.RecordBatch], copies_only: bool
) -> Iterator[pa.RecordBatch]:
    """Sweep the sorted events and match each suffix position to the repeats that cover its rank.

    An event is a repeat's interval start or, if its length is 0, a position. Open repeats carry over between batches.
    """
    carryover = dict.fromkeys(
        ["slice", *GROUP, *POSITION_COLUMNS], np.empty(0, np.int64)
    )
    for batch in filter(len, batches):
        events = {
            name: np.concatenate([column, batch[name].to_numpy()])
            for name, column in carryover.items()
        }
        parents = _find_enclosing_repeats(events)
        is_repeat = events["length"] > 0
        positions = np.flatnonzero(~is_repeat & (parents >= 0))
        groups = parents[positions]
        while len(positions):
            is_match = (
                events["first_doc"][groups] < events["doc_order"][positions]
            ) | (not copies_only)
            if is_match.any():
                indices = dict.fromkeys(GROUP, groups[is_match]) | dict.fromkeys(
                    POSITION_COLUMNS, positions[is_match]
                )
                yield pa.record_batch(
                    {name: events[name][rows] for name, rows in indices.items()}
                )
            visit_parent = (parents[groups] >= 0) & ~(is_match & copies_only)
            positions = positions[visit_parent]
            groups = parents[groups[visit_parent]]
        still_open = np.flatnonzero(
            is_repeat
            & ~_has_ended(events, np.arange(len(is_repeat)), len(is_repeat) - 1)
        )
        carryover = {name: column[still_open] for name, column in events.items()}


def _find_enclosing_repeats(events: dict[str, np.ndarray]) -> np.ndarray:
    """Return the index of the nearest preceding open repeat for each event, or -1 if there is none.

    Closed repeats are skipped by pointer jumping.
    """
    indices = np.arange(len(events["length"]))
    parents = np.append(
        -1, np.maximum.accumulate(np.where(events["length"] > 0, indices, -1))[:-1]
    )
    while len(indices):
        indices = indices[
            (parents[indices] >= 0) & _has_ended(events, parents[indices], indices)
        ]
        parents[indices] = parents[parents[indices]]
    return parents


def _has_ended(
    events: dict[str, np.ndarray], repeats: np.ndarray, at: np.ndarray | int
) -> np.ndarray:
    return (events["slice"][repeats] != events["slice"][at]) | (
        events["last_rank"][repeats] < events["first_rank"][at]
    )


def _merge_duplicate_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the block's overlapping or adjacent duplicate spans and return their rows, starts and ends."""
    spans = block.mail.sort_by([("row", "ascending"), ("start", "ascending")])
    rows, starts, ends = (spans[name].to_numpy() for name in ("row", "start", "end"))
    row_offsets = rows * (len(block.texts.data) + 1)
    running_max_end = np.maximum.accumulate(np.append(-1, row_offsets + ends))
    run_starts = np.flatnonzero(row_offsets + starts > running_max_end[:-1])
    return rows[run_starts], starts[run_starts], np.maximum.reduceat(ends, run_starts)


def _remove_duplicate_spans(block: Block) -> Iterator[pa.RecordBatch]:
    rows, starts, ends = _merge_duplicate_spans(block)
    bounds = np.searchsorted(rows, np.arange(len(block.texts) + 1)).astype(np.int32)
    spans = pa.record_batch({"start": starts, "end": ends}).to_struct_array()
    deduped_texts = []
    for text, first, last in zip(block.texts, bounds, bounds[1:], strict=False):
        gaps = zip(
            [0, *ends[first:last]], [*starts[first:last], len(text)], strict=True
        )
        deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
    yield pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": np.diff(block.texts.bounds),
            "spans": pa.ListArray.from_arrays(bounds, spans),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values, batch.columns), strict=True)


def _doc_id(order: str) -> Column:
    return F.nullif(F.col(order), F.lit(MAX_DOC_ID))

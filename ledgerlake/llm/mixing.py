"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch and packed into blocks with a fixed word count. The training order
is a sequence of slots, one per block. Slot ``i`` maps to the golden-ratio point ``i * stride mod slots``, and the
cumulative weights map that point to a source. A source's k-th slot is then assigned its k-th block. The points form a
permutation, so every source gets exactly its share, and their low discrepancy keeps any contiguous range of the
schedule close to the target mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common.running_totals import with_exclusive_running_total
from ledgerlake.operators.joins import join_aggregates, lookup_join
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.sizing import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
STRIDE_CANDIDATES = 200
# Bin size for the range join of points to sources, which runs as an equi-join on the bin (cell).
POINTS_PER_CELL = 256


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a weighted mix of sources.

    ``schedule`` has one row per document segment in a block: the block's ``slot`` in the training order, its
    ``source``, the segment's ``offset`` in the block, and its ``doc_id``, ``epoch``, ``first_word`` and number of
    ``words``. ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``sizes`` has the ``size`` of
    each input row, keyed by a ``row_id`` that also appears in the schedule.
    """

    schedule: DataFrame
    sources: DataFrame
    sizes: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = self.schedule.groupBy("row_id").agg(
            F.sum("words").alias("taken")
        )
        usage = lookup_join(
            self.sizes.join(sampled_words, "row_id", "left"),
            self.sources,
            ["source"],
            match_nulls=True,
        )
        return usage.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``budget_share`` times the total word count, allocated by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    Targets are rounded to whole words, so a source's last block may be short and its last document truncated.
    The plan is deterministic for a given input and seed, regardless of partitioning.

    A null source is treated as a separate source. Sources without a positive weight are excluded, and a source with
    several weights uses the largest. Null and blank texts have size 0 and are never sampled. Every row is a document,
    including duplicates and rows with a null id; long documents span several blocks. Other columns are ignored, and
    empty input produces an empty plan.
    """
    if budget_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget must not be negative, and epochs and block size must be positive"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    sources = _with_targets(
        _join_source_weights(sizes, weights), budget_share, max_epochs
    )
    quotas = sources.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")

    segments = _pack_blocks(sizes, quotas, block_words, seed)
    assigned = join_aggregates(
        segments,
        _assign_source_slots(quotas, block_words),
        ["source", "block"],
        "inner",
    )
    schedule = assigned.select(
        "slot", "source", "offset", "doc_id", "epoch", "first_word", "words", "row_id"
    )
    return Mixture(schedule, sources, sizes)


def golden_stride(num_slots: int) -> int:
    """Return a stride coprime to ``num_slots``, near its golden section, that spreads the points most evenly.

    Smaller terms in the continued fraction of ``stride / num_slots`` give the points a lower discrepancy.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * GOLDEN_SECTION)
    candidates = range(
        max(ideal - STRIDE_CANDIDATES // 2, 1), ideal + STRIDE_CANDIDATES // 2
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, num_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    return materialize(
        join_aggregates(source_sizes, max_weights, ["source"]).fillna({"weight": 0.0})
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    capacity = (F.col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * level)
            )
        level = next_level


def _pack_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate at its quota, and split at block boundaries."""
    epochs = F.sequence(
        F.lit(0), _div(F.col("quota") - 1, F.col("source_size")).cast("int")
    )
    docs = lookup_join(
        sizes.filter("size > 0"), quotas, ["source"], "inner", match_nulls=True
    )
    docs = docs.withColumn("epoch", F.explode(epochs))
    docs = docs.withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    packed = with_exclusive_running_total(
        docs, "start", F.col("size"), ["epoch", "draw", "size", "row_id"], by=["source"]
    )

    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = F.col("block") * block_words
    seg_start = F.greatest(start, block_start)
    seg_end = F.least(end, block_start + block_words)
    seg_columns = {
        "offset": seg_start - block_start,
        "first_word": seg_start - start,
        "words": seg_end - seg_start,
    }
    return (
        packed.filter(start < end)
        .withColumn("block", F.explode(blocks))
        .withColumns(seg_columns)
    )


def _assign_source_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source``, and return its rank among that source's slots as ``block``."""
    spark = quotas.sparkSession
    block_counts = quotas.select(
        "source", (_div(F.col("quota") - 1, block_words) + 1).alias("blocks")
    )
    num_slots = block_counts.agg(F.sum("blocks")).first()[0] or 0
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("blocks") - 1
    cells = F.sequence(
        _div(first_point, POINTS_PER_CELL), _div(last_point, POINTS_PER_CELL)
    )
    source_ranges = with_exclusive_running_total(
        block_counts, "first_point", F.col("blocks"), ["source"]
    )

    point = (
        F.col("slot").cast("decimal(19,0)")
        * golden_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    points = (
        spark.range(0, num_slots, 1, get_shuffle_partitions(spark))
        .toDF("slot")
        .withColumn("point", point)
    )
    points = points.withColumn("cell", _div(F.col("point"), POINTS_PER_CELL))
    candidates = points.join(
        source_ranges.withColumn("cell", F.explode(cells)).hint("shuffle_hash"), "cell"
    )
    assignments = candidates.filter(
        F.col("point").between(first_point, last_point)
    ).select("slot", "source")
    return with_exclusive_running_total(
        assignments, "block", F.lit(1), ["slot"], by=["source"]
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))

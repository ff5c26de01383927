"""Connect fingerprints within a Hamming distance: collect statistics, probe the index and verify candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import explode_records
from ledgerlake.llm.common.tiles import TILE_COLUMNS, replicate_to_tiles
from ledgerlake.llm.simhash import pigeonhole
from ledgerlake.llm.simhash.pigeonhole import (
    BITS,
    PIECE_BITS,
    Partition,
    bit_matrix,
    piece_values,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.sizing import spread

INDEX_KEY_COLUMNS = ["partition", "key"]
PROBE_BATCH_SIZE = 1_000


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, num_partitions: int, tile_members: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within the distance.

    Each distinct fingerprint is indexed by its key in every bit partition. Oversized buckets are split into tiles, and
    each task emits only a spanning forest of the pairs it verifies, so a dense cluster's edge count is linear in its size.
    """
    if distance < 0 or not 1 <= num_partitions <= BITS:
        raise ValueError(
            f"the distance must not be negative, and there must be 1 to {BITS} partitions"
        )
    count = fingerprints.count()
    layout = _fit_partitions(fingerprints, count, num_partitions, distance)
    masks = (int(part.mask.astype(np.int64)) for part in layout)
    keys = explode_records(
        {"partition": n, "key": F.col("fingerprint").bitwiseAND(mask)}
        for n, mask in enumerate(masks)
    )
    entries = fingerprints.select("fingerprint", keys)
    probe_fn = partial(_generate_probes, layout=layout, count=count)
    probes = spread(fingerprints).mapInArrow(
        probe_fn, "fingerprint long, partition int, key long"
    )

    bucket_sizes = entries.groupBy(*INDEX_KEY_COLUMNS).agg(
        F.count("*").alias("bucket_size")
    )
    oversized_buckets = materialize(
        bucket_sizes.filter(F.col("bucket_size") > tile_members)
    )
    entries, probes = (
        replicate_to_tiles(
            lookup_join(df, oversized_buckets, INDEX_KEY_COLUMNS),
            "fingerprint",
            side,
            tile_members,
        )
        for side, df in enumerate([entries, probes])
    )
    buckets = entries.groupBy(*INDEX_KEY_COLUMNS, *TILE_COLUMNS).agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidates = probes.join(
        buckets.hint("merge"), [*INDEX_KEY_COLUMNS, *TILE_COLUMNS]
    ).select("fingerprint", "members")
    candidates = candidates.filter(F.array_min("members") < F.col("fingerprint"))
    return candidates.mapInArrow(
        partial(_verified, distance=distance), "a long, b long"
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[roots[is_child]], nodes[is_child]


def _fit_partitions(
    fingerprints: DataFrame, count: int, num_partitions: int, distance: int
) -> list[Partition]:
    cooccurrence = _aggregate_counts(
        fingerprints, lambda bits: bits.T.astype(np.float64) @ bits
    )
    groups = pigeonhole.group_correlated_bits(cooccurrence, count, num_partitions)

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        subpartition_values = (
            values for group in groups for values in piece_values(bits, group)
        )
        return np.stack(
            [
                np.bincount(values, minlength=1 << PIECE_BITS)
                for values in subpartition_values
            ]
        )

    histograms = iter(_aggregate_counts(fingerprints, compute_histograms))
    return [
        Partition.from_histograms(
            bits, [next(histograms) for _ in bits[::PIECE_BITS]], distance
        )
        for bits in groups
    ]


def _aggregate_counts(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count`` to each batch's bit matrix and sum the resulting fixed-size arrays over all fingerprints."""
    zero_counts = count(np.zeros((0, BITS), np.uint8)).astype(np.int64)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count(bit_matrix(batch["fingerprint"].to_numpy())) for batch in batches),
            zero_counts,
        ).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts),
                "count": counts[counts > 0].astype(np.int64),
            }
        )

    cells = (
        fingerprints.mapInArrow(compute_partial_counts, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    total = zero_counts.copy()
    total.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return total


def _generate_probes(
    batches: Iterator[pa.RecordBatch], layout: Sequence[Partition], count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = batch["fingerprint"].to_numpy().view(np.uint64)
        costs = np.stack([part.costs(bit_matrix(queries), count) for part in layout])
        for partition_id, thresholds in enumerate(
            pigeonhole.allocate_thresholds(costs)
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                selected_queries = queries[thresholds == threshold]
                keys = layout[partition_id].probe_keys(selected_queries, threshold)
                yield pa.record_batch(
                    {
                        "fingerprint": np.repeat(selected_queries, keys.shape[1]).view(
                            np.int64
                        ),
                        "partition": np.full(keys.size, partition_id, np.int32),
                        "key": keys.ravel().view(np.int64),
                    }
                )


def _verified(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the candidate pairs within the Hamming distance.

    Each pair is found in both directions, so only the larger fingerprint emits it.
    """
    for batch in batches:
        for start in range(0, len(batch), PROBE_BATCH_SIZE):
            probes, members = batch.slice(start, PROBE_BATCH_SIZE).columns
            queries = np.repeat(probes.to_numpy(), members.value_lengths().to_numpy())
            candidates = members.flatten().to_numpy()
            is_match = (candidates < queries) & (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= distance
            )
            yield pa.record_batch(
                list(spanning_edges(queries[is_match], candidates[is_match])),
                ["a", "b"],
            )

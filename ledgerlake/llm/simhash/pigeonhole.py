"""Select the index buckets to probe for a fingerprint, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds sum to
``distance - m + 1``. Any fingerprint within the distance is then within the threshold in at least one partition.
Every such allocation finds all neighbours, so each fingerprint uses the one with the fewest estimated candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgerlake.llm.common.arrays import bit_flip_masks

BITS = 64
# Histograms are built per sub-partition of this many bits, which bounds their size for any corpus.
PIECE_BITS = 11
# Shuffling and joining one probe costs about as much as verifying this many candidates.
PROBE_COST = 8


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, num_partitions: int
) -> list[list[int]]:
    """Group correlated bits into partitions of near-equal width.

    ``cooccurrence`` holds, for each pair of bits, how many of the ``count`` fingerprints have both set.
    Each partition starts with the most correlated unassigned bit and greedily adds the bits most correlated with its
    members. This concentrates the skew in a few partitions, which can then be allocated low thresholds.
    """
    bit_means = np.diag(cooccurrence) / max(count, 1)
    stddev = np.sqrt(bit_means * (1 - bit_means))
    covariance = np.abs(cooccurrence / max(count, 1) - np.outer(bit_means, bit_means))
    correlation = covariance / np.maximum(np.outer(stddev, stddev), np.finfo(float).eps)
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def piece_values(bits: np.ndarray, group: Sequence[int]) -> list[np.ndarray]:
    """Return the integer value of each sub-partition for each row of a ``bit_matrix``."""
    subpartitions = (
        group[start : start + PIECE_BITS] for start in range(0, len(group), PIECE_BITS)
    )
    return [
        bits[:, subpartition] @ (1 << np.arange(len(subpartition)))
        for subpartition in subpartitions
    ]


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each query by dynamic programming over the partitions.

    ``costs[partition, query, t + 1]`` is the cost of threshold t, for t from -1 to the distance. The result has one row
    per partition, and ``t + 1`` sums to ``distance + 1`` in each column.
    """
    _, num_queries, num_budgets = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((num_budgets, num_queries, num_budgets), np.inf)
        for allocated in range(num_budgets):
            candidate_costs[allocated, :, allocated:] = (
                min_costs[:, : num_budgets - allocated] + cost[:, [allocated]]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))

    remaining = np.full(num_queries, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.insert(0, choice[np.arange(num_queries), remaining])
        remaining = remaining - allocations[0]
    return np.stack([remaining, *allocations]) - 1


@dataclass(frozen=True)
class Partition:
    """A subset of fingerprint ``bits``, with the Hamming distance distribution for each value of each sub-partition."""

    bits: Sequence[int]
    distance_shares: Sequence[np.ndarray]

    @classmethod
    def from_histograms(
        cls, bits: Sequence[int], histograms: Sequence[np.ndarray], distance: int
    ) -> Partition:
        """Build a partition from the value histograms of its sub-partitions."""
        values = np.arange(1 << PIECE_BITS, dtype=np.uint16)
        distances = np.bitwise_count(values[:, None] ^ values)
        frequencies = np.stack([counts / max(counts.sum(), 1) for counts in histograms])
        return cls(
            bits,
            list(
                np.stack(
                    [frequencies @ (distances == d) for d in range(distance + 1)],
                    axis=-1,
                )
            ),
        )

    @property
    def mask(self) -> np.uint64:
        """The bitmask that selects this partition's bits."""
        return np.uint64(sum(1 << bit for bit in self.bits))

    def costs(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each row of a ``bit_matrix`` and each threshold from -1.

        Sub-partitions are assumed to be independent, so their distance distributions are convolved.
        """
        num_distances = self.distance_shares[0].shape[1]
        pmf = np.eye(1, num_distances).repeat(len(queries), axis=0)
        for table, values in zip(
            self.distance_shares, piece_values(queries, self.bits), strict=True
        ):
            sub_pmf = table[values]
            pmf = np.column_stack(
                [
                    (pmf[:, : d + 1] * sub_pmf[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
            )
        probe_counts = np.array(
            [
                math.comb(len(self.bits), num_flips)
                for num_flips in range(num_distances)
            ],
            float,
        )
        return np.pad(
            np.cumsum(pmf * count + probe_counts * PROBE_COST, axis=1), [(0, 0), (1, 0)]
        )

    def probe_keys(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Return one row per fingerprint with all of this partition's keys within the Hamming threshold."""
        return (fingerprints & self.mask)[:, None] ^ bit_flip_masks(
            self.bits, threshold
        )

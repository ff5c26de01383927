import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from ledgerlake.llm.simhash.pigeonhole import (
    Partition,
    allocate_thresholds,
    bit_matrix,
    group_correlated_bits,
)
from ledgerlake.llm.simhash.search import find_hamming_edges
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import (
    documents,
    brute_force_connected_components,
    generate_text,
    replace_word,
)
from tests.support import evaluate_expression, sort_rows, rows


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


ORIGINAL_TEXT = generate_text("original", 500)
TEXTS = [(n, generate_text(n, 40)) for n in range(20)] + [
    (20 + n, replace_word(ORIGINAL_TEXT, n * 9, "other")) for n in range(30)
]
TEXTS += [
    (60, None),
    (61, ""),
    (62, " \n"),
    (63, "ONE two"),
    (64, "one\tTWO"),
    (65, "É a"),
    (66, "é a"),
]
TEXTS += [
    (67, generate_text("long", 20_000)),
    (68, "a b c d e"),
    TEXTS[3],
    (None, TEXTS[4][1]),
    (None, "without an id"),
]


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    fingerprints = [reference_simhash(text) for _, text in TEXTS]
    groups = brute_force_connected_components(
        range(len(TEXTS)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    group_ids = [
        min({TEXTS[index][0] for index in group} - {None}, default=None)
        for group in groups.values()
    ]
    assert group_ids.count(20) > 20

    docs_df = documents(spark, TEXTS)
    expected = [
        (doc_id, simhash, group_id)
        for (doc_id, _), simhash, group_id in zip(
            TEXTS, fingerprints, group_ids, strict=True
        )
    ]
    assert rows(near_duplicate_groups(docs_df)) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "fingerprint") == sort_rows(
        (doc_id, "mine") for doc_id in set(group_ids)
    )


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    assert evaluate_expression(
        spark, fingerprint("value") == F.xxhash64("value"), ["a b c d", "é"]
    ) == [True, True]


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, 3), (4, 2), (3, 6), (0, 3), (7, 4)]
)
def test_hamming_search_preserves_components_in_dense_and_skewed_buckets(
    spark, distance, partitions
):
    rng = random.Random(distance)
    centres = [
        0,
        2**64 - 1,
        *(rng.getrandbits(num_bits) for num_bits in (64, 64, 64, 30, 30)),
    ]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = set(
        rows(find_hamming_edges(fingerprints_df, distance, partitions, tile_members=8))
    )
    actual = brute_force_connected_components(
        fingerprints, lambda a, b: (a, b) in edges
    )
    assert actual == brute_force_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= distance
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 20, 6)).cumsum(axis=2)
    feasible = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda allocation: costs[range(3), query, allocation].sum()
        )


def test_constant_bit_partition_is_not_probed():
    constant = np.eye(1, 2048)
    uniform = np.ones((1, 2048))
    partitions = [
        Partition.from_histograms(range(11), constant, 2),
        Partition.from_histograms(range(11, 22), uniform, 2),
    ]
    costs = np.stack(
        [
            partition.costs(bit_matrix(np.zeros(1, np.uint64)), 10**6)
            for partition in partitions
        ]
    )
    assert allocate_thresholds(costs).ravel().tolist() == [-1, 2]


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(0, 2, (500, 64))
    bits[:, [5, 40, 63]] = bits[:, [20]]
    groups = group_correlated_bits(bits.T @ bits, 500, 3)
    assert set(groups[0][:4]) == {5, 20, 40, 63}
    assert sorted(bit for group in groups for bit in group) == list(range(64))


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []

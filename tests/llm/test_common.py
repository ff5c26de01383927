import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.llm.common.arrays import POWER_CACHE_SIZE, RollingHash, sliding_argmin
from ledgerlake.llm.common.components import connected_components
from ledgerlake.llm.common.running_totals import with_exclusive_running_total
from ledgerlake.llm.common.texts import Texts, chunk_slices, spans
from ledgerlake.llm.common.tiles import TILE_COLUMNS, replicate_to_tiles
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, rows

fast_settings = settings(deadline=None, database=None, max_examples=60)


@fast_settings
@given(st.lists(st.text("aB \t\né\x0b\x1c", max_size=12), max_size=5))
def test_split_uses_ascii_whitespace_and_respects_text_boundaries(texts):
    words = Texts.of(text.encode() for text in texts).split()
    actual = [
        [words.spellings[word_id] for word_id in words.ids[start:end]]
        for start, end in spans(words.bounds)
    ]
    assert actual == [text.encode().lower().split() for text in texts]


def test_plain_words_lowercases_strips_punctuation_and_preserves_byte_offsets():
    text = "«Été»—DON’T, stop.".encode()
    words = Texts.of([text]).plain_words()
    assert [words.spellings[word_id] for word_id in words.ids] == [
        "été",
        "don",
        "t",
        "stop",
    ]
    assert text[words.starts[0] : words.ends[0]].decode() == "Été"


@fast_settings
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=30), st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(symbols, ngram_size):
    hashes = RollingHash(np.array(symbols, np.uint8)).of_grams(ngram_size).tolist()
    ngrams = [
        tuple(symbols[start : start + ngram_size])
        for start in range(len(symbols) - ngram_size + 1)
    ]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_rolling_hashes_are_consistent_across_power_cache_boundary():
    symbols = np.frombuffer(random.Random(0).randbytes(POWER_CACHE_SIZE + 1), np.uint8)
    expected = RollingHash(symbols[-100:]).of_grams(9).tolist()
    for offset in range(3):
        assert (
            RollingHash(symbols[offset:]).of_grams(9)[-len(expected) :].tolist()
            == expected
        )


@fast_settings
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
def test_sliding_argmin_breaks_ties_by_rightmost_index(values, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(values) - window_size + 1)
    )
    expected = [min(reversed(window), key=values.__getitem__) for window in windows]
    assert (
        sliding_argmin(
            np.array(values, np.uint64) << np.uint64(32), window_size
        ).tolist()
        == expected
    )


def test_chunk_slices_splits_entire_batch_by_byte_size():
    texts = pa.array([b"x" * size for size in (4, 4, 4, 50, 0, 4)])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_connected_components_handles_sorted_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(400, 450)]
        + [(900, 900), (1, 0)]
    )
    component_by_node = collect_as_dict(
        connected_components(create_local_df(spark, edges, "a long, b long")),
        "node",
        "component",
    )
    components = {
        frozenset(
            node
            for node in component_by_node
            if component_by_node[node] == component_id
        )
        for component_id in component_by_node.values()
    }
    assert components == {frozenset(range(61)), frozenset([500, *range(400, 450)])}
    assert all(
        component_by_node[component_id] == component_id
        for component_id in component_by_node.values()
    )


def test_tiled_join_produces_each_pair_once_with_bounded_tile_size(spark):
    members_df = spark.range(60).withColumn("bucket_size", F.lit(60))
    left_df = replicate_to_tiles(members_df, "id", 0, 10)
    right_df = replicate_to_tiles(members_df, "id", 1, 10).withColumnRenamed(
        "id", "other"
    )
    assert sorted(rows(left_df.join(right_df, TILE_COLUMNS), "id", "other")) == [
        (a, b) for a in range(60) for b in range(60)
    ]
    assert left_df.groupBy(*TILE_COLUMNS).count().agg(F.max("count")).first()[0] < 20


def test_running_total_spans_range_partitions_and_preserves_null_group(spark, any_size):
    records = [
        (None if n % 4 else "a", n, random.Random(n).randint(0, 9)) for n in range(80)
    ]
    df = create_local_df(spark, records, "kind string, n int, amount int")
    totals = collect_as_dict(
        with_exclusive_running_total(df, "before", F.col("amount"), ["n"], by=["kind"]),
        "n",
        "before",
    )
    assert totals == {
        n: sum(amount for other_kind, _, amount in records[:n] if other_kind == kind)
        for kind, n, _ in records
    }

from itertools import product

import numpy as np
import pytest

from ledgerlake.llm.common.arrays import RollingHash
from ledgerlake.llm.decontamination import (
    HammingIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
    flag_contamination,
    weighted_similarity,
    window_fingerprints,
)
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import documents, generate_text, replace_word
from tests.support import sort_rows, rows

BENCHMARK_ITEMS = {
    size: generate_text(f"item {size}", size)
    for size in (5, 9, 15, 23, 39, 59, 300, 700)
}


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 40, np.uint64)
    noise = np.packbits(rng.random((2000, 64)) < rng.random((2000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(indexed, 2000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).near(queries), strict=True)) == set(
        zip(*expected, strict=True)
    )


@pytest.mark.parametrize("size", [2, 14, 255, 256])
def test_window_fingerprints_match_per_window_computation(size):
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    word_hashes[:300] = 1
    bits = (
        np.unpackbits(RollingHash(word_hashes).of_grams(2).view(np.uint8))
        .reshape(-1, 64)
        .astype(int)
    )
    majority_bits = [
        2 * bits[start : start + size - 1].sum(axis=0) > size - 1
        for start in range(len(word_hashes) - size + 1)
    ]
    assert (
        next(window_fingerprints(word_hashes, [size])).tolist()
        == np.packbits(majority_bits).view(np.uint64).tolist()
    )


def test_similarity_weights_shingles_by_length_and_frequency():
    assert weighted_similarity("a b a b ccc".split(), "a b ccc".split(), 2) == (
        2 + 4
    ) / (4 + 2 + 4)


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(index_bytes=3000)])
def test_finds_verbatim_items_with_byte_offsets(spark, rule):
    texts = {
        size: f"{generate_text(size, size % 7)} {item} {generate_text(-size, size % 3)}".strip()
        for size, item in BENCHMARK_ITEMS.items()
    }
    texts[23] = (
        f"{generate_text('long', 8180)} {BENCHMARK_ITEMS[23]} {generate_text('longer', 90_000)} {BENCHMARK_ITEMS[23]}"
    )
    clean_texts = [(-n, generate_text(f"clean {n}", 200)) for n in range(20)]
    matches_df = find_contamination(
        documents(spark, [*texts.items(), *clean_texts]),
        benchmark(spark, BENCHMARK_ITEMS.items()),
        rule,
    )
    starts = {
        size: texts[size].encode().index(item.encode())
        for size, item in BENCHMARK_ITEMS.items()
    }
    assert rows(matches_df) == sort_rows(
        (n, n, 1.0, starts[n], starts[n] + len(BENCHMARK_ITEMS[n].encode()))
        for n in BENCHMARK_ITEMS
    )


def test_matches_near_duplicates_but_not_fragments(spark):
    words = BENCHMARK_ITEMS[59].split()
    texts = {
        1: ",\n".join(words).upper(),
        2: replace_word(BENCHMARK_ITEMS[300], 150, "changed"),
        3: " ".join(words[1:]),
        4: " ".join(words[:30]),
        5: " ".join(words[30:]),
        6: " ".join(sorted(words)),
    }
    docs_df = create_local_df(
        spark, texts.items(), "doc_id long, text string"
    ).coalesce(1)
    assert rows(
        find_contamination(docs_df, benchmark(spark, BENCHMARK_ITEMS.items())), "doc_id"
    ) == [(1,), (2,), (3,)]


def brute_force_best_passages(texts, items):
    for (doc_id, text), (item_id, item) in product(texts, items):
        words, item_words = text.split(), item.split()
        windows = [
            (max(start, 0), start + len(item_words))
            for start in range(1 - len(item_words), len(words))
        ]
        scores = [
            weighted_similarity(item_words, words[start:end], 5)
            for start, end in windows
        ]
        if max(scores) >= 0.8:
            start, end = windows[scores.index(max(scores))]
            end_byte = len(" ".join(words[:end]).encode())
            yield doc_id, item_id, max(scores), end_byte - len(
                " ".join(words[start:end]).encode()
            ), end_byte


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(radius=0)])
def test_edited_and_truncated_items_match_brute_force(spark, rule):
    items = [
        (size, generate_text(f"item {size}", size)) for size in (16, 24, 32, 56)
    ] + [(0, " ".join(["la di da"] * 7))]
    passages = []
    for _, item in items:
        words = item.split()
        passages += [
            replace_word(item, position, "changed")
            for position in (0, 1, len(words) // 2, len(words) - 2)
        ]
        passages += [
            " ".join(truncated)
            for trim in (1, len(words) // 9)
            for truncated in (words[trim:], words[:-trim])
        ]
    embedded = [
        f"{generate_text(n, 6)} {passage} {generate_text(-n, 6)}"
        for n, passage in enumerate(passages)
    ]
    texts = list(enumerate([*passages, *embedded, f"{embedded[0]} {embedded[0]}"]))
    expected = sort_rows(brute_force_best_passages(texts, items))
    assert len(texts) / 2 < len(expected) < len(texts)
    assert (
        rows(find_contamination(documents(spark, texts), benchmark(spark, items), rule))
        == expected
    )


def test_handles_null_short_and_duplicate_rows(spark, any_size):
    items_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEMS[15]),
            (1, BENCHMARK_ITEMS[15]),
            (None, BENCHMARK_ITEMS[9]),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "too short"),
        *[(4, f"{BENCHMARK_ITEMS[15]} {BENCHMARK_ITEMS[9]}")] * 2,
        (None, BENCHMARK_ITEMS[9]),
        (None, "x"),
    ]
    docs_df = documents(spark, texts)
    clean_rows = [(doc_id, False, 0, 0.0) for doc_id in (1, 2, 3, None)]
    assert rows(flag_contamination(docs_df, items_df)) == sort_rows(
        [*clean_rows, *[(4, True, 2, 1.0)] * 2, (None, True, 1, 1.0)]
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == sort_rows([*texts[:3], (None, "x")])


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEMS[9])]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        rows(
            find_contamination(
                documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
            )
        )
        == []
    )

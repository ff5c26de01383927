import random

import numpy as np

from ledgerlake.llm.common.arrays import RollingHash
from ledgerlake.llm.winnowing import (
    format_fingerprint,
    find_earliest_matches,
    fingerprint,
    fingerprint_similarity,
)
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import documents, generate_text
from tests.support import evaluate_expression, rows


def brute_force_winnow(text, gram, window):
    data = (text or "").encode()
    grams = (
        [data[start : start + gram] for start in range(max(len(data) - gram + 1, 1))]
        if data
        else []
    )
    hashes = [
        RollingHash(np.frombuffer(ngram, np.uint8)).of_grams(len(ngram))[0]
        for ngram in grams
    ]
    windows = [
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(reversed(positions), key=lambda i: hashes[i] >> 32)
        for positions in windows
        if positions
    }
    return [
        (position, int(hashes[position].astype(np.int64)))
        for position in sorted(selected_positions)
    ]


def test_fingerprints_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a" * 40,
        *("".join(rng.choices("aé", k=length)) for length in range(1, 60)),
    ]
    fingerprints = evaluate_expression(
        spark, fingerprint("value", gram=4, window=5), texts
    )
    assert [list(map(tuple, entries)) for entries in fingerprints] == [
        brute_force_winnow(text, 4, 5) for text in texts
    ]


def test_shared_fifty_byte_passages_match_at_correct_offsets(spark):
    source = "".join(random.Random(0).choices("abcdefgh", k=1_000_000))
    starts = dict(enumerate(range(0, len(source) - 50, len(source) // 40), start=1))
    texts = [
        (n, "#" * n + source[start : start + 50] + generate_text(n, 9))
        for n, start in starts.items()
    ]
    matches = (
        find_earliest_matches(documents(spark, [(0, source), *texts]))
        .filter("source_id = 0")
        .collect()
    )
    assert {row.doc_id for row in matches} == set(starts)
    assert all(
        row.source_position - starts[row.doc_id] == row.position - row.doc_id
        for row in matches
    )


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 2000) for seed in "abc")
    pairs = [
        (first, first),
        (first + second, first + third),
        (first, second),
        (None, ""),
        (first, None),
    ]
    df = create_local_df(spark, pairs, "a string, b string").select(
        *(fingerprint(name).alias(name) for name in "ab")
    )
    results = df.select(
        fingerprint_similarity(df.a, df.b),
        format_fingerprint(df.a) == format_fingerprint(df.b),
    ).collect()
    assert [round(similarity, 1) for similarity, _ in results] == [1, 0.3, 0, 1, 0]
    assert all(
        same_fingerprint == (similarity == 1)
        for similarity, same_fingerprint in results
    )


def test_handles_null_empty_and_duplicate_input(spark):
    texts = [(1, None), (2, ""), *[(3, "twice")] * 2, (None, "twice")]
    assert rows(find_earliest_matches(documents(spark, texts))) == [(None, 0, 3, 0)]
    assert rows(find_earliest_matches(documents(spark, []))) == []

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.repeats import RepeatRule, index_repeats, remove_repeats
from ledgerlake.llm.repeats.dedup import GROUP, POSITION_COLUMNS, _find_covering_repeats
from ledgerlake.llm.repeats.suffixes import PREFIX_BATCH_SIZE, _minimizers
from ledgerlake.session import overridden
from ledgerlake.sources.scratch import materialize_buckets
from tests.llm.corpus import documents, generate_text, replace_word
from tests.support import sort_rows, rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force_remove_repeats(texts, min_length):
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in texts
    ]
    first_seen = {}
    for _, sort_key, text in sorted(texts, key=lambda doc: doc[1]):
        for start in range(len(text) - min_length + 1):
            first_seen.setdefault(text[start : start + min_length], sort_key)
    for doc_id, sort_key, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if first_seen[text[start : start + min_length]] < sort_key:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], deduped


def assert_removal_matches_brute_force(spark, texts, rule):
    actual = remove_repeats(documents(spark, texts), rule).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_remove_repeats(texts, rule.min_length)
    )


def brute_force_maximal_repeats(texts, min_length):
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in texts:
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left_context = text[start - 1 : start] if start else doc_id
                right_context = text[end : end + 1] or doc_id
                occurrences_by_substring[text[start:end]].append(
                    (doc_id, start, left_context, right_context)
                )
    return {
        (len(substring), frozenset(occurrence[:2] for occurrence in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    }


def test_groups_and_occurrences_match_brute_force_maximal_repeats(spark):
    rng = random.Random(1)
    texts = [(n, "".join(rng.choices("ab", k=rng.randint(0, 45)))) for n in range(25)]
    texts += [(30, texts[3][1]), (31, "a" * 30), (32, "x" + "ab" * 12)]
    with overridden(spark, MANY_PARTITIONS_CONF):
        index = index_repeats(
            documents(spark, texts),
            RepeatRule(min_length=6, horizon=64, block_bytes=200),
        )
        groups = index.groups().collect()
        occurrences = index.occurrences().collect()
    positions_by_group = defaultdict(set)
    for row in occurrences:
        positions_by_group[row.first_rank, row.length].add((row.doc_id, row.start))
    actual = [
        (length, frozenset(starts))
        for (_, length), starts in positions_by_group.items()
    ]
    assert len(actual) == len(groups) == len(set(actual))
    assert set(actual) == brute_force_maximal_repeats(texts, 6)
    for group in groups:
        positions = positions_by_group[group.first_rank, group.length]
        assert (group.occurrences, group.first_doc_id, group.maximal) == (
            len(positions),
            min(positions)[0],
            True,
        )


def test_repeats_longer_than_horizon_are_not_truncated(spark):
    passage = "".join(random.Random(2).choices("abcd", k=100))
    texts = [
        passage,
        passage,
        f"x{passage[:80]}y{passage[10:]}",
        "a" * 45,
        "x" + "ab" * 30,
        "",
    ]
    texts = list(
        enumerate([*texts, *(passage[:size] for size in (17, 18, 19, 36, 37, 72))])
    )
    with overridden(spark, MANY_PARTITIONS_CONF):
        index = index_repeats(
            documents(spark, texts),
            RepeatRule(min_length=6, horizon=18, block_bytes=200),
        )
        groups = index.groups().collect()
        occurrences = index.occurrences().collect()
        longest_occurrences = rows(
            index.occurrences(index.groups().filter("length = 100")), "doc_id", "start"
        )
    positions_by_group = defaultdict(list)
    for row in occurrences:
        positions_by_group[row.first_rank, row.length].append((row.doc_id, row.start))
    actual = [
        (length, frozenset(starts))
        for (_, length), starts in positions_by_group.items()
    ]
    assert set(actual) == brute_force_maximal_repeats(texts, 6)
    assert len(actual) == len(groups) == len(set(actual))
    assert longest_occurrences == [(0, 0), (1, 0)]
    for group in groups:
        positions = positions_by_group[group.first_rank, group.length]
        assert (group.occurrences, group.first_doc_id, group.maximal) == (
            len(positions),
            min(positions)[0],
            True,
        )


@pytest.mark.parametrize("min_length", [1, 8])
def test_removal_is_exact_for_repeats_longer_than_horizon(spark, min_length):
    rng = random.Random(min_length)
    texts = [
        (n, "".join(rng.choices("abc", k=rng.randint(0, 200)))) for n in range(0, 40, 2)
    ]
    texts += [
        (n + 1, rng.choice(texts)[1][rng.randint(0, 9) :] + rng.choice(texts)[1])
        for n in range(0, 40, 2)
    ]
    with overridden(spark, MANY_PARTITIONS_CONF):
        assert_removal_matches_brute_force(
            spark,
            texts,
            RepeatRule(min_length, horizon=3 * min_length, block_bytes=500),
        )


def test_removal_with_default_rule_handles_edge_case_rows(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        (n, f"{generate_text(n, 20)} {passage} {generate_text(-n, 20)}")
        for n in range(1, 60)
    ]
    texts += [
        (100, long_text),
        (101, replace_word(long_text, 15_000, "changed")),
        (102, None),
        (103, ""),
        (104, "short"),
    ]
    texts += [(105, "é" * 3000), (106, "é" * 24), (107, "é" * 25)]
    texts += [(108, "spam and eggs " * 400), (109, "and eggs spam " * 9)]
    texts += [(110, generate_text("twice", 30))] * 2 + [
        (None, passage),
        (-5, passage[:49]),
        (-4, passage[49:99]),
    ]
    with overridden(spark, MANY_PARTITIONS_CONF):
        assert_removal_matches_brute_force(spark, texts, RepeatRule())


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(documents(spark, []))) == []


def test_rule_rejects_short_horizon():
    with pytest.raises(ValueError, match="horizon"):
        RepeatRule(min_length=50, horizon=100)


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_open_repeats_carry_across_batches_and_reset_between_slices(batch_rows):
    doc_ids = [4, 5, 3, 9, 1, 2, 7]
    repeats = [(0, 10, 5, 1), (0, 20, 2, 3), (0, 30, 1, 4), (3, 15, 4, 1)]
    events = [(0, *repeat, 0, 0, 0, 0) for repeat in repeats] + [
        (1, *repeats[0], 0, 0, 0, 0)
    ]
    events += [
        (rank // 5, rank, 0, 0, 0, doc_id, 0, 0, rank)
        for rank, doc_id in enumerate(doc_ids)
    ]
    events.sort(key=lambda event: event[:2])
    batches = pa.table(
        list(zip(*events, strict=True)), ["slice", *GROUP, *POSITION_COLUMNS]
    ).to_batches(batch_rows)

    def collect_spans(copies_only):
        spans = pa.Table.from_batches(
            _find_covering_repeats(iter(batches), copies_only)
        ).to_pylist()
        return sorted((row["start"], row["length"]) for row in spans)

    assert collect_spans(False) == sorted(
        (n, length)
        for first, length, last, _ in repeats
        for n in range(first, last + 1)
    )
    assert collect_spans(True) == [(0, 20), (1, 30), (2, 10), (3, 15), (5, 10)]


@pytest.mark.parametrize("head", [1, 6, 15, 50])
def test_equal_prefixes_select_same_minimizer(head):
    rng = random.Random(head)
    ngram_size = (head + 1) // 2
    offsets_by_prefix = defaultdict(set)
    passages = [rng.randbytes(60), b"a" * 70, b"abc" * 25]
    data = b"".join(
        rng.choice(passages) + rng.randbytes(3) for _ in range(PREFIX_BATCH_SIZE // 25)
    )
    minimizers = _minimizers(data, ngram_size, head).tolist()
    for start, minimizer in enumerate(minimizers):
        offsets_by_prefix[data[start : start + head]].add(minimizer - start)
    assert len(minimizers) == len(data) - head + 1
    assert all(
        len(offsets) == 1 and 0 <= min(offsets) <= head - ngram_size
        for offsets in offsets_by_prefix.values()
    )


def test_materialized_buckets_preserve_order_and_use_separate_files(spark):
    numbers_df = spark.range(0, 200, numPartitions=1).sortWithinPartitions(F.desc("id"))
    buckets = materialize_buckets(numbers_df, 2, F.col("id") % 10)
    first, second = (
        bucket_df.withColumn("file", F.input_file_name()).collect()
        for bucket_df in buckets
    )
    assert sorted(number for number, _ in first + second) == list(range(200))
    assert all(
        bucket_rows and bucket_rows == sorted(bucket_rows, reverse=True)
        for bucket_rows in (first, second)
    )
    assert {row.id % 10 for row in first}.isdisjoint(row.id % 10 for row in second)
    assert {row.file for row in first}.isdisjoint(row.file for row in second)

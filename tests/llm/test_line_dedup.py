import random
import re
from itertools import batched, combinations, product

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import line_dedup
from ledgerlake.llm.line_dedup import (
    LineRule,
    are_plainly_similar,
    are_similar,
    dedup_lines,
    drop_repeated_lines,
    may_be_similar,
    compute_simhashes,
)
from ledgerlake.sources import scratch
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import (
    documents,
    brute_force_connected_components,
    generate_text,
    replace_word,
)
from tests.support import collect_as_dict, evaluate_expression, sort_rows, rows


def bitwise_majority(hashes):
    return sum(
        1 << bit
        for bit in range(63)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_distance(left, right):
    """Compute Levenshtein distance with Myers' algorithm: two bit vectors hold a DP column's +1 and -1 deltas."""
    char_masks, full_mask = {}, 2 ** len(right) - 1
    for position, char in enumerate(right):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    vert_pos, vert_neg = full_mask, 0
    for char in left:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(left) + vert_pos.bit_count() - vert_neg.bit_count()


def normalise_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def brute_force_dedup(texts):
    lines = {normalise_line(line) for _, text in texts for line in text.split("\n")}

    def is_near_duplicate(left, right):
        return 5 * edit_distance(left, right) <= max(len(left), len(right))

    components = brute_force_connected_components(sorted(lines), is_near_duplicate)
    seen = set()
    result = {}
    for doc_id, text in sorted(texts):
        unique_lines = []
        for line in text.split("\n"):
            unique_lines += [line] * (components[normalise_line(line)] not in seen)
            seen.add(components[normalise_line(line)])
        result[doc_id] = "\n".join(unique_lines)
    return result


def test_simhash_is_bitwise_majority_for_any_hash_count(spark):
    rng = random.Random(0)
    sizes = (1, 2, 7, 256, 511, 512, 900, 0, 15, 16, 17, 32)
    hash_lists = [[rng.getrandbits(64) - 2**63 for _ in range(size)] for size in sizes]
    input_rows = [
        *enumerate(hash_lists),
        (-1, [-1] * 511),
        (-1, [-1] * 511),
        (-2, [-1] * 512),
    ]
    simhashes_df = compute_simhashes(
        create_local_df(spark, input_rows, "id int, votes array<long>")
    )
    assert rows(simhashes_df) == sort_rows(
        (row_id, bitwise_majority(hashes)) for row_id, hashes in input_rows
    )


def test_edit_similarity_is_exact_and_fast_path_has_no_false_positives(spark):
    pairs = []
    for size, step in product((12, 400), (2, 3, 4, 5, 6, 9, 50)):
        words = generate_text(size, size).split()
        replaced = ["other" if n % step == 0 else word for n, word in enumerate(words)]
        shortened = [word for n, word in enumerate(words) if n % step]
        pairs += [
            [" ".join(words), " ".join(edited)]
            for edited in (replaced, shortened, words[size // step :])
        ]
    rng = random.Random(0)
    for _ in range(400):
        words = rng.choices(["a", "é", "bc", "defgh", "ijklmnop"], k=rng.randint(1, 15))
        edited = [
            new_word
            for word in words
            for new_word in rng.choice([[word]] * 9 + [[], ["bc"], ["a", word]])
        ]
        pairs.append([" ".join(words), " ".join(edited or "a")])
    checks = (
        predicate(F.col("value")[0], F.col("value")[1], 0.8)
        for predicate in (are_similar, are_plainly_similar)
    )
    exact, fast_path = np.array(
        evaluate_expression(spark, F.array(*checks), pairs, "array<string>")
    ).T
    assert exact.tolist() == [
        5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    assert not (fast_path & ~exact).any()
    assert fast_path.sum() > exact.sum() / 2


def test_fast_path_handles_long_insertions_and_repetitive_text(spark):
    prefix = generate_text("start", 600)
    suffix = generate_text("end", 600)
    repeated_words = generate_text("refrain", 30).split() * 20
    pairs = [
        [f"{prefix} {suffix}", f"{prefix} {generate_text('inserted', 100)} {suffix}"],
        [
            " ".join(repeated_words),
            " ".join(word for n, word in enumerate(repeated_words) if n % 50),
        ],
        [" ".join(["la"] * 500), replace_word(" ".join(["la"] * 500), 3, "other")],
    ]
    fast_path = are_plainly_similar(F.col("value")[0], F.col("value")[1], 0.8)
    assert evaluate_expression(spark, fast_path, pairs, "array<string>") == [True] * 3


def test_lines_within_hamming_radius_share_a_blocking_key():
    rng, rule = random.Random(0), LineRule()
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(63), rule.radius))
        assert any(not flipped_bits & mask for mask in rule.key_masks())


def test_transitive_near_duplicate_clusters_match_brute_force(spark):
    rng, lines = random.Random(3), [generate_text(n, 40) for n in range(4)]
    for n in range(160):
        lines.append(
            replace_word(rng.choice(lines), rng.randrange(40), generate_text(-n, 1))
        )
    lines += [" ".join(rng.sample(lines[0].split(), 40)) for _ in range(6)] + [
        generate_text(n, 9) for n in range(10, 40)
    ]
    rng.shuffle(lines)
    texts = [(n, "\n".join([*lines[n::40], "All rights reserved."])) for n in range(40)]
    rule = LineRule(tile_members=10)
    expected = brute_force_dedup(texts)
    assert sum(text.count("\n") + 1 for text in expected.values() if text) < 90
    assert (
        collect_as_dict(dedup_lines(documents(spark, texts), rule), "doc_id", "text")
        == expected
    )


def test_variants_with_distant_fingerprints_match_brute_force(spark):
    lines = [
        "ening",
        "eting",
        "abcdefghijklmnopqrs",
        "abcdxfghixklmnxpqrs",
        "bcdefgijklmnpqrs",
        "abcd",
        "abce",
    ]
    for size in (2, 3, 5, 8, 12, 20):
        line = generate_text(size, size)
        with_typos = "".join(
            "x" if n % 40 == 5 else char for n, char in enumerate(line)
        )
        lines += [
            line,
            with_typos,
            replace_word(line, size // 2, "other"),
            line.rpartition(" ")[0],
        ]
    unspaced = generate_text("unspaced", 15).replace(" ", "")
    texts = list(enumerate([*lines, unspaced, f"{unspaced[:40]}x{unspaced[40:]}"]))
    expected = brute_force_dedup(texts)
    assert sum(not text for text in expected.values()) > 15
    assert (
        collect_as_dict(dedup_lines(documents(spark, texts)), "doc_id", "text")
        == expected
    )


def test_handles_edge_case_rows(spark, as_if_huge):
    long_line = generate_text("long", 20_000)
    texts = [
        (1, "Hello, world!\n\n---\nhello   WORLD\nÉté"),
        (2, "---\n\nété.\r\nnew"),
        (3, None),
        (4, ""),
        (5, "new"),
    ]
    texts += [(6, "twice\nnew")] * 2 + [(None, "twice\nlast")]
    texts += [(7, long_line), (8, replace_word(long_line, 9, "x") + "\nend")]
    assert rows(dedup_lines(documents(spark, texts))) == sort_rows(
        [
            (1, 5, 1, "Hello, world!\n\n---\nÉté"),
            (2, 4, 1, "---\n\nnew"),
            (3, 0, 0, None),
            (4, 1, 0, ""),
            (5, 1, 1, ""),
            *[(6, 2, 1, "twice")] * 2,
            (None, 2, 1, "last"),
            (7, 1, 0, long_line),
            (8, 2, 1, "end"),
        ]
    )


def test_empty_input_preserves_columns(spark):
    docs_df = documents(spark, [])
    deduped_df = drop_repeated_lines(docs_df)
    assert (deduped_df.columns, deduped_df.count()) == (docs_df.columns, 0)


def test_band_keys_match_reference_minhash_for_any_line_length(spark):
    line_rows = [(size, size, generate_text(size, 30)[:size]) for size in range(1, 70)]
    lines_df = create_local_df(
        spark, line_rows, "node long, length int, wording string"
    )
    ngrams = [
        (node, f"  {text}  "[start : start + 7])
        for node, size, text in line_rows
        for start in range(size - 2)
    ]
    ngrams = create_local_df(spark, ngrams, "node long, gram string").withColumn(
        "band", F.explode(F.lit([0, 8, 16, 24]))
    )
    ngram_hash = F.hash(F.hash("gram"), "band").cast("long")
    minhashes = (
        F.min(
            (ngram_hash * (random.Random(n).getrandbits(31) | 1)).bitwiseAND(2**32 - 1)
        )
        for n in range(24)
    )
    buckets = F.array(*(F.xxhash64(*band) for band in batched(minhashes, 3))).alias(
        "buckets"
    )
    expected = rows(ngrams.groupBy("node", "band").agg(buckets), "node", "buckets")
    assert (
        rows(line_dedup._band_keys(lines_df, LineRule()), "node", "buckets") == expected
    )


def test_large_candidate_sets_are_verified_in_slices_without_losing_matches(
    spark, monkeypatch
):
    pair_counts = []
    original_fn = line_dedup._linked_groups

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_linked_groups", record_pair_count)
    rng = random.Random(4)
    words = generate_text("shuffled", 20).split()
    lines = [" ".join(rng.sample(words, 20)) for _ in range(20)]
    texts = list(enumerate([*lines, *(line.replace(" ", "", 5) for line in lines)]))
    expected = brute_force_dedup(texts)
    assert sum(not text for text in expected.values()) == 20
    assert (
        collect_as_dict(
            dedup_lines(documents(spark, texts), LineRule(least_slice_pairs=2000)),
            "doc_id",
            "text",
        )
        == expected
    )
    assert max(pair_counts) < 0.7 * sum(pair_counts)


def test_prefilters_keep_similar_pairs_and_reject_unrelated_pairs(spark, any_size):
    # Synthetic lines with the maximum allowed number of edits: evenly spaced, at the ends, or at random positions.
    rng, alphabet, similar_pairs = random.Random(5), "abcdefghij éя語𐐨", []
    for size in [*range(1, 45), 100, 333]:
        line, max_edits = "".join(rng.choices(alphabet, k=size)), size // 5
        variants = [
            "".join("x" if n % 5 == 4 else char for n, char in enumerate(line)),
            line + "x" * (size // 4),
        ]
        for trim in (max_edits // 2, max_edits):
            variants += [
                line[trim:] + "x" * (max_edits - trim),
                "x" * (max_edits - trim) + line[: size - trim],
            ]
        chars = list(line)
        for position in rng.sample(range(size), max_edits):
            chars[position] = rng.choice(["", "語", f"x{line[position]}"])
        similar_pairs += [
            pair
            for variant in [*variants, "".join(chars)]
            for pair in ([line, variant], [variant, line])
        ]
    assert all(
        5 * edit_distance(*pair) <= max(map(len, pair)) for pair in similar_pairs
    )
    pairs = similar_pairs + [
        ["".join(rng.choices(alphabet, k=size)) for _ in range(2)]
        for size in range(20, 2000, 100)
    ]
    prefilter = may_be_similar(F.col("value")[0], F.col("value")[1], 0.8)
    assert evaluate_expression(spark, prefilter, pairs, "array<string>") == [
        n < len(similar_pairs) for n in range(len(pairs))
    ]

    line_rows = [
        (2 * n + side, len(pair[side]), pair[side])
        for n, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    lines_df = create_local_df(
        spark, line_rows, "node long, length int, wording string"
    )
    pair_rows = [
        (*[2 * n, 2 * n + 1] * 2, *sorted(map(len, pair)))
        for n, pair in enumerate(pairs)
    ]
    candidates_df = create_local_df(
        spark,
        pair_rows,
        "a long, b long, of_a long, of_b long, min_length int, max_length int",
    )
    filtered_df = line_dedup._prefilter_pairs(candidates_df, lines_df, LineRule())
    assert rows(filtered_df, "a") == sort_rows(
        (2 * n,) for n in range(len(similar_pairs))
    )


def test_key_collisions_are_pruned_before_computing_edit_distance(spark, monkeypatch):
    pair_counts = []
    original_fn = line_dedup._verified

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", record_pair_count)
    # Lines with the same set of words share a fingerprint, regardless of word frequency.
    words = [char * 6 for char in "abcdefghij"]
    texts = list(enumerate(" ".join(words + [word] * 400) for word in words))
    assert collect_as_dict(
        dedup_lines(documents(spark, texts)), "doc_id", "text"
    ) == dict(texts)
    assert pair_counts == [0]


def test_large_corpus_prunes_false_positives_within_buckets(
    spark, as_if_huge, monkeypatch
):
    pair_counts = []
    original_fn = line_dedup._linked_groups

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_linked_groups", record_pair_count)
    # These synthetic lines share LSH bands: their common prefix is short but supplies most of their distinct n-grams.
    prefix = generate_text("opening", 10).replace(" ", "")
    lines = [prefix + f" {char} {char * 2} {char * 3}" * 100 for char in "abcdefghij"]
    texts = list(enumerate([*lines, replace_word(lines[1], 15, "b")]))
    assert collect_as_dict(
        dedup_lines(documents(spark, texts)), "doc_id", "text"
    ) == brute_force_dedup(texts)
    assert pair_counts == [0]


def test_cross_component_pairs_are_emitted_once_across_keys_tiles_and_slices(
    spark, as_if_huge
):
    # Every other node is in the sample used to detect skewed buckets. The first twelve lines form one component.
    line = generate_text("crowd", 16)
    nodes = range(0, 24 * 32, 32)
    components = {node: 0 if n < 12 else node for n, node in enumerate(nodes)}
    fingerprints = [0 if n % 3 else random.Random(n).getrandbits(63) for n in range(24)]
    texts = [replace_word(line, n % 16, generate_text(n, 1)) for n in range(24)]
    lines = zip(nodes, map(len, texts), fingerprints, texts, strict=True)
    lines = create_local_df(
        spark, list(lines), "node long, length int, fingerprint long, wording string"
    )
    memberships = [
        (node, len(text), [7, 8], components[node])
        for node, text in zip(nodes, texts, strict=True)
    ]
    memberships = create_local_df(
        spark, memberships, "node long, length int, buckets array<long>, component long"
    )
    pairs_df = line_dedup._cross_component_pairs(
        memberships, lines, LineRule(tile_members=150, least_slice_pairs=300)
    )
    assert rows(pairs_df, "a", "b") == sort_rows(
        (a, b) for a, b in combinations(nodes, 2) if components[a] != components[b]
    )


def test_only_dedup_decisions_remain_in_scratch_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    with scratch.scratch_scope(spark):
        deduped_df = dedup_lines(
            documents(spark, [(1, "same line"), (2, "same line\nother")])
        )
        assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 1
        assert collect_as_dict(deduped_df, "doc_id", "text") == {
            1: "same line",
            2: "other",
        }


def test_prefilter_accounts_for_ngram_shifts_without_false_negatives(spark):
    # Synthetic lines with the maximum allowed edits: deletions towards one end, other edits towards the other.
    rng = random.Random(6)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    similar_pairs = []
    for _ in range(1500):
        line = "".join(rng.choices(alphabet, k=rng.randint(1, 80)))
        chars = list(line)
        num_deletions = rng.randint(0, len(line) // 5)
        for n, position in enumerate(
            sorted(
                rng.sample(range(len(line)), len(line) // 5), reverse=rng.random() < 0.5
            )
        ):
            chars[position] = (
                "" if n < num_deletions else rng.choice(["é", f"é{line[position]}"])
            )
        similar_pairs.append(rng.sample([line, "".join(chars)], 2))
    line = "".join(rng.choices(alphabet, k=100))
    shifted_pair = [line, f"{'é' * 10}{line[:36]}{'é' * 54}"]
    assert 5 * edit_distance(*shifted_pair) > 100
    prefilter = may_be_similar(F.col("value")[0], F.col("value")[1], 0.8)
    assert evaluate_expression(
        spark, prefilter, [*similar_pairs, shifted_pair], "array<string>"
    ) == [True] * len(similar_pairs) + [False]


def test_lines_are_assigned_only_to_buckets_with_multiple_components(spark, as_if_huge):
    # Lines 0 and 1 share one blocking key. Lines 2 and 3 share every key but are already in the same component.
    rule = LineRule()
    line = generate_text("seated", 8)
    fingerprints = [
        0,
        2**63 - 1 - rule.key_masks()[0],
        *(random.Random(n).getrandbits(63) for n in (2, 2, 4, 5)),
    ]
    lines = [
        (node, len(line), fingerprint, line)
        for node, fingerprint in enumerate(fingerprints)
    ]
    lines = create_local_df(
        spark, lines, "node long, length int, fingerprint long, wording string"
    )
    memberships = create_local_df(
        spark,
        [(2, [7], 2), (3, [7], 2)],
        "node long, buckets array<long>, component long",
    )
    candidates_df = line_dedup._prepare_candidate_lines(memberships, lines, rule)
    assert collect_as_dict(
        candidates_df.withColumn("seats", F.size("seats")), "node", "seats"
    ) == {0: 1, 1: 1}


def test_large_component_joins_other_bucket_members_without_self_join(
    spark, monkeypatch
):
    tiles_by_side = {}
    original_fn = line_dedup._in_tiles

    def record_tiles(members, side):
        tiles_by_side[side] = original_fn(members, side)
        return tiles_by_side[side]

    monkeypatch.setattr(line_dedup, "_in_tiles", record_tiles)
    line = generate_text("family", 8)
    components = {node: 5 if node > 2 else node for node in range(303)}
    lines = [
        (node, len(line), random.Random(node).getrandbits(63), line)
        for node in components
    ]
    lines = create_local_df(
        spark, lines, "node long, length int, fingerprint long, wording string"
    )
    memberships = [
        (node, len(line), [7], component) for node, component in components.items()
    ]
    memberships = create_local_df(
        spark, memberships, "node long, length int, buckets array<long>, component long"
    )
    pairs_df = line_dedup._cross_component_pairs(
        memberships, lines, LineRule(tile_members=2)
    )
    assert rows(pairs_df, "a", "b") == sort_rows(
        (a, b) for a, b in combinations(components, 2) if components[a] != components[b]
    )

    tiles = list(tiles_by_side.values())
    joined_df = (
        tiles[0]
        .alias("a")
        .join(tiles[-1].alias("b"), ["bucket", "tile_row", "tile_column"])
    )
    assert joined_df.count() <= 3 * len(components)


def test_verification_uses_all_shuffle_partitions_for_small_inputs(
    spark, as_if_huge, monkeypatch
):
    partition_counts = []
    original_fn = line_dedup._passing

    def record_partition_count(*args):
        result_df = original_fn(*args)
        partition_counts.append(result_df.rdd.getNumPartitions())
        return result_df

    monkeypatch.setattr(line_dedup, "_passing", record_partition_count)
    texts = [
        replace_word(generate_text(node // 2, 20), node % 2, "other")
        for node in range(40)
    ]
    lines = [(node, len(text), text) for node, text in enumerate(texts)]
    lines = create_local_df(spark, lines, "node long, length int, wording string")
    edges = [(node, node + 1) for node in range(0, 40, 2)]
    pairs_df = create_local_df(
        spark,
        [pair * 2 for pair in [*edges, (0, 2)]],
        "a long, b long, of_a long, of_b long",
    )
    assert rows(line_dedup._verified(pairs_df, lines, LineRule())) == sort_rows(edges)
    assert max(partition_counts) == int(spark.conf.get("spark.sql.shuffle.partitions"))

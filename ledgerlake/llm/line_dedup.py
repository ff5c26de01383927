"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

Each line is normalised to its lower-case words. Lines that share any of three kinds of blocking key are candidates:

- SimHash blocks over the words. By the pigeonhole principle, all lines within a given Hamming distance share one.
- Bands of independent MinHashes over character n-grams, which tolerate typos and edits that flip many SimHash bits.
- Deletion variants of a short line, up to its maximum edit distance. Similar short lines always share one.

Candidates with a high edit similarity become edges, and each connected component keeps only its first occurrence.

A bucket is never expanded into all its pairs. Its lines are first compared with one pivot, which clusters most
near-duplicates. Only pairs that are still in different components are compared next, so no match is lost.

Unrelated lines can collide on a key. A lower bound on edit distance prunes nearly all of those pairs, with no false
negatives. In a large corpus, each line's characters are shuffled to the buckets it shares with another component, and
the bound is applied in the join. Shuffle size is therefore bounded by the number of keys, but the time spent on the
bound is still quadratic in corpus size.

Keys and buckets take several times the space of the text, so they are processed sequentially in slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, pairwise
from math import ceil, inf
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_of
from ledgerlake.llm.common.components import connected_components, apply_merges
from ledgerlake.llm.common.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    join_decisions,
)
from ledgerlake.llm.common.footprint import low_footprint_settings
from ledgerlake.llm.common.tiles import TILE_COLUMNS, TILE_SIZE
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.reshape import union_batches
from ledgerlake.session import overridden
from ledgerlake.sources.scratch import materialize, materialize_step
from ledgerlake.sources.sizing import fits_broadcast

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# A fingerprint excludes the sign bit. Its 63 bits are counted in nine sums, each packing seven 9-bit counters.
BITS, COUNTER_BITS = 63, 9
# SimHash votes summed in one expression, which is much cheaper than aggregating one row per vote.
VOTES_PER_ROW = 16
# Shorter n-grams or narrower bands cause far more collisions between unrelated lines in the same language.
GRAM_LENGTH, BAND_HASHES = 7, 3
# MinHash bands aggregated per row; a much wider aggregate is slow.
BANDS_PER_ROW = 8
# N-grams compared in one expression, which is much cheaper than aggregating one row per n-gram.
GRAMS_PER_ROW = 16
# For a large corpus: the number of line slices used to generate keys, and of bucket slices used to join them.
LINE_SLICES, BUCKET_SLICES = 2, 4
# Target size of a candidate slice, in pairs per corpus line: for id-only pairs, and for pairs joined to their text.
BARE_PAIRS_PER_LINE = 3
WORDED_PAIRS_PER_LINE = 0.5
# Target size of a bucket slice, in members (with their character bytes) per corpus line.
MEMBERS_PER_LINE = 1
# Minimum target size of a slice, in pairs or members.
MIN_SLICE_PAIRS = 250_000
# A line is compared with its pivot if their fingerprints are within PIVOT_BITS, or their bucket has more than
# PIVOT_MEMBERS lines. Other lines are compared with it later, along with the rest of the bucket.
PIVOT_BITS, PIVOT_MEMBERS = 12, 50
# Below this length, the fast check costs too much relative to the full edit distance to run on unlikely pairs.
LONG_LINE_LENGTH = 1_000
# Initial search window, in words, for realigning two lines after an edit.
LOOKAHEAD_WORDS = 4
# Lines within this Hamming distance rarely collide by chance, so the bucket join skips the lower bounds for them.
RELATED_BITS = 8
# The lower bounds count missing n-grams of this size. Too few longer ones fit in a line; shorter ones rarely miss.
BOUND_GRAM_SIZE = 4
# Lower-bound n-grams checked in one expression, which is much cheaper than aggregating one row per n-gram.
BOUND_GRAMS_PER_ROW = 8
# Above this length nearly every n-gram matches by chance, so the lower bound is not worth computing.
BOUND_LENGTH = 10_000
# Bucket sizes are estimated by sampling one line in this many. This affects work distribution, never the result.
SIZE_ESTIMATE_STEP = 64

CONTENT_COLUMNS = ["line_hash", "fingerprint", "length"]
GRID_COLUMNS = ["height", "width"]
NODE_COLUMNS = ["node", "length"]
PAIR_COLUMNS = ["a", "b", "of_a", "of_b"]
POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]


@dataclass(frozen=True)
class LineRule:
    """Criteria for matching two lines as near-duplicates.

    The lines must share a blocking key and have an edit similarity (1 - distance / longer length) of at least
    ``min_similarity``. Similar lines are guaranteed to share a key if neither is longer than ``short_length``, or if
    their fingerprints are within ``radius`` bits and so agree on ``key_blocks`` of ``radius + key_blocks`` blocks.
    Otherwise, each of the ``bands`` matches with probability J^3, where J is the Jaccard similarity of their n-grams.
    """

    radius: int = 4
    key_blocks: int = 2
    bands: int = 32
    short_length: int = 19
    min_similarity: float = 0.8
    tile_members: int = TILE_SIZE
    least_slice_pairs: int = MIN_SLICE_PAIRS

    def key_masks(self) -> list[int]:
        """Return a fingerprint bitmask for each combination of ``key_blocks`` blocks."""
        count = self.radius + self.key_blocks
        blocks = [
            2**end - 2**start
            for start, end in pairwise(
                BITS * block // count for block in range(count + 1)
            )
        ]
        return [sum(chosen) for chosen in combinations(blocks, self.key_blocks)]


class _AlignedPair(NamedTuple):
    longer: Column
    shorter: Column
    allowed: Column


def dedup_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text`` for each row.

    Lines are split on line feeds. Each cluster keeps its first line verbatim, ordered by ``doc_id`` (nulls last) and
    then by position. Lines without a letter or digit are always kept. A null text stays null and has no lines, and a
    text that loses all its lines becomes empty. Lines are compared in full, whatever their length. Duplicate rows
    count as one document and get the same result. Other columns are ignored, and an empty input returns no rows.
    """
    deduplicated = _with_deduplicated_text(docs.select("doc_id", "text"), rule)
    counts = {"n_lines": F.array_size("lines"), "n_removed": F.array_size("removed")}
    with_counts = deduplicated.withColumns(
        {
            name: F.coalesce(count, F.lit(0)).cast("long")
            for name, count in counts.items()
        }
    )
    return with_counts.select("row.doc_id", *counts, "text")


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Deduplicate ``text`` as ``dedup_lines`` does, preserving all rows and columns."""
    return (
        _with_deduplicated_text(docs, rule)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def tokenize_line(line: Column) -> Column:
    """Split a line into lower-case tokens of letters and digits."""
    return F.regexp_extract_all(F.lower(line), F.lit(WORD_PATTERN), 0)


def compute_simhashes(df: DataFrame) -> DataFrame:
    """Reduce each row's ``votes`` to a SimHash ``fingerprint``, setting each bit that is set in over half of them.

    Each sum counts seven bit positions at once using counters packed into one integer, and an offset makes a majority
    carry into the counter's top bit. Vote arrays that would overflow a counter are first reduced to one vote, bit by bit.
    """
    votes, top_bit = F.col("votes"), COUNTER_BITS - 1
    low_bits_mask = sum(1 << bit for bit in range(0, BITS, COUNTER_BITS))
    vote_columns = {
        f"vote_{n}": F.coalesce(F.get(votes, F.col("first_vote") + n), F.lit(0))
        for n in range(VOTES_PER_ROW)
    }

    def append_majority_bit(bits: Column, bit: Column) -> Column:
        set_count = F.size(F.filter(votes, lambda vote: F.getbit(vote, bit) == 1))
        return bits * 2 + (2 * set_count > F.size(votes)).cast("long")

    def compute_majority_bits(shift: int) -> Column:
        offset = (2**top_bit - 1 - F.shiftright("turnout", 1)) * low_bits_mask
        counts = (
            F.sum(
                sum(
                    F.shiftright(vote, shift).bitwiseAND(low_bits_mask)
                    for vote in vote_columns
                )
            )
            + offset
        )
        return F.shiftleft(
            F.shiftright(counts, top_bit).bitwiseAND(low_bits_mask), shift
        )

    bitwise_majority = F.aggregate(
        F.sequence(F.lit(BITS - 1), F.lit(0)),
        F.lit(0).cast("long"),
        append_majority_bit,
    )
    bounded_votes = F.when(F.size(votes) < 2**COUNTER_BITS, votes).otherwise(
        F.array(bitwise_majority)
    )
    # Give duplicate rows distinct ids, since their combined votes could overflow a counter.
    with_ids = df.withColumns(
        {"votes": bounded_votes, "ballot": F.monotonically_increasing_id()}
    )
    with_ids = with_ids.withColumn("turnout", F.size(votes))
    vote_chunks = with_ids.withColumn(
        "first_vote", F.explode(F.sequence(F.lit(0), "turnout", F.lit(VOTES_PER_ROW)))
    )
    grouped = vote_chunks.withColumns(vote_columns).groupBy(
        *with_ids.drop("votes").columns
    )
    return grouped.agg(
        sum(map(compute_majority_bits, range(COUNTER_BITS))).alias("fingerprint")
    ).drop("ballot", "turnout")


def are_similar(first: Column, second: Column, min_similarity: float) -> Column:
    """Check whether the edit similarity of two normalised lines meets the threshold. Runs in quadratic time."""
    max_edits = _allowed_edits(F.length(first), F.length(second), min_similarity)
    return F.call_function("levenshtein", first, second, max_edits) >= 0


def are_plainly_similar(first: Column, second: Column, min_similarity: float) -> Column:
    """Run a fast similarity check that accepts most similar lines and has no false positives.

    Greedily aligns the words of the first line with the second and counts each gap between matches as fully replaced.
    That is a valid edit sequence, so its cost is an upper bound on the edit distance. A gap ends at a word bigram found
    in both lines. The search window grows with the gap, so it gets past a long insertion without jumping to the next
    repetition in repetitive text. The scan stops advancing once the edit budget is exceeded.
    """

    def estimate_edits(lines: Column) -> Column:
        def make_state(cursor: Column, gap: Column, edits: Column) -> Column:
            return F.struct(
                cursor.alias("cursor"), gap.alias("gap"), edits.alias("retyped")
            )

        def count_chars(start: Column, num_words: Column) -> Column:
            return (
                F.length(F.array_join(F.slice(lines.theirs, start + 1, num_words), ""))
                + num_words
            )

        def step(state: Column, index: Column) -> Column:
            word = F.get(lines.ours, index)
            next_word = F.get(lines.ours, index + 1)
            lookahead = F.slice(
                lines.theirs, state.cursor + 1, LOOKAHEAD_WORDS + state.gap
            )
            skipped = F.array_position(lookahead, word).cast("int") - 1
            is_realigned = (skipped > 0) & (
                F.get(lines.theirs, state.cursor + skipped + 1) == next_word
            )
            edits = state.retyped + F.greatest(
                state.gap, count_chars(state.cursor, skipped)
            )
            return (
                F.when(state.retyped + state.gap > lines.allowed, state)
                .when(
                    F.get(lines.theirs, state.cursor) == word,
                    make_state(state.cursor + 1, zero, state.retyped + state.gap),
                )
                .when(is_realigned, make_state(state.cursor + skipped + 1, zero, edits))
                .otherwise(
                    make_state(
                        state.cursor, state.gap + F.length(word) + 1, state.retyped
                    )
                )
            )

        def finish(state: Column) -> Column:
            return state.retyped + F.greatest(
                state.gap,
                count_chars(state.cursor, F.size(lines.theirs) - state.cursor),
            )

        return F.aggregate(
            F.sequence(zero, F.size(lines.ours) - 1),
            make_state(zero, zero, zero),
            step,
            finish,
        )

    zero = F.lit(0)
    max_edits = _allowed_edits(F.length(first), F.length(second), min_similarity)
    tokenized = F.struct(
        F.split(first, " ").alias("ours"),
        F.split(second, " ").alias("theirs"),
        max_edits.alias("allowed"),
    )
    # Wrap in a single-element array so the lines are split once rather than at every step.
    return F.transform(F.array(tokenized), estimate_edits)[0] <= max_edits


def may_be_similar(first: Column, second: Column, min_similarity: float) -> Column:
    """Run a fast similarity prefilter with no false negatives and few false positives.

    Each n-gram of the longer line that is missing from the shorter contains an edit, and non-overlapping n-grams
    contain distinct edits. Any count of such n-grams is therefore a lower bound on the edit distance.
    """
    return _apply_predicate(
        partial(_within_bounds, min_similarity=min_similarity),
        _char_bytes(first),
        _char_bytes(second),
    )


def _apply_predicate(test: Callable[..., Column], *values: Column) -> Column:
    """Apply a predicate to the values, wrapping each in a single-element array so it is evaluated only once."""
    if not values:
        return test()
    return F.exists(
        F.array(values[0]),
        lambda value: _apply_predicate(partial(test, value), *values[1:]),
    )


def _within_bounds(first: Column, second: Column, min_similarity: float) -> Column:
    """Evaluate ``may_be_similar`` on character bytes. The rough bound is cheaper, but weak on long lines."""

    def check_bounds(*values: Column) -> Column:
        lines = _AlignedPair(*values)
        length_diff = F.abs(F.length(first) - F.length(second))
        needs_tight_bound = (
            F.length(lines.longer) >= LONG_LINE_LENGTH
        ) | _within_rough_bound(lines)
        return needs_tight_bound & _within_tight_bound(lines, length_diff)

    return (F.length(first) > BOUND_LENGTH) | _apply_predicate(
        check_bounds, *_align_lines(first, second, min_similarity)
    )


def _within_rough_bound(lines: _AlignedPair) -> Column:
    """Check the lower bound given by splitting the longer line into consecutive, non-overlapping n-grams."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(lines.longer), F.lit(1)), F.lit(BOUND_GRAM_SIZE)
    )
    return (
        F.size(F.filter(starts, lambda start: _is_gram_missing(lines, start)))
        <= lines.allowed
    )


def _within_tight_bound(lines: _AlignedPair, length_diff: Column) -> Column:
    """Check the lower bound given by scanning the longer line by character and skipping past each missing n-gram.

    Given more n-grams than edits, one n-gram is intact and preceded by exactly as many edits as n-grams (Li et al.,
    2011). Each n-gram is therefore searched for only at offsets that those edits could cause and the rest could undo.
    """

    def scan(start_offset: Column, end_offset: Column) -> Column:
        def step(edits: Column, index: Column) -> Column:
            start = index + edits * (BOUND_GRAM_SIZE - 1)
            low = F.greatest(start_offset - edits, end_offset - lines.allowed + edits)
            high = F.least(start_offset + edits, end_offset + lines.allowed - edits)
            search_window = F.substring(
                lines.shorter, start + low, high - low + BOUND_GRAM_SIZE
            )
            found = F.contains(
                search_window, F.substring(lines.longer, start, BOUND_GRAM_SIZE)
            )
            return F.when((edits > lines.allowed) | found, edits).otherwise(edits + 1)

        # Stop where an n-gram would run past the end of the line if all allowed edits were found.
        num_steps = F.greatest(
            F.length(lines.longer) - (lines.allowed + 1) * (BOUND_GRAM_SIZE - 1),
            F.lit(1),
        )
        return (
            F.aggregate(F.sequence(F.lit(1), num_steps), F.lit(0), step)
            <= lines.allowed
        )

    # The shorter line is offset by the padding at its start, and by the padding minus the length difference at its end.
    padding = F.shiftright(lines.allowed + length_diff, 1)
    return _apply_predicate(scan, padding, padding - length_diff)


def _char_bytes(text: Column) -> Column:
    """Encode each character as the last byte of its UTF-8 form, so any position can be accessed without a scan."""
    last_bytes = F.regexp_replace(
        F.decode(text.cast("binary"), "ISO-8859-1"), r"[\x80-\xff](?=[\x80-\xbf])", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text.cast("binary")).otherwise(
        F.encode(last_bytes, "ISO-8859-1")
    )


def _align_lines(first: Column, second: Column, min_similarity: float) -> _AlignedPair:
    """Return the character bytes of the ``longer`` and ``shorter`` line, with their ``allowed`` edits.

    The shorter line is left-padded by the maximum number of deletions. Each deletion beyond the length difference also
    requires an insertion.
    """
    length_diff = F.length(first) - F.length(second)
    max_edits = _allowed_edits(F.length(first), F.length(second), min_similarity)
    padding = F.repeat(
        F.lit("\n"), F.shiftright(max_edits + F.abs(length_diff), 1)
    ).cast("binary")
    longer = F.when(length_diff >= 0, first).otherwise(second)
    shorter = F.when(length_diff >= 0, second).otherwise(first)
    return _AlignedPair(longer, F.concat(padding, shorter), max_edits)


def _is_gram_missing(
    lines: _AlignedPair, start: Column, size: Column | int = BOUND_GRAM_SIZE
) -> Column:
    """Check whether an n-gram of the longer line is missing from the shorter at every offset the edit budget allows."""
    search_window = F.substring(lines.shorter, start, lines.allowed + size)
    return ~F.contains(search_window, F.substring(lines.longer, start, size))


def _allowed_edits(
    first_length: Column, second_length: Column, min_similarity: float
) -> Column:
    """Return the maximum edit distance. The epsilon stops floating-point error from rounding a whole number down."""
    return (F.greatest(first_length, second_length) * (1 - min_similarity) + 1e-6).cast(
        "int"
    )


def _with_deduplicated_text(docs: DataFrame, rule: LineRule) -> DataFrame:
    with low_footprint_settings(docs.sparkSession):
        removed = materialize_step(
            docs.sparkSession,
            partial(_find_duplicate_lines, docs.select("doc_id", "text"), rule),
        )
        marked = join_decisions(docs, removed, "left")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    retained_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(retained_text)
    return marked.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "text", text
    )


def _find_duplicate_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return the ``removed`` line numbers for each document that has lines to drop."""
    occurrences = materialize(_fingerprint_lines(docs))
    distinct = occurrences.groupBy(*CONTENT_COLUMNS).agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )
    lines = materialize(
        distinct.withColumn("node", F.xxhash64(F.monotonically_increasing_id()))
    )

    with_text = materialize_step(
        docs.sparkSession, partial(_with_normalised_text, lines, docs)
    )
    components = materialize_step(
        docs.sparkSession, partial(_cluster_lines, with_text, rule)
    )
    clustered = materialize(lines.join(components, "node"))
    first_occurrences = clustered.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    near_matches = lookup_join(clustered, first_occurrences, ["component"]).select(
        *CONTENT_COLUMNS, "keeper"
    )
    exact_matches = lines.filter("copies > 1").select(
        *CONTENT_COLUMNS, F.col("first").alias("keeper")
    )
    canonical = (
        near_matches.unionByName(exact_matches)
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.min("keeper").alias("keeper"))
    )

    duplicates = lookup_join(occurrences, canonical, CONTENT_COLUMNS, "inner").filter(
        F.struct(*POSITION_COLUMNS) != F.col("keeper")
    )
    return duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("line_no").alias("removed")
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(*doc_key_columns(), "text")
    lines = keyed_docs.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.withColumn("words", tokenize_line(F.col("line"))).withColumn(
        "wording", F.concat_ws(" ", "words")
    )
    hashed = tokenized.withColumns(
        {"line_hash": F.xxhash64("wording"), "length": F.length("wording")}
    )
    # Count each word once, or frequent words would make all fingerprints in a language similar.
    word_hashes = F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))
    return compute_simhashes(
        hashed.select(
            *POSITION_COLUMNS, "line_hash", "length", word_hashes.alias("votes")
        )
    ).filter("length > 0")


def _slice_by_hash(df: DataFrame, count: int, *by: str) -> Iterator[DataFrame]:
    """Split rows into ``count`` slices. The hash differs from the shuffle hash, so each slice still uses all reducers."""
    return (
        df.filter(F.pmod(F.xxhash64(*by), F.lit(count)) == index)
        for index in range(count)
    )


def _slice_count(
    pairs: DataFrame,
    lines: DataFrame,
    rule: LineRule,
    per_line: float = WORDED_PAIRS_PER_LINE,
) -> int:
    """Return the number of slices needed for slice size to scale with the line count rather than the pair count."""
    count = pairs.count()
    return (
        1
        if count <= rule.least_slice_pairs
        else ceil(count / max(lines.count() * per_line, rule.least_slice_pairs))
    )


def _slice_by_length(pairs: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split pairs into up to ``count`` even slices by ``max_length``, breaking ties with a fractional hash."""
    position = F.col("max_length") + F.hash("of_a", "of_b") / 2**32
    probabilities = [index / count for index in range(1, count)]
    boundaries = (
        pairs.select(position.alias("position")).approxQuantile(
            "position", probabilities, 0.05 / count
        )
        if probabilities
        else []
    )
    return (
        pairs.filter((position > low) & (position <= high))
        for low, high in pairwise(sorted({-inf, *boundaries, inf}))
    )


def _assign_buckets(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return each line's MinHash band and deletion ``buckets``, spread over a few rows."""
    slices = _slice_by_hash(lines, 1 if fits_broadcast(lines) else LINE_SLICES, "node")
    return union_batches(
        materialize(
            _band_keys(line_slice, rule).unionByName(_deletion_keys(line_slice, rule))
        )
        for line_slice in slices
    )


def _block_key(fingerprint: str, mask: int) -> Column:
    return F.xxhash64(F.lit(mask), F.col(fingerprint).bitwiseAND(mask))


def _band_keys(lines: DataFrame, rule: LineRule) -> DataFrame:
    # Pad so that the first and last characters appear in more than one n-gram.
    padded = F.concat(F.lit("  "), "wording", F.lit("  "))
    chunk_pattern = f"(?s)(?=(.{{{GRAM_LENGTH},{GRAM_LENGTH + GRAMS_PER_ROW - 1}}})).{{1,{GRAMS_PER_ROW}}}"
    chunk = F.explode(F.regexp_extract_all(padded, F.lit(chunk_pattern), 1))
    # Repartition first to shuffle each line's text, which is usually smaller than its MinHash signature.
    chunks = lines.repartition("node").select(*NODE_COLUMNS, chunk.alias("piece"))
    chunks = chunks.withColumn("last_start", F.length("piece") - (GRAM_LENGTH - 1))
    # Bytes hash to the same value as their text and can be sliced without a scan.
    is_ascii = F.octet_length("piece") - (GRAM_LENGTH - 1) == F.col("last_start")
    chunks = chunks.withColumns(
        {"is_ascii": is_ascii, "bytes": F.col("piece").cast("binary")}
    )

    def hash_gram(start: Column) -> Column:
        bytes_hash, text_hash = (
            F.hash(F.substring(source, start, GRAM_LENGTH))
            for source in ("bytes", "piece")
        )
        return F.when(F.col("is_ascii"), bytes_hash).otherwise(text_hash)

    # A short chunk repeats its last n-gram, which does not affect any MinHash.
    grams = {
        f"gram_{n}": hash_gram(F.least(F.lit(n + 1), "last_start"))
        for n in range(GRAMS_PER_ROW)
    }
    first_bands = F.lit(list(range(0, rule.bands, BANDS_PER_ROW))).cast("array<int>")
    # Emit the n-grams from a generator so they are computed once rather than for each row of bands.
    hashed = chunks.select(
        *NODE_COLUMNS,
        F.inline(
            F.array(F.struct(*(gram.alias(name) for name, gram in grams.items())))
        ),
    )
    hashed = hashed.withColumn("first_band", F.explode(first_bands))
    # An odd multiplier permutes the 32-bit hashes. It preserves the sign-bit flip, so products compare as unsigned.
    hashed = hashed.withColumns(
        {name: F.hash(name, "first_band").bitwiseXOR(-(2**31)) for name in grams}
    )
    multipliers = [
        Random(seed).getrandbits(31) | 1 for seed in range(BANDS_PER_ROW * BAND_HASHES)
    ]
    permuted = (
        ", ".join(f"{name} * {multiplier}" for name in grams)
        for multiplier in multipliers
    )
    minhashes = (F.expr(f"min(least({hashes})) + {2**31}") for hashes in permuted)
    keys = (F.xxhash64(*band) for band in batched(minhashes, BAND_HASHES))
    buckets = F.slice(F.array(*keys), 1, rule.bands - F.col("first_band"))
    # The products intentionally wrap around, so build the plan without ANSI overflow checks.
    with overridden(lines.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return (
            hashed.groupBy(*NODE_COLUMNS, "first_band")
            .agg(buckets.alias("buckets"))
            .drop("first_band")
        )


def _deletion_keys(lines: DataFrame, rule: LineRule) -> DataFrame:
    def generate_deletions(variant: Column) -> Column:
        """Return all single-character deletions. The position past the end yields the unchanged variant."""
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(variants, generate_deletions)))

    edits = F.array_repeat(
        F.lit(0), _allowed_edits(F.col("length"), F.col("length"), rule.min_similarity)
    )
    variants = F.aggregate(edits, F.array("wording"), expand_variants)
    keys = F.transform(variants, lambda variant: F.xxhash64(variant))
    return lines.filter(F.col("length") <= rule.short_length).select(
        *NODE_COLUMNS, keys.alias("buckets")
    )


def _explode_buckets(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``buckets`` into one row per bucket, keeping ``NODE_COLUMNS`` and any extra columns."""
    return df.select(
        *NODE_COLUMNS, *extra_columns, F.explode("buckets").alias("bucket")
    )


def _is_length_compatible_pair(first: str, second: str, rule: LineRule) -> Column:
    """Check that two aliases refer to different lines whose length difference is within the edit budget."""
    first_length = F.col(f"{first}.length")
    second_length = F.col(f"{second}.length")
    is_distinct = F.col(f"{first}.node") != F.col(f"{second}.node")
    return is_distinct & (
        F.abs(first_length - second_length)
        <= _allowed_edits(first_length, second_length, rule.min_similarity)
    )


def _materialize_compacted(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a small table. With one file per reducer, footers alone could prevent a broadcast."""
    return materialize(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def _nodes_with_candidates(bucketed: DataFrame, rule: LineRule) -> DataFrame:
    """Return each ``node`` with the ``buckets`` in which it may have a candidate, dropping nodes that have none.

    The semi-join stops at a line's first candidate. Members of skewed buckets bypass it and are all kept.
    """
    sampled = _explode_buckets(
        bucketed.filter(F.pmod("node", F.lit(SIZE_ESTIMATE_STEP)) == 0)
    )
    skewed_buckets = (
        sampled.groupBy("bucket")
        .count()
        .filter(F.col("count") * SIZE_ESTIMATE_STEP > rule.tile_members)
    )
    skewed_buckets = _materialize_compacted(skewed_buckets)
    is_candidate = (
        F.col("ours.bucket") == F.col("theirs.bucket")
    ) & _is_length_compatible_pair("ours", "theirs", rule)

    def find_matched_members(members: DataFrame) -> DataFrame:
        unskewed = lookup_join(members, skewed_buckets, ["bucket"], "left_anti")
        matched = unskewed.alias("ours").join(
            unskewed.alias("theirs").hint("merge"), is_candidate, "left_semi"
        )
        return materialize(matched.select("node", "bucket"))

    slices = _slice_by_hash(
        _explode_buckets(bucketed),
        1 if fits_broadcast(bucketed) else BUCKET_SLICES,
        "bucket",
    )
    skewed_members = lookup_join(
        _explode_buckets(bucketed), skewed_buckets, ["bucket"], "left_semi"
    ).select("node", "bucket")
    candidates = union_batches([skewed_members, *map(find_matched_members, slices)])
    return candidates.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))


def _with_normalised_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each line's ``NODE_COLUMNS``, ``fingerprint`` and normalised text (``wording``) from its first occurrence."""
    lines_by_doc = lines.groupBy(
        *(F.col("first")[name].alias(name) for name in DOC_KEY_COLUMNS)
    )
    source_docs = join_decisions(
        docs,
        lines_by_doc.agg(F.collect_list(F.struct(*lines.columns)).alias("wanted")),
        "inner",
    )
    exploded = source_docs.select(
        F.split("row.text", "\n").alias("lines"), "wanted"
    ).select("lines", F.inline("wanted"))
    normalised_text = F.concat_ws(
        " ", tokenize_line(F.get("lines", F.col("first.line_no")))
    )
    return exploded.select(
        *NODE_COLUMNS, "fingerprint", normalised_text.alias("wording")
    )


def _cluster_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Assign a ``component`` to each ``node`` that may have a near-duplicate."""
    spark = lines.sparkSession
    stars = materialize_step(spark, partial(_cluster_by_pivots, lines, rule))
    pairs = materialize_step(spark, partial(_cross_component_pairs, stars, lines, rule))
    slices = _slice_by_length(
        pairs, _slice_count(pairs, lines, rule, BARE_PAIRS_PER_LINE)
    )
    component_edges = union_batches(
        materialize_step(spark, partial(_linked_groups, pair_slice, lines, rule))
        for pair_slice in slices
    )
    merges = materialize(
        connected_components(component_edges.toDF("a", "b")).select("node", "component")
    )
    # Lines that share only SimHash blocks are not in any pivot cluster.
    return (
        apply_merges(stars.select("node", "component"), merges)
        .unionByName(merges)
        .distinct()
    )


def _cluster_by_pivots(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return lines that share band or deletion keys, with those ``buckets`` and a ``component`` from pivot matches."""
    spark = lines.sparkSession
    nodes = lines.drop("wording")
    candidates = materialize_step(
        spark,
        lambda: nodes.join(
            _nodes_with_candidates(_assign_buckets(lines, rule), rule), "node"
        ),
    )
    members = _explode_buckets(candidates, "fingerprint")
    pivot = F.struct(*[F.min_by(name, "node").alias(name) for name in nodes.columns])
    pivots = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("count")
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("pivot.fingerprint"))
    )
    should_compare = (hamming_distance <= PIVOT_BITS) | (F.col("count") > PIVOT_MEMBERS)
    pivot_pairs = lookup_join(members, pivots.filter("count > 1"), ["bucket"], "inner")
    pivot_pairs = pivot_pairs.alias("line").filter(
        should_compare & _is_length_compatible_pair("line", "pivot", rule)
    )
    pivot_pairs = materialize(
        pivot_pairs.select("pivot.node", "node").toDF("a", "b").distinct()
    )
    slices = _slice_by_hash(
        pivot_pairs, _slice_count(pivot_pairs, lines, rule), "a", "b"
    )
    edges = union_batches(
        materialize(_passing(pair_slice, are_plainly_similar, lines, rule))
        for pair_slice in slices
    )

    clustered = candidates.drop("fingerprint").join(
        connected_components(edges), "node", "left"
    )
    return clustered.withColumn("component", F.coalesce("component", "node"))


def _should_prefilter(
    a: Column, b: Column, component_a: Column, component_b: Column
) -> Column:
    """Check whether either line is its component's representative, as every singleton is.

    This covers nearly all chance collisions, but not the many pairs between two large clusters, which a single
    comparison may resolve.
    """
    return (a == component_a) | (b == component_b)


def _linked_groups(pairs: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return the components ``of_a`` and ``of_b`` linked by a similar pair. Pairs of a large corpus arrive prefiltered."""
    spark = lines.sparkSession
    pairs = materialize(pairs.distinct())
    if fits_broadcast(lines):
        needs_prefilter = _should_prefilter(*map(F.col, PAIR_COLUMNS)) & (
            F.col("max_length") <= BOUND_LENGTH
        )
        prefiltered = _prefilter_pairs(pairs.filter(needs_prefilter), lines, rule)
        pairs = materialize(
            pairs.filter(~needs_prefilter)
            .select(*PAIR_COLUMNS)
            .unionByName(prefiltered)
        )
    slices = _slice_by_hash(
        pairs.select(*PAIR_COLUMNS), _slice_count(pairs, lines, rule), "of_a", "of_b"
    )
    return union_batches(
        materialize_step(spark, partial(_verified, pair_slice, lines, rule))
        for pair_slice in slices
    )


def _prefilter_pairs(pairs: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Keep pairs whose longer line has no more missing non-overlapping n-grams than allowed edits.

    This is less selective than ``may_be_similar``, but needs no sequential scan, so it runs as generated code.
    """
    min_length, max_length = pairs.agg(F.min("min_length"), F.max("max_length")).first()
    if min_length is None:
        return pairs.select(*PAIR_COLUMNS)
    in_range = lines.filter(F.col("length").between(min_length, max_length))
    line_bytes = materialize(
        in_range.select("node", _char_bytes(F.col("wording")).alias("wording"))
    )
    aligned = F.struct(
        *_align_lines(F.col("wording_a"), F.col("wording_b"), rule.min_similarity)
    )
    # Emit the aligned lines from a generator so they are computed once rather than for each n-gram.
    pair_texts = _join_pair_texts(pairs.select(*PAIR_COLUMNS), line_bytes)
    pair_texts = pair_texts.select(
        *PAIR_COLUMNS, F.inline(F.array(aligned)).alias(*_AlignedPair._fields)
    )
    stride = BOUND_GRAM_SIZE * BOUND_GRAMS_PER_ROW
    aligned_columns = _AlignedPair(*map(F.col, _AlignedPair._fields))
    chunks = pair_texts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("longer"), F.lit(stride)))
    )
    missing = (
        _is_gram_missing(aligned_columns, F.col("start") + n).cast("int")
        for n in range(0, stride, BOUND_GRAM_SIZE)
    )
    edit_counts = chunks.groupBy(*PAIR_COLUMNS, "allowed").agg(
        F.sum(sum(missing)).alias("edits")
    )
    return edit_counts.filter("edits <= allowed").select(*PAIR_COLUMNS)


def _verified(pairs: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Verify candidate pairs and return the components ``of_a`` and ``of_b`` that have a similar pair.

    One match is enough, so run the fast check on long lines first, then the full edit distance on one pair for each
    two components, and check their remaining pairs only if both fail.
    """
    endpoints = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    )
    lines, component_keys = materialize(lines.join(endpoints, "node", "left_semi")), [
        "of_a",
        "of_b",
    ]

    def find_edges(
        candidates: DataFrame,
        test: Callable[..., Column],
        eligible_lines: DataFrame = lines,
    ) -> DataFrame:
        # Pairs are small but slow to compare. Size-based AQE partition coalescing would leave cores idle for minutes.
        with overridden(
            lines.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        ):
            return _materialize_compacted(
                _passing(candidates, test, eligible_lines, rule)
                .select(*component_keys)
                .distinct()
            )

    def check_similarity(
        first: Column, second: Column, min_similarity: float
    ) -> Column:
        return F.when(
            may_be_similar(first, second, min_similarity),
            are_similar(first, second, min_similarity),
        )

    fast_edges = find_edges(
        pairs,
        are_plainly_similar,
        materialize(lines.filter(F.col("length") >= LONG_LINE_LENGTH)),
    )
    unresolved = lookup_join(pairs, fast_edges, component_keys, "left_anti")
    sample_pairs = materialize(unresolved.dropDuplicates(component_keys))
    sample_edges = find_edges(sample_pairs, check_similarity)
    remaining = lookup_join(
        unresolved, sample_edges, component_keys, "left_anti", keys_from=pairs
    ).join(sample_pairs, ["a", "b"], "left_anti")
    return union_batches(
        [fast_edges, sample_edges, find_edges(materialize(remaining), check_similarity)]
    )


def _cross_component_pairs(
    stars: DataFrame, lines: DataFrame, rule: LineRule
) -> DataFrame:
    """Return candidate pairs ``a`` and ``b`` from different components ``of_a`` and ``of_b``, possibly with duplicates.

    Each pair includes the ``min_length`` and ``max_length`` of its two lines. Unless the lines are small enough to
    broadcast to their pairs later, pairs are prefiltered in the join, before they are materialized or shuffled.
    """
    candidate_lines = _prepare_candidate_lines(stars, lines, rule)
    # Copy a line's bucket list to each of its buckets, unless the list is long, as a short line's deletion keys can be.
    bucket_list = F.when(
        F.size("seats") <= rule.bands + len(rule.key_masks()), F.col("seats.bucket")
    )
    members = (
        candidate_lines.withColumn("buckets", bucket_list)
        .select("*", F.inline("seats"))
        .drop("seats")
    )

    same_tile = all_of(
        F.col(f"a.{name}") == F.col(f"b.{name}") for name in ["bucket", *TILE_COLUMNS]
    )
    is_candidate = (
        F.struct("a.rank", "a.component") < F.struct("b.rank", "b.component")
    ) & _is_length_compatible_pair("a", "b", rule)
    if not fits_broadcast(lines):
        is_candidate = F.when(
            is_candidate & _is_first_shared_bucket(), _passes_bound_filter(rule)
        )
    endpoints = [F.struct(f"{side}.component", f"{side}.node") for side in ("a", "b")]
    low = F.least(*endpoints)
    high = F.greatest(*endpoints)
    lengths = [func("a.length", "b.length") for func in (F.least, F.greatest)]

    def generate_pairs(member_slice: DataFrame) -> DataFrame:
        joined = (
            _in_tiles(member_slice, 0)
            .alias("a")
            .join(
                _in_tiles(member_slice, 1).alias("b").hint("merge"),
                same_tile & is_candidate,
            )
        )
        joined = joined.select(
            low.node, high.node, low.component, high.component, *lengths
        )
        return joined.toDF(*PAIR_COLUMNS, "min_length", "max_length")

    replicated = _in_tiles(members, 0).unionByName(_in_tiles(members, 1))
    *earlier_slices, last_slice = _slice_by_hash(
        members, _slice_count(replicated, lines, rule, MEMBERS_PER_LINE), "bucket"
    )
    return union_batches(
        [
            *(
                materialize(generate_pairs(member_slice))
                for member_slice in earlier_slices
            ),
            generate_pairs(last_slice),
        ]
    )


def _prepare_candidate_lines(
    stars: DataFrame, lines: DataFrame, rule: LineRule
) -> DataFrame:
    """Return lines that may match outside their ``component``, with character bytes and tile assignments."""
    assignments = materialize_step(
        lines.sparkSession, partial(_collect_tile_assignments, stars, lines, rule)
    )

    def prepare_slice(line_slice: DataFrame, assignment_slice: DataFrame) -> DataFrame:
        joined = line_slice.join(assignment_slice.hint("shuffle_hash"), "node")
        return materialize(
            joined.withColumn("letters", _char_bytes(F.col("wording"))).drop("wording")
        )

    num_slices = 1 if fits_broadcast(lines) else LINE_SLICES
    return union_batches(
        map(
            prepare_slice,
            _slice_by_hash(lines, num_slices, "node"),
            _slice_by_hash(assignments, num_slices, "node"),
        )
    )


def _collect_tile_assignments(
    stars: DataFrame, lines: DataFrame, rule: LineRule
) -> DataFrame:
    """Collect the tile assignments (``seats``) and ``component`` of each assigned ``node``, without shuffling text."""
    block_keys = F.array(
        *(_block_key("fingerprint", mask) for mask in rule.key_masks())
    )
    block_candidates = _nodes_with_candidates(
        lines.select(*NODE_COLUMNS, block_keys.alias("buckets")), rule
    )
    block_candidates = block_candidates.join(
        stars.select("node", "component").hint("shuffle_hash"), "node", "left"
    )
    block_candidates = materialize(
        block_candidates.withColumn("component", F.coalesce("component", "node"))
    )
    members = block_candidates.unionByName(stars.select(*block_candidates.columns))
    assignments = _assign_tile_positions(
        members.select("node", "component", F.explode("buckets").alias("bucket")), rule
    )
    return assignments.groupBy("node").agg(
        F.min("component").alias("component"), F.collect_list("seat").alias("seats")
    )


def _assign_tile_positions(members: DataFrame, rule: LineRule) -> DataFrame:
    """Give each member of a multi-component bucket a tile assignment (``seat``): bucket, grid dimensions and ``rank``.

    The bucket's smallest component has rank 0, its largest rank 2, and all others rank 1.
    """
    size = F.struct("count", "component")
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = buckets.agg(
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.sum("count").alias("total"),
    )

    def count_tiles_excluding(component_column: str) -> Column:
        return F.ceil(
            (F.col("total") - F.col(f"{component_column}.count")) / rule.tile_members
        ).cast("int")

    layouts = bucket_stats.filter(F.col("smallest") != F.col("largest")).select(
        "bucket",
        F.col("smallest.component").alias("smallest"),
        F.col("largest.component").alias("largest"),
        count_tiles_excluding("largest").alias("height"),
        count_tiles_excluding("smallest").alias("width"),
    )
    rank = F.when(F.col("component") == F.col("smallest"), 0).when(
        F.col("component") == F.col("largest"), 2
    )
    assignment = F.struct("bucket", *GRID_COLUMNS, rank.otherwise(1).alias("rank"))
    return lookup_join(members, layouts, ["bucket"], "inner").select(
        "node", "component", assignment.alias("seat")
    )


def _in_tiles(members: DataFrame, side: int) -> DataFrame:
    """Replicate one join side's members across their bucket's tile grid: side 0 along a row, side 1 along a column.

    The smallest component is only on side 0 and the largest only on side 1, so neither joins with itself. Any other has
    fewer internal pairs than pairs with the largest, so a bucket's cost scales with its cross-component pairs.
    """
    side_members = members.filter(F.col("rank").between(side, side + 1))
    tiled = side_members.withColumn(
        TILE_COLUMNS[side], F.pmod(F.hash("node"), GRID_COLUMNS[side])
    )
    return tiled.withColumn(
        TILE_COLUMNS[1 - side],
        F.explode(F.sequence(F.lit(0), F.col(GRID_COLUMNS[1 - side]) - 1)),
    ).drop(*GRID_COLUMNS)


def _is_first_shared_bucket() -> Column:
    """Check whether this is the first bucket shared by ``a`` and ``b``. Always true if either bucket list is null."""
    return F.coalesce(
        F.array_min(F.array_intersect("a.buckets", "b.buckets")), "a.bucket"
    ) == F.col("a.bucket")


def _passes_bound_filter(rule: LineRule) -> Column:
    """Check whether members ``a`` and ``b`` pass the lower bounds, or are likely enough to be related to skip them."""
    hamming_distance = F.bit_count(
        F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    )
    needs_prefilter = _should_prefilter(
        *map(F.col, ["a.node", "b.node", "a.component", "b.component"])
    )
    within_bounds = _within_bounds(
        F.col("a.letters"), F.col("b.letters"), rule.min_similarity
    )
    return (hamming_distance <= RELATED_BITS) | ~needs_prefilter | within_bounds


def _passing(
    pairs: DataFrame, test: Callable[..., Column], lines: DataFrame, rule: LineRule
) -> DataFrame:
    """Keep the pairs of lines ``a`` and ``b`` whose normalised texts satisfy a similarity predicate."""
    pair_texts = _join_pair_texts(pairs, lines)
    return pair_texts.filter(
        test(F.col("wording_a"), F.col("wording_b"), rule.min_similarity)
    ).select(*pairs.columns)


def _join_pair_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner-join both sides of each pair to ``lines``, adding their texts as ``wording_a`` and ``wording_b``."""
    joined = pairs
    for side in ("a", "b"):
        texts = lines.select("node", "wording").toDF(side, f"wording_{side}")
        joined = lookup_join(joined, texts, [side], "inner", keys_from=pairs)
    return joined

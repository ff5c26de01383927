"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.common.components import connected_components, apply_merges
from ledgerlake.llm.common.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    join_decisions,
)
from ledgerlake.llm.common.footprint import low_footprint_settings
from ledgerlake.llm.common.texts import Texts, make_text_udf
from ledgerlake.llm.common.tiles import TILE_SIZE
from ledgerlake.llm.simhash.search import find_hamming_edges
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashRule:
    """SimHash settings: shingles have ``shingle_words`` words, and fingerprints match within ``max_distance`` bits.

    The other two fields tune the search and never change its result. Fewer ``partitions`` mean longer keys, so
    more probes and fewer false-positive candidates: use two for more than about a billion documents.
    """

    shingle_words: int = 4
    max_distance: int = 4
    partitions: int = 3
    tile_members: int = TILE_SIZE


def fingerprint(
    text: Column | str, shingle_words: int = SimHashRule.shingle_words
) -> Column:
    """Compute the 64-bit SimHash of a whole text: a bit is set if over half of its shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, only A to Z are lowercased, and every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` words is a single shingle; null and blank texts have fingerprint 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "long")(
        text
    )


def near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts form one group. Duplicate rows get the same result. Rows with a null id are grouped normally,
    and a group of only such rows has a null id. Other columns are ignored; empty input returns no rows.
    """
    with low_footprint_settings(docs.sparkSession):
        clustered = _cluster_documents(docs, rule)
        component_stats = clustered.groupBy("component").agg(
            F.min("doc_id").alias("smallest"), F.count("*").alias("count")
        )
        labelled = lookup_join(
            clustered, component_stats.filter("count > 1"), ["component"]
        )
    return labelled.select(
        "doc_id", "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each of the ``near_duplicate_groups``.

    All input columns are preserved.
    """
    with low_footprint_settings(docs.sparkSession):
        canonical = (
            _cluster_documents(docs, rule)
            .groupBy("component")
            .agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("keeper"))
        )
        canonical_docs = join_decisions(docs, canonical.select("keeper.*"), "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(F.lit(0))
    )
    return (
        canonical_docs.withColumn("repeat_no", row_number)
        .filter("repeat_no = 1")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return each row's document key and ``component``. Fingerprints are deduplicated so each is searched only once."""
    signature = fingerprint("text", rule.shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select("doc_id", *doc_key_columns(), signature))
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    edges = find_hamming_edges(
        distinct_fingerprints, rule.max_distance, rule.partitions, rule.tile_members
    )
    return apply_merges(
        fingerprinted.withColumn("component", F.col("fingerprint")),
        connected_components(edges),
    )


def _fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        majority_bits[row] = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
            > len(hashes) // 2
        )
    return pa.array(np.packbits(majority_bits).view(np.int64))

"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of ``gram`` bytes. The minimum of each ``window`` consecutive hashes is
selected along with its position, with ties going to the rightmost. Two texts that share a passage of
``gram + window - 1`` bytes are guaranteed to share a selected hash within it, while overlaps shorter than ``gram``
bytes do not count as matches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common.arrays import RollingHash, sliding_argmin
from ledgerlake.llm.common.documents import doc_order
from ledgerlake.llm.common.texts import Texts, make_text_udf, single_text_window_mask
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize

GRAM_BYTES = 16
WINDOW = 35
FINGERPRINT_TYPE = "array<struct<position: int, hash: bigint>>"


def fingerprint(
    text: Column | str, gram: int = GRAM_BYTES, window: int = WINDOW
) -> Column:
    """Return a text's winnowed hashes in order, each with its byte ``position``. Requires no shuffle.

    A text shorter than a window is treated as a single window, and one shorter than ``gram`` as a single n-gram. Null
    or empty text yields an empty fingerprint. The result depends only on the text, so other columns and duplicate
    rows do not affect it.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be positive")
    return make_text_udf(partial(_winnow, gram=gram, window=window), FINGERPRINT_TYPE)(
        text
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint for display or export as ``position:hash`` pairs, with each hash's low 32 bits in hex."""
    formatted = F.transform(
        entries,
        lambda x: F.concat_ws(":", x.position, F.hex(x.hash.bitwiseAND(2**32 - 1))),
    )
    return F.array_join(formatted, " ")


def find_earliest_matches(
    docs: DataFrame, gram: int = GRAM_BYTES, window: int = WINDOW
) -> DataFrame:
    """Find overlaps with earlier documents, returning ``doc_id``, ``position``, ``source_id`` and ``source_position``.

    Each selected hash is matched only to its first occurrence in the document with the smallest id, so the output
    grows linearly rather than quadratically with the number of documents sharing a passage. Null ids sort last, and
    rows with the same id never match each other.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", doc_order(), fingerprint("text", gram, window).alias("marks")
        )
    )
    fingerprints = fingerprints.select("doc_id", "doc_order", F.inline("marks"))
    hash_stats = fingerprints.groupBy("hash").agg(
        F.min(F.struct("doc_order", "position")).alias("source"),
        F.max("doc_order").alias("last"),
    )
    shared = hash_stats.filter(F.col("source.doc_order") < F.col("last")).drop("last")
    matched = lookup_join(fingerprints, shared, ["hash"], "inner").filter(
        F.col("source.doc_order") < F.col("doc_order")
    )
    return matched.select("doc_id", "position", "source.*").toDF(
        "doc_id", "position", "source_id", "source_position"
    )


def _winnow(texts: Texts, gram: int, window: int) -> pa.Array:
    hasher = RollingHash(texts.symbols())
    hashes = hasher.of_grams(gram)
    selected = np.zeros(len(texts.data), bool)
    selected[
        sliding_argmin(hashes, window)[
            single_text_window_mask(texts.bounds, gram + window - 1)
        ]
    ] = True

    lengths = np.diff(texts.bounds)
    for row in np.flatnonzero((lengths > 0) & (lengths < gram + window - 1)):
        start = texts.bounds[row]
        n_grams = lengths[row] - gram + 1
        selected[
            start
            + (
                sliding_argmin(hashes[start : start + n_grams], n_grams)[0]
                if n_grams > 0
                else 0
            )
        ] = True

    starts = np.flatnonzero(selected)
    offsets = np.searchsorted(starts, texts.bounds)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    entries = {
        "position": (starts - texts.bounds[row_indices]).astype(np.int32),
        "hash": hasher.of_spans(
            starts, np.minimum(starts + gram, texts.bounds[row_indices + 1])
        ).view(np.int64),
    }
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(entries).to_struct_array()
    )

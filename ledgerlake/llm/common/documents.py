"""Document keys, and helpers for joining operator decisions back to the input rows.

A document is keyed by its id and a hash of its text. Duplicate rows count as one document and share its result, while
rows with the same id but different text remain distinct. A null id is valid and sorts last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import materialize_if_needed
from ledgerlake.sources.sizing import fits_broadcast

DOC_KEY_COLUMNS = ["doc_order", "text_hash"]
MAX_DOC_ID = 2**63 - 1


def doc_order() -> Column:
    """Return ``doc_id`` as a sort key, with null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias(
        "doc_order"
    )


def doc_key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` for a table of documents."""
    return [doc_order(), F.xxhash64("text").alias("text_hash")]


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to their decisions on ``DOC_KEY_COLUMNS``. Expects at most one decision per document.

    Input columns are nested in the ``row`` struct to avoid name collisions. Decisions are broadcast when known to be
    small enough; otherwise a shuffle hash join shuffles the texts once, without sorting them.
    """
    decisions = materialize_if_needed(decisions)
    strategy = "broadcast" if fits_broadcast(decisions) else "shuffle_hash"
    return docs.select(F.struct("*").alias("row"), *doc_key_columns()).join(
        decisions.hint(strategy), DOC_KEY_COLUMNS, how
    )

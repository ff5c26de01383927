"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.literals import create_local_df

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "lé",
    "mi",
    "no",
    "pü",
    "ra",
    "so",
    "tu",
    "ve",
    "wi",
    "zo",
)
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = """row doc_order text_hash fingerprint component bucket count lines removed scan score matches size weight
    block rank host path verdict rule payload content learn repeat_no""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random words. Different seeds produce unrelated text, regardless of length."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_word(text: str, position: int, replacement: str) -> str:
    """Return the text with the word at ``position`` replaced."""
    words = text.split(" ")
    words[position] = replacement
    return " ".join(words)


def documents(
    spark: SparkSession,
    records: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a repartitioned DataFrame of documents with a ``source`` column and ``CONFLICTING_COLUMNS``."""
    docs_df = create_local_df(spark, records, "doc_id long, text string").withColumn(
        "source", F.lit("web")
    )
    return add_conflicting_columns(docs_df).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value "mine"."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def brute_force_connected_components(
    nodes: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components

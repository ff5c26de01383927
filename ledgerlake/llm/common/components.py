"""Connected components by iterative graph contraction, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the id of a representative node.

    ``edges`` has node id columns ``a`` and ``b``. Each iteration merges every node into the minimum node of its
    neighbourhood, until no edges remain. After the first iteration, nodes are compared by a hash of their id, so a
    chain shrinks by a constant factor per iteration regardless of id order. Neighbourhoods are aggregated before the
    shuffle, high-degree nodes are salted in the joins, and each iteration is materialized in the shared scratch
    directory.
    """
    edges, edge_count = materialize_with_count(_distinct_edges(edges))
    merges: list[DataFrame] = []
    while edge_count:
        merges.append(materialize(_select_leaders(edges, by_hash=bool(merges))))
        edges, edge_count = materialize_with_count(
            _distinct_edges(_contract_edges(edges, merges[-1]))
        )

    components = merges.pop() if merges else edges.toDF("node", "component")
    for previous_merges in reversed(merges):
        components = apply_merges(previous_merges, components)
    return components


def apply_merges(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each member's ``component`` through the node-to-component ``merges``; unmatched values are unchanged."""
    joined = lookup_join(
        members,
        merges.select("node", "component").toDF("component", "merged"),
        ["component"],
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, by_hash: bool) -> DataFrame:
    sort_key = F.xxhash64 if by_hash else F.col
    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lesser")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lesser", sort_key("lesser")).alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for key in ("a", "b"):
        edges = (
            lookup_join(edges, leaders.toDF(key, "leader"), [key])
            .drop(key)
            .withColumnRenamed("leader", key)
        )
    return edges

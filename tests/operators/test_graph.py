import random

from pyspark.sql import functions as F

from ledgerlake.operators.graph import make_edge_joiner, find_reachable_nodes
from ledgerlake.session import overridden
from ledgerlake.sources.literals import create_local_df
from tests.support import sort_rows, rows, written_plans


def compute_depths(origin, edges):
    depths, frontier, depth = {origin: 0}, {origin}, 0
    while frontier:
        depth += 1
        frontier = {target for source, target, _ in edges if source in frontier} - set(
            depths
        )
        depths.update(dict.fromkeys(frontier, depth))
    return depths


def search(spark, edges, origins):
    edges_df = create_local_df(spark, edges, "source int, target int, clear boolean")
    return rows(
        find_reachable_nodes(
            edges_df,
            create_local_df(spark, [[origin] for origin in origins], "origin int"),
        )
    )


def test_search_matches_reference_bfs_on_cyclic_graph(any_size, spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(25), rng.randrange(25), rng.random() < 0.6) for _ in range(70)
    ]
    origins = [0, 1, 2, 99]
    expected = [
        (
            origin,
            node,
            depth,
            node in compute_depths(origin, [edge for edge in edges if edge[2]]),
        )
        for origin in origins
        for node, depth in compute_depths(origin, edges).items()
        if node != origin
    ]
    assert search(spark, edges, origins) == sort_rows(expected)


def test_finds_longer_unblocked_path_when_shortest_path_is_blocked(spark):
    unblocked_path = [(step, step + 1, True) for step in range(9)]
    reachable = search(
        spark, [(0, 9, False), *unblocked_path, (9, 10, True), (10, 10, True)], [0]
    )
    assert {(0, 8, 8, True), (0, 9, 1, True), (0, 10, 2, True)} <= set(reachable)
    assert len(reachable) == 10


def test_high_degree_node_edges_are_spread_across_partitions(as_if_huge, spark):
    source = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    edges_df = spark.range(3000).select(
        source.alias("source"), F.col("id").alias("target")
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = make_edge_joiner(edges_df)(spark.range(1).toDF("node"))
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (sum(partition_sizes), len(partition_sizes)) == (1000, 8)
    assert max(partition_sizes) < 250


def test_search_does_not_broadcast_edges_or_visited_nodes(spark):
    with written_plans(spark) as plans:
        assert search(spark, [(0, 1, True), (1, 2, False)], [0]) == [
            (0, 1, 1, True),
            (0, 2, 2, False),
        ]
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)

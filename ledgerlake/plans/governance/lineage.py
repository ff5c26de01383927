"""Column lineage queries. Nodes are (table, column) pairs, lowercased because warehouse names are case-insensitive."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import is_true, explode_records, map_code
from ledgerlake.functions.text import empty_to_null
from ledgerlake.operators.graph import find_reachable_nodes
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.pii import PII_TYPES, tier_rank
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.scratch import materialize

# Traversal direction -> (from, to) edge endpoints.
DIRECTIONS = {"downstream": ("source", "target"), "upstream": ("target", "source")}
TABLE_NAME_PATTERN = r"^([^.]+)\.([a-z]+)_"
NODE_COLUMNS = ["table_name", "column_name"]
RAW_MARKER = ".raw_"
# PII column name in raw tables -> PII type.
PII_COLUMNS = {
    "email": "email_address",
    "phone": "phone_number",
    "pan_number": "pan_number",
}


def lineage_impact(
    edges: DataFrame, downstream_of: tuple[str, str], upstream_of: tuple[str, str]
) -> DataFrame:
    """Return every column downstream of one (table, column) or upstream of another, with its ``depth``.

    The direction is part of the node key, so a single traversal covers both directions.
    """
    directed_edges = _filter_edges_with_source(edges).select(
        explode_records(
            {
                "source": _node(start, direction),
                "target": _node(end, direction),
                "clear": True,
            }
            for direction, (start, end) in DIRECTIONS.items()
        )
    )
    start_nodes = [("downstream", *downstream_of), ("upstream", *upstream_of)]
    origins = create_local_df(
        edges.sparkSession,
        start_nodes,
        "direction string, start_table string, start_column string",
    )
    origin = _node("start", F.col("direction")).alias("origin")
    return find_reachable_nodes(directed_edges, origins.select(origin)).select(
        "node.*", "depth"
    )


def pii_exposure(
    edges: DataFrame,
    pii_columns: Sequence[str] = tuple(PII_COLUMNS),
    raw_marker: str = RAW_MARKER,
    hash_transformations: Sequence[str] = ("sha256",),
) -> DataFrame:
    """Return the columns downstream of each raw PII column, flagged as ``exposed`` if any path is unhashed."""
    graph_edges = _filter_edges_with_source(edges).select(
        _node("source").alias("source"),
        _node("target").alias("target"),
        (~is_true(F.col("transformation").isin(list(hash_transformations)))).alias(
            "clear"
        ),
    )
    is_origin = _is_raw_pii(F.col("source"), pii_columns, raw_marker)
    origins = (
        graph_edges.filter(is_origin).select(F.col("source").alias("origin")).distinct()
    )
    return find_reachable_nodes(graph_edges, origins).select(
        F.col("origin.table_name").alias("origin_table"),
        F.col("origin.column_name").alias("origin_column"),
        "node.*",
        "depth",
        F.col("clear").alias("exposed"),
    )


def table_catalogue(edges: DataFrame) -> DataFrame:
    """Build the governance catalogue in long format, which avoids large arrays for highly connected tables.

    ``entry`` is the row type: ``column``, ``source_table``, ``dependent_table``, or ``column_source`` (an input that
    a column is derived from). Columns that contain or derive from PII have ``personal_data`` set to ``exposed`` or
    ``hashed``. Each row includes its table's ``area`` and ``layer``, parsed from ``area.layer_name``, and its
    ``sensitivity``: the highest tier of any PII exposed in the table, or Internal if all of its PII is hashed.
    """
    source, target = _node("source"), _node("target")
    null_string = F.lit(None).cast("string")

    def build_entry(
        entry_type: str,
        node: Column,
        include_column: bool = False,
        other: Column | None = None,
    ) -> dict[str, object]:
        return {
            "table_name": node.table_name,
            "entry": entry_type,
            "column_name": node.column_name if include_column else null_string,
            "other_table": null_string if other is None else other.table_name,
            "other_column": (
                other.column_name
                if include_column and other is not None
                else null_string
            ),
        }

    columns = edges.select(
        explode_records(
            [build_entry("column", target, True), build_entry("column", source, True)]
        )
    )
    column_lineage = _filter_edges_with_source(edges).select(
        explode_records([build_entry("column_source", target, True, source)])
    )
    dependency_entries = [
        build_entry("source_table", target, other=source),
        build_entry("dependent_table", source, other=target),
    ]
    table_lineage = edges.filter(source.table_name != target.table_name).select(
        explode_records(dependency_entries)
    )

    pii_nodes = materialize(_trace_pii_columns(edges))
    # Force a sort-merge join: names compress so well that Spark would underestimate this table's size and broadcast it.
    columns = (
        columns.dropna(subset=NODE_COLUMNS)
        .distinct()
        .join(pii_nodes.drop("sensitivity").hint("merge"), NODE_COLUMNS, "left")
    )
    entries = columns.unionByName(
        column_lineage.union(table_lineage).distinct(), allowMissingColumns=True
    )
    table_tiers = pii_nodes.groupBy("table_name").agg(
        F.max_by("sensitivity", tier_rank("sensitivity")).alias("sensitivity")
    )
    return lookup_join(entries, table_tiers, ["table_name"]).select(
        "table_name",
        empty_to_null(F.regexp_extract("table_name", TABLE_NAME_PATTERN, 1)).alias(
            "area"
        ),
        empty_to_null(F.regexp_extract("table_name", TABLE_NAME_PATTERN, 2)).alias(
            "layer"
        ),
        F.coalesce("sensitivity", F.lit("Public")).alias("sensitivity"),
        *["entry", "column_name", "personal_data", "other_table", "other_column"],
    )


def _trace_pii_columns(edges: DataFrame) -> DataFrame:
    """Return raw PII columns and all downstream columns, with their ``personal_data`` status and ``sensitivity``."""
    raw_pii = (
        _filter_edges_with_source(edges)
        .select(_node("source").alias("node"))
        .filter(_is_raw_pii(F.col("node")))
        .select("node.*")
    )
    origins = raw_pii.withColumns(
        {"origin_column": F.col("column_name"), "exposed": F.lit(True)}
    )
    tier_by_column = {
        column: PII_TYPES[pii_type].sensitivity
        for column, pii_type in PII_COLUMNS.items()
    }
    sensitivity = F.when(
        F.col("exposed"), map_code("origin_column", tier_by_column)
    ).otherwise("Internal")
    pii_nodes = (
        pii_exposure(edges)
        .select(*origins.columns)
        .union(origins)
        .withColumn("sensitivity", sensitivity)
    )
    return pii_nodes.groupBy(*NODE_COLUMNS).agg(
        F.when(F.bool_or("exposed"), "exposed")
        .otherwise("hashed")
        .alias("personal_data"),
        F.max_by("sensitivity", tier_rank("sensitivity")).alias("sensitivity"),
    )


def _is_raw_pii(
    node: Column,
    pii_columns: Collection[str] = PII_COLUMNS,
    raw_marker: str = RAW_MARKER,
) -> Column:
    return node.table_name.contains(raw_marker) & node.column_name.isin(
        list(pii_columns)
    )


def _filter_edges_with_source(edges: DataFrame) -> DataFrame:
    return edges.filter(
        F.col("source_table").isNotNull() & F.col("source_column").isNotNull()
    )


def _node(prefix: str, direction: str | Column | None = None) -> Column:
    direction_fields = (
        [] if direction is None else [F.lit(direction).alias("direction")]
    )
    return F.struct(
        *direction_fields,
        F.lower(f"{prefix}_table").alias("table_name"),
        F.lower(f"{prefix}_column").alias("column_name"),
    )

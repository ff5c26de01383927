"""PII detection by scanning every value. Results contain only rates and counts, never the values themselves."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    all_matching_labels,
    as_column,
    first_matching_label,
    map_code,
)
from ledgerlake.functions.text import empty_to_null, full_match, strip
from ledgerlake.operators.reshape import cells, text_columns, union_batches
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.sizing import spread

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Load restriction for each sensitivity tier, ordered from least to most sensitive.
LOAD_RESTRICTIONS = {
    "Public": "none",
    "Internal": "internal_only",
    "Confidential": "mask_before_load",
    "Restricted": "block_until_masked",
}


class PiiType(NamedTuple):
    """The regex pattern, sensitivity tier and ``masking`` strategy for a PII type.

    ``plausible`` is a cheap pre-filter that every match passes. Most values fail it and skip the regex.
    """

    pattern: str
    sensitivity: str
    strategy: str
    plausible: Callable[[Column], Column]


def _has_numeric_prefix(value: Column) -> Column:
    """Pre-filter for a leading digit or plus sign: both sort before the colon, and all letters sort after it."""
    return value < ":"


def _contains(substring: str) -> Callable[[Column], Column]:
    return lambda value: value.contains(substring)


# PII types in order of precedence: a 12-digit value is classified as a national ID rather than an account number.
PII_TYPES = {
    "pan_number": PiiType(
        r"[A-Z]{5}\d{4}[A-Z]",
        "Restricted",
        "same_shape_token",
        lambda value: F.octet_length(value) == 10,
    ),
    "aadhaar_number": PiiType(
        r"\d{4}\s?\d{4}\s?\d{4}", "Restricted", "last_four", _has_numeric_prefix
    ),
    "phone_number": PiiType(
        r"(\+91)?[7-9]\d{9}", "Confidential", "covered_last_four", _has_numeric_prefix
    ),
    "email_address": PiiType(
        r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}",
        "Confidential",
        "keep_domain",
        _contains("@"),
    ),
    "account_number": PiiType(r"\d{9,18}", "Restricted", "token", _has_numeric_prefix),
    "credit_card": PiiType(
        r"\d{4}([\s-]?\d{4}){3}", "Restricted", "token", _has_numeric_prefix
    ),
    "full_name": PiiType(
        r"[A-Z][a-z]+ [A-Z][a-z]+", "Confidential", "pseudonym", _contains(" ")
    ),
    "ip_address": PiiType(
        r"\d{1,3}(\.\d{1,3}){3}", "Internal", "token", _contains(".")
    ),
}


def tier_rank(sensitivity_col: str) -> Column:
    """Return the rank of the tier in a sensitivity column, starting at 1 for Public."""
    return F.array_position(F.lit(list(LOAD_RESTRICTIONS)), F.col(sensitivity_col))


def count_matches(
    tables: Mapping[str, DataFrame], predicates: Mapping[str, Column]
) -> DataFrame:
    """Return ``value_count`` and each named predicate's match count per ``table_name`` and string ``column_name``.

    Predicates read the trimmed string from the ``value`` column. Only partial counts are shuffled. Columns of
    empty tables are still included.
    """
    columns = {name: text_columns(table) for name, table in tables.items()}
    counts = {
        "value_count": F.count("value"),
        **{name: F.count_if(pred) for name, pred in predicates.items()},
    }

    def count_table_matches(name: str) -> DataFrame:
        text_df = spread(tables[name].select(*map(as_column, columns[name])))
        trimmed_df = cells(text_df, columns[name]).withColumn(
            "value", strip("value", ASCII_WHITE_SPACE)
        )
        grouped = trimmed_df.groupBy(F.lit(name).alias("table_name"), "column_name")
        return grouped.agg(*[count.alias(label) for label, count in counts.items()])

    spark = next(iter(tables.values())).sparkSession
    table_columns = [(table, column) for table in tables for column in columns[table]]
    columns_df = create_local_df(
        spark, table_columns, "table_name string, column_name string"
    )
    zero_counts_df = columns_df.withColumns(dict.fromkeys(counts, F.lit(0)))
    unioned_df = union_batches(
        [
            zero_counts_df,
            *[count_table_matches(name) for name in tables if columns[name]],
        ]
    )
    return unioned_df.groupBy("table_name", "column_name").agg(
        *[F.sum(label).alias(label) for label in counts]
    )


def pii_scan(
    tables: Mapping[str, DataFrame], min_rate: float = 0.2, high_rate: float = 0.5
) -> DataFrame:
    """Classify each table's string columns by the first PII type whose match rate exceeds ``min_rate``."""
    value = F.col("value")
    predicates = {
        name: spec.plausible(value) & full_match(value, spec.pattern)
        for name, spec in PII_TYPES.items()
    }
    rates_df = count_matches(tables, predicates).withColumns(
        {name: F.try_divide(name, "value_count") for name in PII_TYPES}
    )
    detected = {name: F.col(name) > min_rate for name in PII_TYPES}
    pii_type = first_matching_label(detected)
    match_rate = F.coalesce(
        *[F.when(is_detected, F.col(name)) for name, is_detected in detected.items()]
    )
    tiers = {name: spec.sensitivity for name, spec in PII_TYPES.items()}
    return rates_df.select(
        "table_name",
        "column_name",
        "value_count",
        pii_type.alias("pii_type"),
        match_rate.alias("match_rate"),
        first_matching_label(
            {"high": match_rate > high_rate, "medium": match_rate.isNotNull()}
        ).alias("confidence"),
        map_code(pii_type, tiers, otherwise="Public").alias("sensitivity"),
        empty_to_null(F.array_join(all_matching_labels(detected), ",")).alias(
            "matching_types"
        ),
    )


def classify_tables(findings_df: DataFrame, table_names: list[str]) -> DataFrame:
    """Summarize ``pii_scan`` results per table: PII column counts by tier, highest tier and load restriction."""
    tables_df = create_local_df(
        findings_df.sparkSession,
        [(name, "Public") for name in table_names],
        "table_name string, sensitivity string",
    )
    tier_counts = [
        F.count_if(F.col("sensitivity") == tier)
        .cast("int")
        .alias(f"{tier.lower()}_columns")
        for tier in ("Restricted", "Confidential", "Internal")
    ]
    return (
        findings_df.unionByName(tables_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("pii_type").cast("int").alias("pii_columns"),
            *tier_counts,
            F.max_by("sensitivity", tier_rank("sensitivity")).alias("tier"),
        )
        .withColumn("load_restriction", map_code("tier", LOAD_RESTRICTIONS))
    )


def summarize_pii_by_type(findings_df: DataFrame) -> DataFrame:
    """Summarize ``pii_scan`` results per PII type: table, column and value counts, and the affected columns.

    The findings have one row per scanned column, so the collected list is bounded by the size of the schemas.
    """
    qualified_name = F.concat_ws(".", "table_name", "column_name")
    return (
        findings_df.filter(F.col("pii_type").isNotNull())
        .groupBy("sensitivity", "pii_type")
        .agg(
            F.size(F.collect_set("table_name")).alias("table_count"),
            F.count("*").cast("int").alias("column_count"),
            F.sum("value_count").alias("value_count"),
            F.array_join(F.sort_array(F.collect_list(qualified_name)), ",").alias(
                "columns"
            ),
        )
    )


def masking_plan(findings_df: DataFrame) -> DataFrame:
    """Return the PII columns found by ``pii_scan``, each with the ``strategy`` that ``mask_columns`` should apply."""
    strategy = map_code(
        "pii_type", {name: spec.strategy for name, spec in PII_TYPES.items()}
    )
    pii_df = findings_df.filter(F.col("pii_type").isNotNull())
    return pii_df.select(
        "table_name",
        "column_name",
        "pii_type",
        "sensitivity",
        strategy.alias("strategy"),
    )

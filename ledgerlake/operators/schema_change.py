"""Schema drift detection, safe schema evolution and migration validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlake.functions.columns import as_column, explode_records
from ledgerlake.operators.reshape import union_labelled

SEVERITIES = ("NONE", "LOW", "HIGH", "BREAKING")

# Within a chain, each type covers the range of the types before it.
WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType(), FloatType(), DoubleType()),
    (DateType(), TimestampNTZType(), TimestampType()),
)
INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


class SchemaHalt(Exception):
    """Raised when an expected column is missing, since loading would break downstream consumers."""


@dataclass(frozen=True)
class ColumnDrift:
    """A difference between the expected and incoming schemas, with the action to take."""

    column_name: str
    action: str
    severity: str
    note: str


def is_widening(old: DataType, new: DataType) -> bool:
    """Return whether the new type covers the old type's range."""
    if isinstance(new, StringType):
        return isinstance(old, AtomicType)
    if isinstance(new, DecimalType):
        if isinstance(old, DecimalType):
            return (
                new.scale >= old.scale
                and new.precision - new.scale >= old.precision - old.scale
            )
        return (
            old in INTEGER_DIGITS and new.precision - new.scale >= INTEGER_DIGITS[old]
        )
    return any(
        old in chain and new in chain[chain.index(old) :] for chain in WIDENING_CHAINS
    )


def detect_drift(
    incoming_schema: StructType, expected_schema: StructType
) -> list[ColumnDrift]:
    """Detect removed columns, added columns and type changes, ignoring column order and nested nullability."""
    drift = [
        ColumnDrift(
            name, "HALT", "BREAKING", "removed; restore it or migrate its readers first"
        )
        for name in expected_schema.names
        if name not in incoming_schema.names
    ]
    for field in incoming_schema:
        new_type_name = field.dataType.simpleString()
        if field.name not in expected_schema.names:
            severity = "LOW" if field.nullable else "HIGH"
            if isinstance(field.dataType, NumericType):
                drift.append(
                    ColumnDrift(
                        field.name,
                        "FLAG_ANOMALY",
                        severity,
                        f"new {new_type_name}; it may affect revenue",
                    )
                )
            else:
                drift.append(
                    ColumnDrift(
                        field.name,
                        "ADD_TO_SCHEMA",
                        severity,
                        f"new {new_type_name}; null in older rows",
                    )
                )
            continue
        old_type = expected_schema[field.name].dataType
        change = f"from {old_type.simpleString()} to {new_type_name}"
        if old_type.simpleString() == new_type_name:
            continue
        if is_widening(old_type, field.dataType):
            drift.append(
                ColumnDrift(
                    field.name,
                    "ADD_TO_SCHEMA",
                    "HIGH",
                    f"widened {change}; widen its readers",
                )
            )
        else:
            drift.append(
                ColumnDrift(
                    field.name,
                    "FLAG_ANOMALY",
                    "BREAKING",
                    f"narrowed {change}; values may be cut",
                )
            )
    return drift


def overall_severity(drift: Sequence[ColumnDrift]) -> str:
    """Return the highest severity among the schema changes."""
    return max(
        (change.severity for change in drift), key=SEVERITIES.index, default="NONE"
    )


def evolve_schema(df: DataFrame, drift: Sequence[ColumnDrift]) -> DataFrame:
    """Add a ``<column>_anomaly`` null indicator for each flagged column. Raise if any action is ``HALT``."""
    removed_cols = [change.column_name for change in drift if change.action == "HALT"]
    if removed_cols:
        raise SchemaHalt(f"removed columns: {', '.join(removed_cols)}")
    flagged_cols = [
        change.column_name for change in drift if change.action == "FLAG_ANOMALY"
    ]
    return df.select(
        "*",
        *[as_column(name).isNull().alias(f"{name}_anomaly") for name in flagged_cols],
    )


def cast_columns(df: DataFrame, target: StructType) -> DataFrame:
    """Select and cast columns to match the target schema. Missing columns and failed casts become null."""
    source_cols = {
        name: as_column(name) if name in df.columns else F.lit(None)
        for name in target.names
    }
    return df.select(
        *[
            source_cols[field.name].try_cast(field.dataType).alias(field.name)
            for field in target
        ]
    )


def conform_versions(
    batches: Mapping[int, DataFrame],
    target: StructType,
    renames: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    """Conform versioned batches to the target schema and union them, tagging each row with its ``schema_version``.

    ``renames`` holds each version's mapping from source to target column names.
    """
    conformed = {
        version: cast_columns(
            batch.withColumnsRenamed(dict(renames.get(version, {}))), target
        )
        for version, batch in batches.items()
    }
    return union_labelled(conformed, "schema_version")


def read_versions(
    spark: SparkSession,
    paths: Mapping[int, str],
    target: StructType,
    renames: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    """Read each Parquet batch with the schema it was written with, then apply ``conform_versions``."""
    return conform_versions(
        {version: spark.read.parquet(path) for version, path in paths.items()},
        target,
        renames,
    )


def measure_migration_loss(
    before_df: DataFrame,
    after_df: DataFrame,
    key: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the values a migration lost, gained or changed per column of ``before_df``, and the rows it dropped.

    Both tables must have one row per key. ``renames`` maps old names to new; a dropped column is treated as null.
    """
    renames = renames or {}
    columns = [name for name in before_df.columns if name != key]
    new_names = [renames.get(name, name) for name in columns]
    migrated_df = after_df.select(
        as_column(renames.get(key, key)).alias(key),
        F.lit(True).alias("_kept"),
        *[
            (
                as_column(new_name) if new_name in after_df.columns else F.lit(None)
            ).alias(f"_new_{i}")
            for i, new_name in enumerate(new_names)
        ],
    )
    is_matched = F.col("_kept")
    counts = [
        F.count_if(is_matched.isNull()).alias("missing"),
        F.count(is_matched).alias("compared"),
    ]
    for index, name in enumerate(columns):
        old_value = as_column(name)
        new_value = F.col(f"_new_{index}")
        counts += [
            F.count_if(is_matched & old_value.isNotNull() & new_value.isNull()).alias(
                f"lost_{index}"
            ),
            F.count_if(old_value.isNull() & new_value.isNotNull()).alias(
                f"gained_{index}"
            ),
            F.count_if(old_value != new_value).alias(f"changed_{index}"),
        ]
    per_column = explode_records(
        {
            "column_name": name,
            "rows_missing": F.col("missing"),
            "rows_compared": F.col("compared"),
            **{
                f"values_{metric}": F.col(f"{metric}_{index}")
                for metric in ("lost", "gained", "changed")
            },
        }
        for index, name in enumerate(columns)
    )
    return before_df.join(migrated_df, key, "left").agg(*counts).select(per_column)

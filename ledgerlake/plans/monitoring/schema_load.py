"""Table loads and upserts with schema drift detection and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.schema_change import (
    SchemaHalt,
    detect_drift,
    evolve_schema,
    overall_severity,
)
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.sources.files import read_json, write_json
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parquet import measured, overwrite_table

OUTCOME_SCHEMA = "column_name string, action string, severity string, anomaly_rows bigint, rows_written bigint"


def load_with_schema_evolution(
    source_df: DataFrame, expected_schema: StructType, output_dir: str
) -> DataFrame:
    """Write the evolved data to ``table/`` unless a column was removed, and always write ``drift_report.json``.

    Returns one row per drifted column, or a single row with a null ``column_name`` if there is no drift.
    """
    drift = detect_drift(source_df.schema, expected_schema)
    flagged_columns = [
        change.column_name for change in drift if change.action == "FLAG_ANOMALY"
    ]
    rows_written, anomaly_rows = 0, {}
    try:
        evolved_df = evolve_schema(source_df, drift)
    except SchemaHalt as exc:
        status = f"HALTED: {exc}"
    else:
        evolved_df, get_counts = measured(
            evolved_df,
            F.array(
                F.count("*"),
                *[F.count_if(f"{name}_anomaly") for name in flagged_columns],
            ),
        )
        overwrite_table(evolved_df, f"{output_dir}/table")
        rows_written, *anomaly_counts = get_counts() or [0] * (1 + len(flagged_columns))
        status, anomaly_rows = "LOADED", dict(
            zip(flagged_columns, anomaly_counts, strict=True)
        )

    severity = overall_severity(drift)
    report = {
        "status": status,
        "severity": severity,
        "rows_written": rows_written,
        "anomaly_rows": anomaly_rows,
    }
    write_json(
        source_df.sparkSession,
        f"{output_dir}/drift_report.json",
        {**report, "migration_notes": [*map(asdict, drift)]},
    )
    changes = [(change.column_name, change.action) for change in drift] or [
        (None, None)
    ]
    outcomes = [
        (name, action, severity, anomaly_rows.get(name), rows_written)
        for name, action in changes
    ]
    return create_local_df(source_df.sparkSession, outcomes, OUTCOME_SCHEMA)


def upsert_with_schema_evolution(
    batch_df: DataFrame,
    table: KeyedTable,
    order_by: Sequence[str],
    renames: Mapping[str, str],
    report_path: str,
    derived_columns: Mapping[str, Column] | None = None,
) -> bool:
    """Upsert a batch with schema evolution, write its drift report, and return whether it was loaded.

    ``renames`` maps source column names to target names. New columns are added to the table and are null in existing
    rows. A batch missing any column from the table's first batch is rejected, leaving the table unchanged; missing
    columns that were added later are filled with nulls. ``derived_columns`` are added to the batch but excluded from
    drift detection.
    """
    spark = batch_df.sparkSession
    derived_columns = derived_columns or {}
    renamed = {
        old: new
        for old, new in renames.items()
        if old in batch_df.columns and new not in batch_df.columns
    }
    source_df = batch_df.withColumnsRenamed(renamed)
    required_path = f"{table.path}_required.json"
    if table.exists():
        required_columns, known_columns = (
            read_json(spark, required_path)["columns"],
            table.read().columns,
        )
    else:
        required_columns, known_columns = [*table.keys, *order_by], source_df.columns
        write_json(spark, required_path, {"columns": source_df.columns})

    added = [name for name in source_df.columns if name not in known_columns]
    removed = [name for name in required_columns if name not in source_df.columns]
    if not removed:
        table.upsert(
            source_df.withColumns(dict(derived_columns)),
            order_by,
            replace_ties=False,
            add_columns=True,
        )
    severity = (
        "BREAKING" if removed else "HIGH" if renamed else "LOW" if added else "NONE"
    )
    action = "HALT" if removed else "ADD_TO_SCHEMA" if added else "LOAD"
    drift = {"added": added, "renamed": renamed, "removed": removed}
    write_json(spark, report_path, {**drift, "severity": severity, "action": action})
    return not removed

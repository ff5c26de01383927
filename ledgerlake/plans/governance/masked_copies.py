"""Masked table copies, driven by PII scan results rather than a manually maintained column list."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.functions.columns import as_column, explode_records
from ledgerlake.operators.masking import kept_text, mask_columns
from ledgerlake.operators.pii import masking_plan, pii_scan
from ledgerlake.operators.reshape import union_batches
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import overwrite_table
from ledgerlake.sources.text_files import write_json_report

CELL_SCHEMA = """
    table_name string, row_id string, column_name string, pii_type string, kept_text string, masked_value string"""


def write_masked_copies(
    tables: Mapping[str, DataFrame], secret: str, output_dir: str
) -> DataFrame:
    """Write ``masking_plan/`` and a masked copy of each table under ``tables/``, and return the stored masked cells.

    The copies preserve all rows, nulls and non-PII columns. In the result, ``row_id`` is the value of the table's first
    column and ``kept_text`` is the unmasked part of the cell. The secret is never persisted.
    """
    # Safe to collect: the plan has one row per PII column, so its size is bounded by the schemas.
    plan = write_json_report(
        masking_plan(pii_scan(tables)), f"{output_dir}/masking_plan"
    ).collect()

    def write_masked_table(table_name: str, df: DataFrame) -> list[DataFrame]:
        rules = [rule for rule in plan if rule.table_name == table_name]
        masked = mask_columns(
            df, {rule.column_name: rule.strategy for rule in rules}, secret
        )
        stored_copy = overwrite_table(masked, f"{output_dir}/tables/{table_name}")
        cells = [
            {
                "table_name": table_name,
                "row_id": as_column(df.columns[0]).cast("string"),
                "column_name": rule.column_name,
                "pii_type": rule.pii_type,
                "kept_text": kept_text(rule.column_name, rule.strategy),
                "masked_value": as_column(rule.column_name),
            }
            for rule in rules
        ]
        return (
            [stored_copy.select(explode_records(cells)).dropna(subset="masked_value")]
            if cells
            else []
        )

    spark = next(iter(tables.values())).sparkSession
    cells_per_table = run_in_parallel(
        spark, *[partial(write_masked_table, *item) for item in tables.items()]
    )
    return union_batches(
        sum(cells_per_table, [create_local_df(spark, [], CELL_SCHEMA)])
    )

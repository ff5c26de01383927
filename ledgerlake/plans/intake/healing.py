"""Self-healing for files that would fail to load: apply one safe remediation per attempt, revalidate, escalate the rest.

A remediation changes only the rows that match its condition, so it is a no-op on unaffected files. All files can
therefore go through the same sequence in a single pass, with row-level flags recording each file's attempts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.columns import any_of, first_matching_label
from ledgerlake.functions.numeric import money_or_zero
from ledgerlake.functions.parsing import parse_amount
from ledgerlake.functions.text import is_blank
from ledgerlake.operators.joins import join_aggregates
from ledgerlake.operators.schema_change import cast_columns
from ledgerlake.sources.parquet import overwrite_table
from ledgerlake.sources.text_files import write_json_report


class Remediation(NamedTuple):
    """A safe fix for rows matching ``needed``: set ``new_values``, or drop the row if ``new_values`` is empty."""

    action: str
    needed: Column
    new_values: dict[str, str | None]


def get_remediations() -> list[Remediation]:
    """Return the remediations in execution order. None reintroduces a defect fixed by an earlier one."""
    amount = F.col("amount")
    return [
        Remediation("drop_bad_rows", is_blank("transaction_id"), {}),
        Remediation(
            "cast_column_type",
            amount.isNotNull() & parse_amount(amount).isNull(),
            {"amount": None},
        ),
        Remediation("fill_nulls_with_default", amount.isNull(), {"amount": "0"}),
    ]


def apply_remediations(df: DataFrame) -> DataFrame:
    """Apply all remediations, adding ``kept`` and per-remediation ``fixed_<n>`` and ``still_failing_<n>`` flags."""
    remediations = get_remediations()
    is_failing = any_of(remediation.needed for remediation in remediations)
    remediated_df = df.withColumn("kept", F.lit(True))
    for index, remediation in enumerate(remediations):
        is_fixed = F.col(f"fixed_{index}")
        updates = {
            name: F.when(is_fixed, F.lit(value)).otherwise(F.col(name))
            for name, value in remediation.new_values.items()
        }
        remediated_df = (
            remediated_df.withColumn(
                f"fixed_{index}", F.col("kept") & remediation.needed
            )
            .withColumns(updates or {"kept": F.col("kept") & ~is_fixed})
            .withColumn(f"still_failing_{index}", F.col("kept") & is_failing)
        )
    return remediated_df


def heal_files(df: DataFrame, target: StructType, output_dir: str) -> DataFrame:
    """Write the remediated rows with the target schema and return one ``outcome`` per ``source_file``.

    Rows are written to ``fixed_rows/``, with nulls for missing target columns; the source is not modified.
    Duplicate IDs have no safe remediation, so files containing them are escalated. ``incidents/`` gets one JSON
    record per attempt and one alert record per escalation.
    """
    remediated_df = apply_remediations(df)
    written_df = overwrite_table(
        cast_columns(remediated_df.filter("kept"), target), f"{output_dir}/fixed_rows"
    )
    validation_df = written_df.groupBy("source_file").agg(
        F.sum("amount").alias("amount_total"),
        (F.count("*") - F.count_distinct("transaction_id")).alias("repeated_ids"),
    )
    attempt_stats = [
        F.struct(
            F.lit(remediation.action).alias("action"),
            F.count_if(f"fixed_{index}").alias("rows_fixed"),
            F.count_if(f"still_failing_{index}").alias("rows_still_failing"),
        )
        for index, remediation in enumerate(get_remediations())
    ]
    history_df = remediated_df.groupBy("source_file").agg(
        F.count("*").alias("rows_in"),
        F.count_if(~F.col("kept")).alias("rows_dropped"),
        F.filter(
            F.array(*attempt_stats), lambda attempt: attempt["rows_fixed"] > 0
        ).alias("attempts"),
    )
    outcome = first_matching_label(
        {"escalated": F.col("repeated_ids") > 0, "clean": F.size("attempts") == 0},
        "healed",
    )
    outcomes_df = join_aggregates(
        history_df, validation_df, ["source_file"]
    ).withColumn("outcome", outcome)
    outcomes_df = overwrite_table(outcomes_df, f"{output_dir}/outcomes")
    write_json_report(_build_incident_log(outcomes_df), f"{output_dir}/incidents")
    return outcomes_df.select(
        "source_file",
        F.size("attempts").alias("rounds"),
        F.array_join("attempts.action", ",").alias("actions"),
        "rows_in",
        "rows_dropped",
        money_or_zero("amount_total").alias("amount_total"),
        "outcome",
    )


def _build_incident_log(outcomes_df: DataFrame) -> DataFrame:
    escalation = F.struct(
        F.lit("escalate").alias("action"),
        F.lit(0).cast("long").alias("rows_fixed"),
        F.col("repeated_ids").alias("rows_still_failing"),
    )
    attempts = F.col("attempts")
    steps = F.when(
        F.col("outcome") == "escalated", F.concat(attempts, F.array(escalation))
    ).otherwise(attempts)
    return outcomes_df.select(
        "source_file", "outcome", F.posexplode(steps).alias("index", "step")
    ).select(
        "source_file",
        (F.col("index") + 1).alias("attempt"),
        "step.*",
        "outcome",
        (F.col("step.action") == "escalate").alias("alert"),
    )

"""Intake quality gate: validate raw values, apply safe fixes, quarantine invalid rows, and decide which files load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_matching_labels, as_column
from ledgerlake.functions.dates import timestamp_ntz_literal
from ledgerlake.functions.numeric import MAX_AMOUNT, MONEY, MONEY_TOTAL
from ledgerlake.functions.parsing import parse_amount
from ledgerlake.functions.text import is_blank, strip
from ledgerlake.operators.expectations import (
    Expectation,
    decide_load_actions,
    quarantine,
    run_suite,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.profiling import profile_columns
from ledgerlake.operators.repair import (
    clean_text,
    impute_median,
    is_invalid_date,
    mark_invalid_dates,
)
from ledgerlake.operators.reshape import text_columns
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.sizing import spread
from ledgerlake.sources.tables import LANDING_FIELDS
from ledgerlake.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    read_raw_csv,
    nullify_malformed_values,
    write_csv,
    write_json_report,
)

FILE_GROUP_KEYS = ("source_file",)
# Imputed columns are doubles. A companion column with this name holds the exact decimal amount for the CSV outputs.
MONEY_COLUMN_TEMPLATE = "{}_as_money"


class Fix(NamedTuple):
    """A safe repair that an expectation can request.

    ``affects`` is a predicate on the raw value. ``apply`` takes the current DataFrame, the column name, and the
    raw DataFrame to compute statistics from.
    """

    affects: Callable[[str], Column]
    apply: Callable[[DataFrame, str, DataFrame], DataFrame]


def _fill_median(rows: DataFrame, column: str, raw: DataFrame) -> DataFrame:
    money_column = MONEY_COLUMN_TEMPLATE.format(column)
    imputed_df = impute_median(
        rows.withColumn(money_column, parse_amount(strip(column))),
        column,
        FILE_GROUP_KEYS,
        raw,
    )
    # A median near the maximum amount can overflow the money type after rounding to a double, so clamp it.
    median = as_column(column).cast(MONEY_TOTAL)
    clamped_median = F.coalesce(
        median.try_cast(MONEY),
        (F.sign(median).cast("int") * F.lit(MAX_AMOUNT)).cast(MONEY),
    )
    return imputed_df.withColumn(
        money_column, F.coalesce(as_column(money_column), clamped_median)
    )


FIXES = {
    "fill_median": Fix(is_blank, _fill_median),
    "mark_invalid_date": Fix(
        is_invalid_date, lambda rows, column, raw: mark_invalid_dates(rows, column)
    ),
}


def validate_and_repair(raw_df: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Return all rows after repair, with ``held``, ``quarantine_reason`` and the ``fixes`` applied to each.

    Checks run on the raw values, so a repair cannot mask a failure. The suite's fixes run first, then all text
    is trimmed. Malformed rows are always quarantined.
    """
    requested_fixes = list(
        dict.fromkeys((rule.fix, rule.column) for rule in suite if rule.fix)
    )
    unknown_fixes = sorted({name for name, _ in requested_fixes} - set(FIXES))
    if unknown_fixes:
        raise ValueError(f"unknown fixes: {', '.join(unknown_fixes)}")

    fix_labels = all_matching_labels(
        {
            f"{name}:{column}": FIXES[name].affects(column)
            for name, column in requested_fixes
        }
    )
    repaired_df = spread(quarantine(raw_df, suite, FILE_GROUP_KEYS)).withColumn(
        "fixes", fix_labels
    )
    if CORRUPT_RECORD_COLUMN in raw_df.columns:
        reason = F.when(
            F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "malformed_line"
        ).otherwise(F.col("quarantine_reason"))
        repaired_df = repaired_df.withColumns(
            {"held": reason.isNotNull(), "quarantine_reason": reason}
        )
    for name, column in requested_fixes:
        repaired_df = FIXES[name].apply(repaired_df, column, raw_df)
    string_columns = [
        name for name in _partner_fields(raw_df) if name in text_columns(repaired_df)
    ]
    trimmed_df = clean_text(
        repaired_df, dict.fromkeys(string_columns, "text"), changed="trimmed"
    )
    return trimmed_df.withColumn(
        "fixes", F.concat("fixes", all_matching_labels({"trim_text": F.col("trimmed")}))
    ).drop("trimmed")


def write_gate_outputs(
    validated_df: DataFrame,
    output_dir: str,
    run_at: datetime,
    rejected_files_df: DataFrame | None = None,
) -> None:
    """Overwrite ``loadable/`` and ``quarantine/`` (CSV) and ``fix_log/`` (JSON) from ``validate_and_repair`` output.

    Imputed columns are written as plain amounts with two decimals, the format the Silver load accepts.
    """
    money_columns = {
        name: MONEY_COLUMN_TEMPLATE.format(name)
        for name in validated_df.columns
        if MONEY_COLUMN_TEMPLATE.format(name) in validated_df.columns
    }
    validated_df = validated_df.withColumns(
        {name: as_column(money_column) for name, money_column in money_columns.items()}
    ).drop(*money_columns.values())
    loadable_df = validated_df.filter(~F.col("held")).drop(
        "held", "quarantine_reason", "fixes", CORRUPT_RECORD_COLUMN
    )
    if rejected_files_df is not None:
        loadable_df = lookup_join(
            loadable_df,
            rejected_files_df,
            FILE_GROUP_KEYS,
            "left_anti",
            match_nulls=True,
        )
    quarantined_df = (
        validated_df.filter("held")
        .drop("held", "fixes")
        .withColumn("quarantined_at", timestamp_ntz_literal(run_at))
    )
    applied_fixes_df = validated_df.select(
        *FILE_GROUP_KEYS, F.explode("fixes").alias("fix")
    )
    fix_log_df = applied_fixes_df.groupBy(*FILE_GROUP_KEYS, "fix").agg(
        F.count("*").alias("rows_affected")
    )
    run_in_parallel(
        validated_df.sparkSession,
        lambda: write_csv(loadable_df, f"{output_dir}/loadable"),
        lambda: write_csv(quarantined_df, f"{output_dir}/quarantine"),
        lambda: write_json_report(fix_log_df, f"{output_dir}/fix_log"),
    )


def run_gate(
    spark: SparkSession,
    csv_paths: str | list[str],
    suite: Sequence[Expectation],
    output_dir: str,
    run_at: datetime,
    single_line: bool = False,
) -> DataFrame:
    """Run ``gate_lines`` on CSV files with headers and return the report. See ``read_raw_csv`` for ``single_line``.

    Rows are grouped by ``source_file``, falling back to the input file path. Each file is read with its own
    header. Suite columns missing from a file are filled with nulls and validated as such.
    """
    raw_df = read_raw_csv(
        spark, csv_paths, single_line=single_line, file_column="_file"
    )
    missing_columns = [
        name
        for name in (*FILE_GROUP_KEYS, *(rule.column for rule in suite))
        if name not in raw_df.columns
    ]
    aligned_df = raw_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    input_df = aligned_df.withColumn(
        "source_file", F.coalesce("source_file", "_file.file_path")
    ).drop("_file")
    # Materialize so the CSV is parsed once and later passes read only the columns they need.
    input_df = materialize(
        nullify_malformed_values(input_df, _partner_fields(input_df))
    )
    return gate_lines(input_df, suite, output_dir, run_at)[0]


def gate_lines(
    raw_df: DataFrame, suite: Sequence[Expectation], output_dir: str, run_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Run the quality gate on materialized rows and return the quality report and the suite's results.

    The report has a load decision per ``source_file``. In addition to the outputs of ``write_gate_outputs``,
    this overwrites the JSON reports ``profile/``, ``checks/`` and ``quality_report/``. No rows are loaded from
    a rejected file, even valid ones.
    """

    def validate_and_write() -> DataFrame:
        validated_df = materialize(validate_and_repair(raw_df, suite))
        fix_counts = [
            _count_fixed_rows("fill_median").alias("blank_amounts"),
            _count_fixed_rows("mark_invalid_date").alias("invalid_dates"),
        ]
        decisions_df = decide_load_actions(
            validated_df, FILE_GROUP_KEYS, *fix_counts
        ).select(
            *FILE_GROUP_KEYS,
            "total_rows",
            "held_rows",
            "held_pct",
            "blank_amounts",
            "invalid_dates",
            "load_decision",
            "alert_required",
            "loaded_rows",
        )
        report_df = write_json_report(decisions_df, f"{output_dir}/quality_report")
        write_gate_outputs(
            validated_df,
            output_dir,
            run_at,
            report_df.filter(F.col("load_decision") == "reject_all").select(
                *FILE_GROUP_KEYS
            ),
        )
        return report_df

    report_df, checks_df, _ = run_in_parallel(
        raw_df.sparkSession,
        validate_and_write,
        lambda: write_json_report(
            run_suite(raw_df, suite, FILE_GROUP_KEYS), f"{output_dir}/checks"
        ),
        lambda: write_json_report(
            profile_columns(raw_df, _partner_fields(raw_df), FILE_GROUP_KEYS),
            f"{output_dir}/profile",
        ),
    )
    return report_df, checks_df


def _partner_fields(df: DataFrame) -> list[str]:
    return [
        name
        for name in df.columns
        if name not in (*LANDING_FIELDS, CORRUPT_RECORD_COLUMN)
    ]


def _count_fixed_rows(fix_name: str) -> Column:
    return F.count_if(
        F.exists(as_column("fixes"), lambda label: label.startswith(f"{fix_name}:"))
    )

"""Onboard a batch of CSV files with an unknown schema, inferring its expectations from its data profile."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.expectations import Expectation
from ledgerlake.plans.governance.sensitivity import write_sensitivity_report
from ledgerlake.plans.intake.gate import gate_lines
from ledgerlake.plans.intake.suggestions import (
    as_suite,
    compute_column_stats,
    suggest_rules_from_stats,
)
from ledgerlake.sources.files import write_json
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    read_raw_csv,
    nullify_malformed_values,
)

KEY_SUFFIX = "_id"
# Column names reserved by the gate. Source columns that collide with them are renamed.
GATE_COLUMNS = (
    "source_file",
    "held",
    "quarantine_reason",
    "quarantined_at",
    "fixes",
    "trimmed",
)
OUTCOME_SCHEMA = """
    batch_name string, column_name string, blank_count bigint, inferred_type string, is_key boolean, total_rows bigint,
    held_rows bigint, load_decision string, loaded_rows bigint"""


def onboard_batch(
    spark: SparkSession,
    batch_name: str,
    path: str,
    output_dir: str,
    run_at: datetime,
    single_line: bool = False,
) -> DataFrame:
    """Profile a batch, infer its suite, run the quality gate, and return one row per column with the load decision.

    In addition to the gate's outputs, this writes ``suite.json``, the PII findings in ``sensitivity/``, and
    ``report.json`` with the failures per rule, load decision, alert flag, sensitivity tier and load restriction.
    """
    raw_df = read_raw_csv(spark, path, single_line=single_line)
    source_columns = raw_df.drop(CORRUPT_RECORD_COLUMN).columns
    if not source_columns:
        write_json(
            spark,
            f"{output_dir}/report.json",
            {"load_decision": "reject_all", "alert_required": True},
        )
        return create_local_df(spark, [], OUTCOME_SCHEMA)
    columns = [
        f"delivered_{column}" if column.lower() in GATE_COLUMNS else column
        for column in source_columns
    ]
    renamed_df = raw_df.withColumnsRenamed(
        dict(zip(source_columns, columns, strict=True))
    )
    batch_df = materialize(nullify_malformed_values(renamed_df, columns))

    stats_df = materialize(compute_column_stats(batch_df, columns))
    profile = sorted(
        stats_df.collect(), key=lambda stats: columns.index(stats.column_name)
    )
    key_column = _infer_key_column(profile)
    suite = _build_keyed_suite(as_suite(suggest_rules_from_stats(stats_df)), key_column)
    write_json(spark, f"{output_dir}/suite.json", *map(asdict, suite))
    (decisions_df, checks_df), sensitivity = run_in_parallel(
        spark,
        lambda: gate_lines(
            batch_df.withColumn("source_file", F.lit(batch_name)),
            suite,
            output_dir,
            run_at,
        ),
        lambda: write_sensitivity_report(
            {batch_name: batch_df.drop(CORRUPT_RECORD_COLUMN)},
            f"{output_dir}/sensitivity",
        ).first(),
    )

    empty_batch_decision = Row(
        total_rows=0,
        held_rows=0,
        load_decision="load_clean",
        loaded_rows=0,
        alert_required=False,
    )
    decision = (
        decisions_df.select(*empty_batch_decision.asDict()).first()
        or empty_batch_decision
    )
    failures = {
        f"{rule.check_type}:{rule.column_name}": rule.failed_rows
        for rule in checks_df.sort("rule_no").collect()
    }
    restriction = {
        "sensitivity_tier": sensitivity.tier,
        "load_restriction": sensitivity.load_restriction,
    }
    write_json(
        spark,
        f"{output_dir}/report.json",
        {**decision.asDict(), **restriction, "failed_rows": failures},
    )
    outcomes = [
        (
            batch_name,
            header,
            stats.rows - stats.filled,
            _infer_type(stats),
            stats.column_name == key_column,
            *decision[:4],
        )
        for header, stats in zip(source_columns, profile, strict=True)
    ]
    return create_local_df(spark, outcomes, OUTCOME_SCHEMA)


def _infer_key_column(profile: Sequence[Row]) -> str | None:
    """Return the ``_id`` column with the highest cardinality, if any. Ties go to the leftmost column."""
    candidates = [stats for stats in profile if stats.column_name.endswith(KEY_SUFFIX)]
    return (
        max(candidates, key=lambda stats: stats.distinct).column_name
        if candidates
        else None
    )


def _build_keyed_suite(
    suggested_rules: Sequence[Expectation], key_column: str | None
) -> list[Expectation]:
    """Adjust the suggested rules so that only a blank or duplicate key quarantines a row."""
    key_rules = [
        Expectation(check, key_column, "critical")
        for check in ("not_null", "unique")
        if key_column
    ]
    other_rules = [
        rule
        for rule in suggested_rules
        if rule.label not in {key_rule.label for key_rule in key_rules}
    ]
    return key_rules + [
        replace(rule, severity="high") if rule.severity == "critical" else rule
        for rule in other_rules
    ]


def _infer_type(stats: Row) -> str:
    return "numeric" if 2 * stats.numbers > stats.rows else "string"

"""Alerts and diagnostics based on job run and file delivery history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    all_of,
    any_of,
    first_matching_label,
    is_true,
    map_code,
)
from ledgerlake.functions.dates import timestamp_ntz_literal
from ledgerlake.functions.numeric import exact
from ledgerlake.functions.text import strip
from ledgerlake.operators.ranking import top_k
from ledgerlake.sources.scratch import materialize

ALERT_SEVERITIES = {
    "data_freshness_breach": "CRITICAL",
    "quality_threshold_breach": "CRITICAL",
    "row_count_out_of_bounds": "CRITICAL",
    "quality_slightly_below_threshold": "WARNING",
    "runtime_approaching_limit": "WARNING",
    "row_count_near_bounds": "INFO",
}
# Prefixes of traceback lines that locate an error rather than describe it.
LOCATION_PREFIXES = ("File ", "~", "^", "Traceback")


@dataclass(frozen=True)
class ServiceLevels:
    """The thresholds that ``slo_alerts`` applies."""

    freshness_hours: float
    quality_breach_pct: float
    quality_target_pct: float
    near_bounds_pct: float
    runtime_warning_minutes: float


def slo_alerts(
    runs: DataFrame, checked_at: datetime, thresholds: ServiceLevels
) -> DataFrame:
    """Return one row per alert: quality, volume and runtime per run, and freshness per job (with a null ``run_id``)."""
    alerts = F.array(
        _quality_alert(thresholds),
        _volume_alert(thresholds),
        _runtime_alert(thresholds),
    )
    run_alerts_df = runs.select("job_name", "run_id", F.explode(alerts).alias("alert"))
    job_alerts_df = runs.groupBy("job_name").agg(
        _freshness_alert(thresholds, checked_at).alias("alert")
    )
    return (
        run_alerts_df.unionByName(job_alerts_df, allowMissingColumns=True)
        .filter(F.col("alert").isNotNull())
        .withColumn("severity", map_code("alert", ALERT_SEVERITIES))
    )


def error_fingerprints(runs: DataFrame) -> DataFrame:
    """Group failures by exception and failing line of code, with the latest successful fix for each group.

    The fingerprint excludes paths and line numbers, so it is stable across deployments and jobs.
    """
    lines = F.array_remove(
        F.transform(F.split("error_text", r"[\r\n]+"), lambda line: strip(line, " \t")),
        "",
    )
    code_lines = F.filter(
        "lines", lambda line: ~any_of(map(line.startswith, LOCATION_PREFIXES))
    )
    exception_line = F.coalesce(F.try_element_at("lines", F.lit(-1)), F.lit(""))
    context = F.coalesce(F.try_element_at(code_lines, F.lit(-2)), F.lit(""))
    fingerprint = F.substring(F.md5(F.concat_ws(" | ", exception_line, context)), 1, 12)
    return (
        get_failed_runs(runs)
        .withColumn("lines", lines)
        .withColumns({"fingerprint": fingerprint, "exception_line": exception_line})
        .groupBy("fingerprint")
        .agg(
            F.min("exception_line").alias("exception_line"),
            F.count("*").alias("occurrences"),
            F.count_distinct("job_name").alias("job_count"),
            F.max("started_at").alias("last_seen_at"),
            F.max_by(
                "fix_text",
                F.when(F.col("fix_succeeded"), F.struct("started_at", "run_id")),
            ).alias("latest_fix"),
        )
    )


def get_failed_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with a non-null ``error_text``."""
    return runs.filter(F.col("error_text").isNotNull())


def get_latest_failures(
    runs: DataFrame, k: int = 10, preview_length: int = 80
) -> DataFrame:
    """Return the ``k`` most recent failures with a preview of each error, newest first."""
    return top_k(
        get_failed_runs(runs), k, F.desc("started_at"), F.desc("run_id")
    ).select(
        "place",
        "run_id",
        "job_name",
        "started_at",
        F.concat(F.substring("error_text", 1, preview_length), F.lit("...")).alias(
            "error_preview"
        ),
        is_true(F.col("fix_succeeded")).alias("fix_worked"),
    )


def delivery_completeness(
    lines: DataFrame,
    required_files: Sequence[str] = ("am.csv", "pm.csv"),
    optional_files: Sequence[str] = ("extra.csv",),
) -> DataFrame:
    """Return the file delivery status for every sender and every date in the table's date range.

    The status is ``missing`` if no expected file arrived, ``complete`` if all required files did, ``master`` if all
    optional files did too, and ``partial`` otherwise. Expected file names must be given in lowercase.
    """
    expected_files = [*required_files, *optional_files]
    file_name = F.lower(F.substring_index("source_file", "/", -1))
    received_flags = {file: F.bool_or(file_name == file) for file in expected_files}
    status_conditions = {
        "master": all_of(received_flags.values()),
        "complete": all_of(received_flags[file] for file in required_files),
        "partial": any_of(received_flags.values()),
    }
    deliveries_df = materialize(
        lines.groupBy(
            "sender", F.col("landed_at").cast("date").alias("delivery_date")
        ).agg(
            sum(flag.cast("int") for flag in received_flags.values()).alias(
                "files_found"
            ),
            first_matching_label(status_conditions).alias("delivery_status"),
        )
    )
    date_spine = deliveries_df.agg(
        F.sequence(F.min("delivery_date"), F.max("delivery_date"))
    ).scalar()
    return (
        deliveries_df.select("sender")
        .distinct()
        .withColumn("dates", date_spine)
        .select("sender", F.explode("dates").alias("delivery_date"))
        .join(deliveries_df, ["sender", "delivery_date"], "left")
        .fillna({"files_found": 0, "delivery_status": "missing"})
    )


def _quality_alert(thresholds: ServiceLevels) -> Column:
    row_count = _as_decimal("row_count")
    passed_rows = _as_decimal("passed_rows")

    def is_pass_rate_below(threshold_pct: float) -> Column:
        return passed_rows * F.signum(row_count).cast("int") * 100 < F.abs(
            row_count
        ) * exact(threshold_pct)

    return first_matching_label(
        {
            "quality_threshold_breach": is_pass_rate_below(
                thresholds.quality_breach_pct
            ),
            "quality_slightly_below_threshold": is_pass_rate_below(
                thresholds.quality_target_pct
            ),
        }
    )


def _volume_alert(thresholds: ServiceLevels) -> Column:
    row_count, min_rows, max_rows = map(
        _as_decimal, ("row_count", "min_rows", "max_rows")
    )
    margin = exact(thresholds.near_bounds_pct)
    return first_matching_label(
        {
            "row_count_out_of_bounds": (row_count < min_rows) | (row_count > max_rows),
            "row_count_near_bounds": (row_count * 100 <= min_rows * (100 + margin))
            | (row_count * 100 >= max_rows * (100 - margin)),
        }
    )


def _runtime_alert(thresholds: ServiceLevels) -> Column:
    warning_cutoff = F.col("started_at") + timedelta(
        minutes=thresholds.runtime_warning_minutes
    )
    return F.when(F.col("completed_at") >= warning_cutoff, "runtime_approaching_limit")


def _freshness_alert(thresholds: ServiceLevels, checked_at: datetime) -> Column:
    cutoff = timestamp_ntz_literal(
        checked_at - timedelta(hours=thresholds.freshness_hours)
    )
    is_fresh = (F.col("run_status") == "SUCCESS") & F.col("completed_at").between(
        cutoff, timestamp_ntz_literal(checked_at)
    )
    return F.when(F.count_if(is_fresh) == 0, "data_freshness_breach")


def _as_decimal(count: str) -> Column:
    """Cast a count column to decimal, so cross-multiplied ratios avoid overflow and rounding errors at a threshold."""
    return F.col(count).cast("decimal(20,0)")

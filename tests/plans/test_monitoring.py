import json
from datetime import datetime, timedelta

import pytest

from ledgerlake.config import load_config
from ledgerlake.operators.table_checks import ChecksFailed
from ledgerlake.plans.monitoring import jobs, operations
from ledgerlake.plans.quality import jobs as quality
from ledgerlake.plans.quality.rules import quality_scorecard
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.tables import SCHEMAS
from tests.support import collect_as_dict, read_json_records, march, rows, table

NOON = datetime(2024, 3, 31, 12)


def test_strict_scan_writes_results_before_raising(spark, awkward_dir, tmp_path):
    with pytest.raises(ChecksFailed, match="duplicate_transaction_id"):
        quality.contract_scan(spark, awkward_dir, output_dir=str(tmp_path), strict=True)
    totals = json.loads((tmp_path / "contract_scan" / "totals.json").read_text())
    assert (
        totals["passed"] + totals["failed"]
        == spark.read.parquet(f"{tmp_path}/contract_scan/results").count()
    )


def test_quality_score_is_100_only_for_clean_batch(spark):
    records = [
        ("flawless", "a"),
        ("gap", "a"),
        ("gap", None),
        ("copies", "a"),
        ("copies", "a"),
    ]
    batches_df = create_local_df(spark, records, "batch string, id string")
    scores = collect_as_dict(
        quality_scorecard(batches_df, ["id"], "id", "batch"),
        "batch",
        "overall_quality_score",
    )
    assert scores["flawless"] == 100 > max(scores["gap"], scores["copies"])
    schema_mismatch_df = quality_scorecard(batches_df, ["id", "amount"], "id", "batch")
    assert schema_mismatch_df.filter(
        "schema_match = 1 OR overall_quality_score = 100"
    ).isEmpty()


def test_morning_report_writes_all_sections(spark, awkward_dir, tmp_path):
    jobs.morning_health_report(spark, awkward_dir, output_dir=str(tmp_path))
    sections = {
        path.name: read_json_records(path)
        for path in (tmp_path / "morning_report").iterdir()
    }
    (summary,) = sections["summary"]
    assert (
        sum(status["row_count"] for status in sections["status_counts"])
        == summary["silver_rows"]
    )
    assert (len(sections["null_rates"]), len(sections["drift"])) == (7, 5)


def test_schema_evolution_writes_report_but_no_data_when_column_is_removed(
    spark, awkward_dir, tmp_path
):
    expected_schema = SCHEMAS["settlements"] + ", batch_ref string"
    result_df = jobs.evolve_table(
        spark,
        awkward_dir,
        output_dir=str(tmp_path),
        table="settlements",
        expected=expected_schema,
    )
    assert rows(result_df) == [("batch_ref", "HALT", "BREAKING", None, 0)]
    assert not list(tmp_path.rglob("*.parquet"))
    assert (
        read_json_records(tmp_path)[0]["migration_notes"][0]["column_name"]
        == "batch_ref"
    )


def test_slo_alerts_at_threshold_boundaries(spark):
    healthy_run = {
        "run_status": "SUCCESS",
        "started_at": NOON,
        "completed_at": NOON,
        "row_count": 1000,
        "passed_rows": 999,
    }
    one_day_ago = NOON - timedelta(hours=24)
    cases = {
        "fine": {
            "started_at": one_day_ago,
            "completed_at": one_day_ago,
            "min_rows": 909,
            "max_rows": 1112,
        },
        "data_freshness_breach": {
            "completed_at": one_day_ago - timedelta(microseconds=1)
        },
        "quality_slightly_below_threshold": {"passed_rows": 998},
        "quality_threshold_breach": {"passed_rows": 997},
        "row_count_near_bounds": {"max_rows": 1000},
        "row_count_out_of_bounds": {"min_rows": 1001},
        "runtime_approaching_limit": {"started_at": NOON - timedelta(minutes=110)},
    }
    runs_df = table(
        spark,
        "job_runs",
        *[{**healthy_run, "job_name": name, **case} for name, case in cases.items()],
    )
    alerts_df = operations.slo_alerts(
        runs_df, NOON, operations.ServiceLevels(**load_config("service_levels"))
    )
    assert collect_as_dict(alerts_df, "job_name", "alert") == {
        name: name for name in cases if name != "fine"
    }


def test_error_fingerprints_ignore_paths_and_line_endings_and_report_latest_successful_fix(
    spark,
):
    # These tracebacks are synthetic test data.
    unix_traceback = (
        'Traceback:\n  File "a.py", line 1\n    load(x)\n    ^^^^\nKeyError: x'
    )
    windows_traceback = (
        'Traceback:\r\n  File "b.py", line 9\r\n\tload(x)\r\n\r\nKeyError: x\r\n'
    )
    attempts = [
        (unix_traceback, "rename", True),
        (windows_traceback, "restore", True),
        (unix_traceback, "retry", False),
        ("save(x)\nKeyError: x", None, None),
    ]
    records = [
        {
            "run_id": run_id,
            "started_at": NOON,
            "error_text": error,
            "fix_text": fix,
            "fix_succeeded": succeeded,
        }
        for run_id, (error, fix, succeeded) in enumerate(attempts)
    ]
    fingerprints_df = operations.error_fingerprints(table(spark, "job_runs", *records))
    assert rows(fingerprints_df, "occurrences", "exception_line", "latest_fix") == [
        (1, "KeyError: x", None),
        (3, "KeyError: x", "restore"),
    ]


def test_reports_day_without_files_as_missing(spark):
    files_by_day = {
        1: ["AM.csv", "pm.csv", "extra.csv"],
        3: ["am.csv", "pm.csv", "pm.csv"],
        4: ["extra.csv", "notes.csv"],
    }
    records = [
        {
            "sender": "s",
            "source_file": f"s/{day}/{filename}",
            "landed_at": datetime(2024, 3, day),
        }
        for day, filenames in files_by_day.items()
        for filename in filenames
    ]
    report_df = operations.delivery_completeness(
        table(spark, "csv_transactions", *records)
    )
    expected = {
        march(1): "master",
        march(2): "missing",
        march(3): "complete",
        march(4): "partial",
    }
    assert collect_as_dict(report_df, "delivery_date", "delivery_status") == expected

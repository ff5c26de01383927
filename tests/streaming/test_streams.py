"""Run each stream on edge-case rows across micro-batches and restarts, and compare with a plain Python reference."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.operators.expectations import Expectation
from ledgerlake.session import overridden
from ledgerlake.sources import scratch
from ledgerlake.streaming import batches, jobs, quality_gate
from tests.support import collect_as_dict, sort_rows, rows


def read_records(data_dir, table_name):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.to_pylist(), arrow_table.schema


def split_into_thirds(records):
    return [
        records[start:end]
        for start, end in pairwise(len(records) * step // 3 for step in range(4))
    ]


def has_status(record, status):
    return (record["status"] or "").upper() == status


@pytest.fixture
def feed(awkward_dir):
    records, _ = read_records(awkward_dir, "raw_transactions")
    return sorted(
        records,
        key=lambda record: (record["ingestion_timestamp"], record["ingest_seq"]),
    )


@pytest.fixture
def run_stream(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job after each input batch lands. The second batch fails between write and commit, then is retried."""

    @contextmanager
    def crash_before_commit(session):
        with scratch.scratch_scope(session):
            yield
        raise OSError("stopped after writing the batch")

    def run(job, table, input_batches):
        _, schema = read_records(awkward_dir, table)
        (tmp_path / f"{table}.parquet").mkdir()
        (tmp_path / "merchants.parquet").write_bytes(
            Path(awkward_dir, "merchants.parquet").read_bytes()
        )
        for index, records in enumerate(input_batches):
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                tmp_path / f"{table}.parquet" / f"{index}.parquet",
            )
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped after"
                ):
                    patch.setattr(batches, "scratch_scope", crash_before_commit)
                    job(spark, str(tmp_path), output_dir=f"{tmp_path}/output")
            result_df = job(spark, str(tmp_path), output_dir=f"{tmp_path}/output")
        return result_df

    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        yield run


def test_deduplicates_replays_across_batches_and_restarts(run_stream, feed):
    def is_replay(index, record):
        return record["transaction_id"] is not None and any(
            earlier["transaction_id"] == record["transaction_id"]
            and record["ingestion_timestamp"] - earlier["ingestion_timestamp"]
            <= timedelta(minutes=10)
            for earlier in feed[:index]
        )

    first, second, third = split_into_thirds(feed)
    deduplicated_df = run_stream(
        jobs.stream_replay_dedup, "raw_transactions", [first, second, [], third]
    )
    expected = [
        [record["ingest_seq"]]
        for index, record in enumerate(feed)
        if not is_replay(index, record)
    ]
    assert rows(deduplicated_df, "ingest_seq") == sort_rows(expected)
    assert len(expected) < len(feed)


def test_alerts_remain_only_for_windows_with_final_failure_rate_above_threshold(
    run_stream, feed
):
    windows = defaultdict(list)
    for record in feed:
        event_time = record["txn_timestamp"]
        is_on_time = event_time and abs(
            record["ingestion_timestamp"] - event_time
        ) <= timedelta(hours=24)
        if is_on_time and record["merchant_id"] is not None:
            window_start = event_time.replace(minute=0, second=0, microsecond=0)
            windows[record["merchant_id"], window_start].append(
                has_status(record, "FAILED")
            )

    alerts_df = run_stream(
        jobs.stream_failure_spikes, "raw_transactions", split_into_thirds(feed)
    )
    expected = [
        (*key, len(failed), sum(failed))
        for key, failed in windows.items()
        if sum(failed) * 10 > len(failed) * 3
    ]
    assert rows(alerts_df.drop("failure_rate_pct")) == sort_rows(expected) != []


def test_merchant_totals_handle_out_of_order_corrections(run_stream, feed):
    valid = [
        record
        for record in feed
        if record["transaction_id"] is not None and record["amount"] is not None
    ]
    latest_records = {
        record["transaction_id"]: record for record in valid if record["amount"] >= 0
    }.values()
    expected_counts = Counter(record["merchant_id"] for record in latest_records)
    expected_revenues = {
        merchant_id: sum(
            record["amount"]
            for record in latest_records
            if record["merchant_id"] == merchant_id and has_status(record, "COMPLETED")
        )
        for merchant_id in expected_counts
    }

    totals_df = run_stream(
        jobs.stream_merchant_revenue, "raw_transactions", split_into_thirds(feed)[::-1]
    )
    assert collect_as_dict(totals_df, "merchant_id", "txn_count") == expected_counts
    assert (
        collect_as_dict(totals_df, "merchant_id", "total_revenue") == expected_revenues
    )


def test_quality_gate_routes_each_line_once_and_records_one_decision_per_file(
    spark, run_stream, awkward_dir, tmp_path
):
    files = defaultdict(list)
    for line in read_records(awkward_dir, "csv_transactions")[0]:
        files[line["source_file"]].append(line)
    expected = {}
    for lines in files.values():
        id_counts = Counter(line["transaction_id"] for line in lines)
        invalid_ids = {
            line["line_id"]
            for line in lines
            if id_counts[line["transaction_id"]] > 1
            or not (line["transaction_id"] or "").strip(" \t\r\n")
        }
        file_status = "rejected" if len(invalid_ids) * 5 > len(lines) else "loaded"
        expected |= {
            line["line_id"]: (
                "quarantined" if line["line_id"] in invalid_ids else file_status
            )
            for line in lines
        }

    input_batches = [
        [line for lines in chunk for line in lines]
        for chunk in split_into_thirds(list(files.values()))
    ]
    decisions_df = run_stream(
        jobs.stream_quality_gate, "csv_transactions", input_batches
    )
    assert (
        collect_as_dict(
            quality_gate.read_lines(spark, f"{tmp_path}/output"),
            "line_id",
            "destination",
        )
        == expected
    )
    assert set(expected.values()) == {"loaded", "quarantined", "rejected"}
    assert collect_as_dict(decisions_df, "source_file", "total_rows") == {
        name: len(lines) for name, lines in files.items()
    }


def test_quality_gate_processes_csv_files_on_arrival_and_cleans_up_scratch_tables(
    as_if_huge, spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    scratch_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    initial_paths = set(scratch_dir.iterdir())
    lines_df = batches.read_csv_stream(spark, str(input_dir), ["id", "note"])
    query = quality_gate.start(
        lines_df,
        [Expectation("unique", "id", "critical")],
        output_dir,
        every="100 milliseconds",
    )
    try:
        for name, content in {
            "am.csv": 'id,note\nA,"two\nlines"\n',
            "pm.csv": "id,note\nA,x\nB,y\nB,z\n",
        }.items():
            (tmp_path / name).write_text(content)
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()

    destinations = collect_as_dict(
        quality_gate.read_lines(spark, output_dir), "note", "destination"
    )
    assert destinations == {
        "two\nlines": "loaded",
        "x": "rejected",
        "y": "quarantined",
        "z": "quarantined",
    }
    assert set(scratch_dir.iterdir()) == initial_paths

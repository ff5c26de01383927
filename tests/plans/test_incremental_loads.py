"""Tests for repeated incremental loads from a growing feed."""

import json
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from ledgerlake.operators.schema_change import SchemaHalt
from ledgerlake.plans.feeds import jobs as feeds
from ledgerlake.plans.medallion import gold
from ledgerlake.plans.medallion.jobs import silver_incremental_load
from ledgerlake.plans.monitoring.jobs import merge_csv_batch
from ledgerlake.plans.quality import jobs as quality
from ledgerlake.plans.silver import ARRIVAL_ORDER, get_silver_table, with_run_date
from ledgerlake.session import overridden
from ledgerlake.sources.parquet import build_date_filter
from ledgerlake.sources.tables import read_table
from tests.support import (
    make_raw_transactions,
    list_parquet_files,
    get_executed_plan,
    march,
    rows,
    write_input_tables,
    table,
)

DAILY_JOBS = (
    feeds.fee_analysis,
    feeds.compliance_daily_summary,
    feeds.merchant_risk_scores,
    feeds.settlement_reconciliation,
    quality.quality_scorecard,
    quality.contract_scan,
)


def on(day, **overrides):
    return {
        "transaction_date": march(day),
        "ingestion_timestamp": datetime(2024, 3, day, 9),
        **overrides,
    }


def write_feed_tables(spark, folder, *records):
    return write_input_tables(
        folder,
        raw_transactions=make_raw_transactions(spark, *records),
        settlements=table(spark, "settlements"),
    )


@pytest.fixture(scope="module")
def three_days(spark, tmp_path_factory):
    """Write a three-day feed in which a correction on day 3 changes the date of day 2's only transaction."""
    return write_feed_tables(
        spark,
        tmp_path_factory.mktemp("feed"),
        on(1),
        on(2),
        on(3),
        on(3, transaction_id="T1"),
    )


def test_incremental_load_keeps_rows_with_same_timestamp_across_runs(spark, tmp_path):
    for num_rows in (1, 2):
        feed_dir = write_feed_tables(
            spark, tmp_path / f"feed_{num_rows}", *[on(1)] * num_rows
        )
        silver_df = silver_incremental_load(
            spark, feed_dir, output_dir=f"{tmp_path}/lake", load_dates=()
        )
    assert rows(silver_df, "transaction_id") == [("T0",), ("T1",)]


def test_lifetime_value_is_recomputed_for_changed_customers_only(spark, tmp_path):
    silver = get_silver_table(spark, f"{tmp_path}/silver", ["customer_id"])
    merchants_df = table(spark, "merchants")
    silver.upsert(
        make_raw_transactions(
            spark,
            *[
                {"customer_id": customer_id}
                for customer_id in ("leaves", "stays", None)
            ],
        ),
        ARRIVAL_ORDER,
    )
    gold.refresh_gold(silver, merchants_df, str(tmp_path))
    silver.upsert(
        make_raw_transactions(spark, on(2, customer_id=None, amount=Decimal(50))),
        ARRIVAL_ORDER,
    )

    with patch.object(gold, "customer_ltv", wraps=gold.customer_ltv) as ltv_spy:
        gold.refresh_gold(silver, merchants_df, str(tmp_path))
    assert rows(*ltv_spy.call_args.args, "customer_id") == [(None,), (None,)]
    assert rows(spark.read.parquet(f"{tmp_path}/customer_ltv")) == rows(
        gold.customer_ltv(silver.read())
    )


@pytest.mark.parametrize("job", DAILY_JOBS)
def test_single_date_run_rewrites_only_its_partition(spark, three_days, tmp_path, job):
    job(spark, three_days, output_dir=str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    job(spark, three_days, output_dir=str(tmp_path), run_date=march(3))
    assert {
        file.parent.name.partition("=")[2]
        for file in files_before ^ list_parquet_files(tmp_path)
    } == {"2024-03-03"}


def test_run_date_filter_is_pushed_down_as_timestamp_range(spark, three_days):
    feed_df = with_run_date(read_table(spark, three_days, "raw_transactions"))
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_executed_plan(
            feed_df.filter(build_date_filter("run_date", [march(1), march(2)]))
        ).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(ingestion_timestamp,2024-03-01T00:00)" in pushed_filters
    assert "LessThan(ingestion_timestamp,2024-03-03T00:00)" in pushed_filters


def test_daily_feeds_refresh_only_affected_partitions(spark, three_days, tmp_path):
    feeds.daily_feeds(
        spark, three_days, output_dir=str(tmp_path), run_date=march(2), backfill=True
    )
    files_before = list_parquet_files(tmp_path)
    summary = rows(
        feeds.daily_feeds(
            spark, three_days, output_dir=str(tmp_path), run_date=march(3)
        )
    )
    assert [row[1:] for row in summary if row[0] == "fee_analysis"] == [
        (march(1), 1, 1),
        (march(3), 1, 2),
    ]
    assert [row[2:] for row in summary if row[0] == "contract_scan"] == [
        (8, 1),
        (8, 1),
        (8, 2),
    ]
    assert not any(
        "2024-03-01" in str(file)
        for file in files_before ^ list_parquet_files(tmp_path)
    )
    assert (
        rows(
            feeds.daily_feeds(
                spark, three_days, output_dir=str(tmp_path), run_date=march(3)
            )
        )
        == summary
    )


def test_merge_csv_batch_evolves_schema_and_rejects_breaking_changes(spark, tmp_path):
    # Synthetic batches: 1 is the baseline, 2 renames one column and adds another, 3 drops the amount column.
    batches = {
        1: "line_id,landed_at,transaction_id,shop,amount\n1,2024-03-01,A,S1,5\n2,2024-03-01,B,S1,6\n3,2024-03-01,,S1,7",
        2: "city,amount,store,transaction_id,landed_at,line_id\nPune,8,S2,B,2024-03-02,4",
        3: "line_id,landed_at,transaction_id,store\n5,2024-03-03,A,S3",
    }

    def merge_batch(batch_no):
        (tmp_path / "batch.csv").write_text(batches[batch_no])
        options = {
            "table": f"{tmp_path}/lines",
            "batch_no": batch_no,
            "renames": {"store": "shop"},
        }
        merged_df = merge_csv_batch(spark, f"{tmp_path}/batch.csv", **options)
        return rows(merged_df.drop("line_id", "landed_at", "landed_on"))

    merge_batch(1)
    merged_rows = merge_batch(2)
    files_before = list_parquet_files(tmp_path / "lines")
    with pytest.raises(SchemaHalt):
        merge_batch(3)
    assert (
        merge_batch(1)
        == merged_rows
        == [("A", "S1", "5", 1, None), ("B", "S2", "8", 2, "Pune")]
    )
    assert list_parquet_files(tmp_path / "lines") == files_before
    reports = [
        json.loads((tmp_path / f"lines_drift/batch_{batch_no}.json").read_text())
        for batch_no in (2, 3)
    ]
    assert [list(report.values()) for report in reports] == [
        [["city"], {"store": "shop"}, [], "HIGH", "ADD_TO_SCHEMA"],
        [[], {"store": "shop"}, ["amount"], "BREAKING", "HALT"],
    ]

"""Check the physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest

from ledgerlake.cli import discover_jobs
from ledgerlake.plans.medallion import gold
from ledgerlake.plans.medallion.jobs import silver_incremental_load
from ledgerlake.plans.reports import jobs as reports
from ledgerlake.plans.silver import STORED_SILVER_SETTING, read_silver
from ledgerlake.session import overridden
from ledgerlake.sources.tables import read_table
from tests.support import get_executed_plan, rows

ROW_LEVEL_JOBS = [
    "triage_rows",
    "clean_text_values",
    "error_classification",
    "domain_violations",
]
JOIN_JOBS = [
    "semantic_measures",
    "merchant_summary",
    "customer_spend",
    "settlement_exceptions",
    "orphan_keys",
    "dormant_customers",
]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_executed_plan(reports.repeat_failure_customers(spark, awkward_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    expected_columns = {
        "transaction_id",
        "ingestion_timestamp",
        "ingest_seq",
        "amount",
        "customer_id",
        "status",
    }
    assert set(re.findall(r"(\w+)#", scanned_columns)) == expected_columns
    assert "GreaterThanOrEqual(amount,0.00)" in plan


def test_merchant_details_are_joined_after_aggregation(spark, awkward_dir):
    merchants_df = read_table(spark, awkward_dir, "merchants")
    plan = get_executed_plan(
        gold.merchant_daily_performance(read_silver(spark, awkward_dir), merchants_df)
    )
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")
    assert plan.count("Exchange hashpartitioning") == 2


def test_report_on_stored_silver_prunes_partitions_and_skips_deduplication(
    spark, awkward_dir, tmp_path
):
    initial_batch_df = read_table(spark, awkward_dir, "raw_transactions").filter(
        "ingestion_timestamp < '2024-03-02'"
    )
    initial_batch_df.write.parquet(f"{tmp_path}/earlier/raw_transactions.parquet")
    for data_dir in (f"{tmp_path}/earlier", awkward_dir):
        silver_incremental_load(spark, data_dir, output_dir=str(tmp_path))

    with overridden(spark, {STORED_SILVER_SETTING: f"{tmp_path}/silver_current"}):
        report_df = reports.top_merchants(spark, awkward_dir)
    assert rows(report_df) == rows(reports.top_merchants(spark, awkward_dir))
    plan = get_executed_plan(report_df)
    assert "PartitionFilters: [isnotnull(transaction_date" in plan
    assert "transaction_id" not in plan


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "ShuffleQueryStage|Python",
        get_executed_plan(discover_jobs()[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", JOIN_JOBS)
def test_large_table_joins_avoid_broadcasts_and_cartesian_products(
    as_if_huge, spark, awkward_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian",
        get_executed_plan(discover_jobs()[name](spark, awkward_dir)),
    )

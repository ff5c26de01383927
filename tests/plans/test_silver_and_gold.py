from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlake.plans.medallion import gold, jobs
from ledgerlake.plans.medallion.silver_load import append_after_cutoff
from ledgerlake.plans.silver import (
    get_latest_transactions,
    enrich_merchants,
    get_earliest_transactions,
)
from tests.support import make_raw_transactions, collect_as_dict, march, rows, table


@pytest.fixture
def merchants(spark):
    return table(spark, "merchants", {"merchant_id": "M1", "category": "Dining"})


def test_silver_drops_invalid_rows_but_keeps_zero_amounts_and_unmatched_merchants(
    spark, merchants
):
    raw_df = make_raw_transactions(
        spark,
        {"transaction_id": None},
        {"amount": Decimal(-50)},
        {"amount": None},
        {"amount": Decimal(0)},
        {"merchant_id": "M9", "status": "PENDING"},
    )
    silver_df = enrich_merchants(get_latest_transactions(raw_df), merchants)
    assert collect_as_dict(silver_df, "transaction_id", "quality_flag") == {
        "T3": "CLEAN",
        "T4": "UNMATCHED",
    }


def test_deduplication_uses_ingestion_order_and_ignores_invalid_updates(spark):
    later_timestamp = datetime(2024, 3, 2)
    raw_df = make_raw_transactions(
        spark,
        {
            "transaction_id": "T",
            "amount": Decimal(2),
            "ingestion_timestamp": later_timestamp,
        },
        {
            "transaction_id": "T",
            "amount": Decimal(3),
            "ingestion_timestamp": later_timestamp,
        },
        {
            "transaction_id": "T",
            "amount": Decimal(-4),
            "ingestion_timestamp": later_timestamp,
        },
        {"transaction_id": "T", "amount": Decimal(1)},
    )
    assert rows(get_latest_transactions(raw_df), "amount") == [(3,)]
    assert rows(get_earliest_transactions(raw_df), "amount") == [(1,)]


def test_pending_payments_count_in_failure_rate_denominator_but_not_revenue(
    spark, merchants
):
    silver_df = make_raw_transactions(
        spark,
        {"status": "completed"},
        {"status": "Failed"},
        {"status": "PENDING"},
        {"merchant_id": None, "status": None},
    )
    assert rows(gold.merchant_performance(silver_df, merchants, march(31))) == [
        ("M1", "", "Dining", "", march(31), 100, 3, 33.33),
        (None, "", "", "", march(31), 0, 1, 0.0),
    ]


def test_customer_ltv_computes_interpolated_median_and_preferred_method(
    any_size, spark
):
    payments = [(1, "UPI"), (2, "CREDIT_CARD"), (5, None), (100, None)]
    silver_df = make_raw_transactions(
        spark,
        *[
            {"amount": Decimal(amount), "payment_method": method}
            for amount, method in payments
        ],
    )
    assert rows(gold.customer_ltv(silver_df)) == [
        ("C1", 108, 4, 27.0, 3.5, march(1), march(1), "CREDIT_CARD")
    ]


def test_append_reports_row_counts_and_is_idempotent(spark, merchants, tmp_path):
    after_cutoff = {"transaction_date": march(2)}
    raw_df = make_raw_transactions(
        spark,
        {},
        {"transaction_date": None},
        after_cutoff,
        {**after_cutoff, "transaction_id": "T2"},
        {**after_cutoff, "amount": None},
    )
    reports = [
        append_after_cutoff(raw_df, merchants, f"{tmp_path}/silver", cutoff=march(1))
        for _ in range(2)
    ]
    assert reports == [
        {"fetched": 5, "after_cutoff": 3, "silver": 1, "inserted": inserted}
        for inserted in (1, 0)
    ]


def test_append_propagates_write_failure(spark, merchants, tmp_path):
    (tmp_path / "not_a_folder").write_text("")
    with pytest.raises(Exception, match="not_a_folder"):
        append_after_cutoff(
            make_raw_transactions(spark, {"transaction_date": march(2)}),
            merchants,
            f"{tmp_path}/not_a_folder/silver",
            march(1),
        )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (jobs.gold_daily_summary, "daily_summary"),
        (jobs.gold_merchant_daily, "merchant_performance"),
    ],
)
def test_single_date_rerun_overwrites_only_that_partition(
    spark, awkward_dir, tmp_path, job, folder
):
    full_load_rows = rows(job(spark, awkward_dir, output_dir=str(tmp_path)))
    files_before = set((tmp_path / folder).glob("*/*.parquet"))
    assert (
        rows(job(spark, awkward_dir, output_dir=str(tmp_path), run_date=march(7)))
        == full_load_rows
    )
    changed_files = files_before ^ set((tmp_path / folder).glob("*/*.parquet"))
    assert {file.parent.name for file in changed_files} == {
        "transaction_date=2024-03-07"
    }

from datetime import date
from decimal import Decimal

import pytest

from ledgerlake.plans.warehouse import jobs, merchant_kpis, payments, workforce
from tests.support import (
    make_raw_transactions,
    collect_as_dict,
    read_json_records,
    march,
    rows,
    table,
)

PERSONAL_COLUMNS = {
    "full_name",
    "email",
    "personal_email",
    "phone",
    "pan_number",
    "home_address",
    "date_of_birth",
}


@pytest.mark.parametrize(
    ("build", "dimension"),
    [
        (jobs.payments_warehouse_build, "dim_customers"),
        (jobs.workforce_warehouse_build, "dim_people"),
        (jobs.delivery_warehouse_build, "dim_users"),
    ],
)
def test_build_is_idempotent_and_dimension_excludes_raw_pii(
    spark, awkward_dir, tmp_path, build, dimension
):
    first_run_rows = rows(build(spark, awkward_dir, output_dir=str(tmp_path)))
    assert rows(build(spark, awkward_dir, output_dir=str(tmp_path))) == first_run_rows
    assert PERSONAL_COLUMNS.isdisjoint(
        spark.read.parquet(f"{tmp_path}/{dimension}").columns
    )


@pytest.mark.parametrize(
    "load",
    [jobs.fct_transactions_incremental, jobs.fct_payroll_ledger, jobs.fct_deliveries],
)
def test_incremental_load_without_new_data_rewrites_no_files(
    spark, awkward_dir, tmp_path, load
):
    load(spark, awkward_dir, output_dir=str(tmp_path), load_dates=[])
    files_before = set(tmp_path.rglob("*.parquet"))
    load(spark, awkward_dir, output_dir=str(tmp_path), load_dates=[])
    assert set(tmp_path.rglob("*.parquet")) == files_before != set()


def test_tier_lower_bounds_are_inclusive_and_no_recent_gmv_defaults_to_bronze(spark):
    gmv = {"M1": "1000000", "M2": "999999.99", "M3": "100000", "M4": "99999.99"}
    merchants_df = table(
        spark,
        "merchants",
        *[
            {"merchant_id": merchant_id, "is_active": True}
            for merchant_id in [*gmv, "M5"]
        ],
    )
    out_of_window_row = {
        "merchant_id": "M5",
        "amount": Decimal(10**7),
        "transaction_date": date(2024, 2, 29),
    }
    staged_df = make_raw_transactions(
        spark,
        out_of_window_row,
        *[
            {"merchant_id": merchant_id, "amount": Decimal(amount)}
            for merchant_id, amount in gmv.items()
        ],
    )
    performance_df = payments.compute_merchant_tier_30d(
        payments.compute_daily_gmv(staged_df, merchants_df), march(31)
    )
    tiers = collect_as_dict(
        payments.dim_merchants(merchants_df, performance_df),
        "merchant_id",
        "current_tier",
    )
    assert tiers == {
        "M1": "PLATINUM",
        "M2": "GOLD",
        "M3": "SILVER",
        "M4": "BRONZE",
        "M5": "BRONZE",
    }


def test_growth_is_null_on_first_day_and_after_zero_gmv(spark):
    staged_df = make_raw_transactions(
        spark,
        {},
        {"transaction_date": march(5), "status": "FAILED"},
        {"transaction_date": None},
    )
    growth_df = payments.compute_daily_revenue_growth(
        payments.compute_daily_gmv(
            staged_df, table(spark, "merchants", {"merchant_id": "M1"})
        )
    )
    assert collect_as_dict(growth_df, "transaction_date", "gmv_change") == {
        march(1): None,
        march(5): -100,
        None: 100,
    }
    assert collect_as_dict(growth_df, "transaction_date", "gmv_growth_pct") == {
        march(1): None,
        march(5): -100.0,
        None: None,
    }


def test_dim_people_keeps_tied_reviews_and_unreviewed_employees(spark):
    reviews = [
        {"review_cycle": cycle, "final_rating": rating}
        for cycle, rating in [("2023-H2", 4), ("2023-H1", 1), ("2023-H2", 4)]
    ]
    employees_df = table(
        spark,
        "workforce",
        {"emp_id": 1, "reviews": reviews},
        {"emp_id": 2, "reviews": [None, {"final_rating": 5}]},
    )
    dim_people_df = workforce.dim_people(employees_df, march(31))
    assert rows(dim_people_df, "emp_id", "latest_rating") == [
        (1, "4"),
        (1, "4"),
        (2, "NOT_REVIEWED"),
    ]


def test_staging_filter_for_test_merchants_is_case_sensitive(spark):
    raw_df = make_raw_transactions(
        spark,
        *[
            {"merchant_id": merchant_id}
            for merchant_id in ("TEST_1", "TESTX", "TEST", "test_1", None)
        ],
    )
    assert rows(merchant_kpis.stage_normalized_transactions(raw_df), "merchant_id") == [
        ("test",),
        ("test_1",),
    ]


def test_kpi_mart_reports_check_results_for_both_models(spark, awkward_dir, tmp_path):
    jobs.merchant_kpi_mart(spark, awkward_dir, output_dir=str(tmp_path))
    check_results = {
        record["check_name"]: record["passed"] for record in read_json_records(tmp_path)
    }
    assert (
        check_results["not_null_merchant_id"]
        and not check_results["unique_transaction_id"]
    )
    assert {"revenue_not_negative", "failure_rate_in_range"} <= set(check_results)

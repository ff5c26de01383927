import hashlib
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans.feeds import customers, finance, jobs, partners, risk
from ledgerlake.plans.silver import with_run_date
from tests.support import (
    make_raw_transactions,
    collect_as_dict,
    list_parquet_files,
    march,
    rows,
    table,
)

# Dummy salts for testing.
SALTS = {"P1": "first-salt", "P2": "second-salt", "P5": "unused-salt"}


def test_churn_risk_starts_at_fourteen_inactive_days(spark):
    silver_df = make_raw_transactions(
        spark,
        {"customer_id": "idle", "transaction_date": march(6)},
        {"customer_id": "idle", "transaction_date": march(21)},
        {"customer_id": "trying", "transaction_date": march(7), "status": "FAILED"},
    )
    assert collect_as_dict(
        customers.churn_risk(silver_df, march(20)), "customer_id", "at_risk"
    ) == {"idle": True, "trying": False}


def test_customer_segment_boundaries(spark):
    expected = {
        "5000.01": "VIP",
        "5000": "High",
        "1000": "High",
        "999.99": "Mid",
        "200": "Mid",
        "199.99": "Low",
    }
    silver_df = make_raw_transactions(
        spark, *[{"customer_id": spend, "amount": Decimal(spend)} for spend in expected]
    )
    assert (
        collect_as_dict(
            customers.customer_segments(silver_df, march(30)), "customer_id", "segment"
        )
        == expected
    )


def test_payment_is_attributed_once_to_latest_prior_promotion(spark):
    offers = [("Email", 10, march(2)), ("SMS", 20, march(2)), ("Push", 5, march(9))]
    promotions = [
        dict(zip(("channel", "discount_pct", "sent_date"), offer, strict=True))
        for offer in offers
    ]
    silver_df = make_raw_transactions(
        spark,
        {},
        {"transaction_date": march(2)},
        {"transaction_date": march(3), "status": "FAILED"},
    )
    attribution_df = customers.marketing_attribution(
        silver_df,
        table(spark, "customers", {"customer_id": "C1", "promotions": promotions}),
    )
    assert rows(attribution_df) == [("SMS", 1, 1, 100, 20.0, 4.0)]


def test_fees_round_half_up_and_are_null_for_unknown_methods(spark):
    silver_df = make_raw_transactions(
        spark,
        {"payment_method": "DEBIT_CARD", "amount": Decimal(1)},
        {"payment_method": "WALLET"},
    )
    fees_df = finance.fee_analysis(silver_df, {"DEBIT_CARD": 1.5})
    assert collect_as_dict(fees_df, "payment_method", "fee_amount") == {
        "DEBIT_CARD": Decimal("0.02"),
        "WALLET": None,
    }


def test_reconciliation_uses_latest_settlement_from_matching_gateway(spark):
    values = [
        ("T0", "G1", "5"),
        ("T0", "G1", "101"),
        ("T1", "G1", "101.01"),
        ("T2", "G1", None),
        ("T3", "G2", "100"),
    ]
    settlements = [
        {
            "settlement_no": settlement_no,
            "transaction_id": transaction_id,
            "gateway": gateway,
            "settled_amount": amount and Decimal(amount),
        }
        for settlement_no, (transaction_id, gateway, amount) in enumerate(values)
    ]
    reconciled_df = finance.reconcile(
        make_raw_transactions(spark, *[{"payment_gateway": "G1"}] * 4),
        table(spark, "settlements", *settlements * 2),
    )
    assert collect_as_dict(reconciled_df, "transaction_id", "match_status") == {
        "T0": "matched",
        "T1": "disputed",
        "T2": "disputed",
        "T3": "missing",
    }


def test_rolling_window_spans_calendar_days_not_rows(spark):
    silver_df = make_raw_transactions(
        spark,
        {"status": "FAILED"},
        {"transaction_date": march(7)},
        {"transaction_date": march(8)},
    )
    failure_rates = collect_as_dict(
        risk.merchant_risk_rolling(silver_df), "transaction_date", "failure_rate_pct"
    )
    assert failure_rates == {march(1): 100, march(7): 50}


def test_only_amounts_above_threshold_are_flagged_for_review(spark):
    flagged_df = risk.flag_for_review(
        make_raw_transactions(
            spark,
            {"amount": Decimal(50_000)},
            {"amount": Decimal("50000.01"), "status": "FAILED"},
        )
    )
    assert collect_as_dict(flagged_df, "transaction_id", "compliance_flag") == {
        "T0": "standard",
        "T1": "requires_review",
    }


def test_export_masks_rows_per_partner_and_quarantines_failed_day(
    spark, tmp_path, caplog
):
    next_day = {"ingestion_timestamp": datetime(2024, 3, 2)}
    raw_df = make_raw_transactions(
        spark,
        {},
        {"merchant_id": "M2"},
        {"amount": Decimal(0)},
        next_day,
        {**next_day, "merchant_id": None},
    )
    merchants_df = table(
        spark,
        "merchants",
        {"merchant_id": "M1", "partner_ids": ["P1", "P1", "P2", "P4", None]},
        {"merchant_id": "M2"},
    )
    feeds_df = partners.export_feeds(
        with_run_date(raw_df), merchants_df, SALTS, str(tmp_path)
    )

    masked_ids = {
        partner: hashlib.sha256(f"C1{SALTS[partner]}".encode()).hexdigest()
        for partner in ("P1", "P2")
    }
    assert collect_as_dict(feeds_df, "partner_id", "masked_customer_id") == masked_ids
    assert (
        "customer_id"
        not in spark.read.parquet(
            f"{tmp_path}/feeds/partner_id=P1/run_date=2024-03-01"
        ).columns
    )
    audit_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("audit", "quarantine")
    )
    assert rows(audit_df, "run_date", "abort_reason") == [
        (march(2), "null_merchant_rate")
    ]
    assert rows(quarantine_df, "transaction_id", "quarantine_reason") == [
        ("T4", "null_merchant")
    ]
    assert "partner P5 has no merchants" in caplog.text


def test_export_rerun_removes_stale_rows(spark, tmp_path):
    def run_export(records, partner_id, salts=SALTS, run_date=march(1)):
        raw_df = with_run_date(
            make_raw_transactions(
                spark, *records, {"ingestion_timestamp": datetime(2024, 3, 2)}
            )
        )
        merchants_df = table(
            spark, "merchants", {"merchant_id": "M1", "partner_ids": [partner_id]}
        )
        partners.export_feeds(raw_df, merchants_df, salts, str(tmp_path), run_date)
        nonempty_files = (
            file
            for file in list_parquet_files(tmp_path)
            if pq.read_metadata(file).num_rows
        )
        return {
            str(file.parent.relative_to(tmp_path)).replace(
                "/run_date=2024-03-0", " day "
            )
            for file in nonempty_files
        }

    other_day = "feeds/partner_id=P1 day 2"
    assert run_export([{}], "P1", run_date=None) == {
        other_day,
        "feeds/partner_id=P1 day 1",
    }
    assert run_export([{}], "P2") == {other_day, "feeds/partner_id=P2 day 1"}
    assert run_export([{}, {"merchant_id": None}], "P2") == {
        other_day,
        "audit day 1",
        "quarantine day 1",
    }
    assert run_export([{}], "P2") == {other_day, "feeds/partner_id=P2 day 1"}
    assert run_export([{}], "P2", salts={"P1": SALTS["P1"]}) == {other_day}


def test_export_rejects_demo_salts_when_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        jobs.partner_feed_export(spark, awkward_dir, output_dir=str(tmp_path))

"""Test reports on small synthetic inputs with hand-computed results for ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerlake.plans.feeds import jobs as feeds
from ledgerlake.plans.governance import jobs as governance
from ledgerlake.plans.ledger import jobs as ledger
from ledgerlake.plans.quality import jobs as quality
from ledgerlake.plans.reports import jobs as reports
from ledgerlake.plans.text import jobs as text
from ledgerlake.plans.warehouse import jobs as warehouse
from tests.support import make_raw_transactions, march, rows, write_input_tables, table


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as lists of records and return the selected columns of its output."""

    def run_job(job, *columns, payments=(), **records_by_table):
        tables = {
            name: table(spark, name, *records)
            for name, records in records_by_table.items()
        }
        data_dir = write_input_tables(
            tmp_path, raw_transactions=make_raw_transactions(spark, *payments), **tables
        )
        return rows(job(spark, data_dir), *columns)

    return run_job


def paid(amount, **fields):
    return {"amount": Decimal(amount), **fields}


def merchants(merchant_ids):
    return [{"merchant_id": merchant_id} for merchant_id in merchant_ids]


def test_top_refund_rate_returns_top_five_and_breaks_ties_by_id(run):
    payments = [{"merchant_id": merchant} for merchant in "ABCDEF"]
    payments += [
        {"merchant_id": merchant, "status": "refunded"} for merchant in "FFEB?"
    ]
    payments += [{"merchant_id": "E", "status": "PENDING"}]
    payments += [
        {"merchant_id": "D", "status": "REFUNDED", "transaction_date": date(2024, 4, 1)}
    ]
    ranked = run(
        reports.top_refund_rate, payments=payments, merchants=merchants("ABCDEF")
    )
    assert [row[1] for row in ranked] == list("FBEAC")
    assert [row[-1] for row in ranked] == pytest.approx([200 / 3, 50, 50, 0, 0])


def test_unusual_merchants_requires_at_least_median_volume(run):
    amounts = {
        "A": [10, 10],
        "B": [20, 40],
        "C": [30, 30, 30],
        "D": [50],
        "?": [999] * 5,
    }
    payments = [
        paid(amount, merchant_id=merchant)
        for merchant in amounts
        for amount in amounts[merchant]
    ]
    ranked = run(
        reports.unusual_merchants, payments=payments, merchants=merchants("ABCDE")
    )
    assert [row[1] for row in ranked] == list("ABC")
    assert [row[-1] for row in ranked] == pytest.approx([-(2**0.5), 0, 0])


def test_monthly_growth_requires_consecutive_months_and_is_zero_for_zero_baseline(run):
    amounts = {
        date(2023, 12, 31): 0,
        date(2024, 1, 1): 40,
        date(2024, 2, 29): 50,
        date(2024, 4, 1): 9,
        None: 9,
    }
    payments = [
        paid(amount, transaction_date=day) for day, amount in amounts.items()
    ] + [paid(9, payment_method="upi")]
    growth = run(
        reports.monthly_method_growth, "month_start", "growth_pct", payments=payments
    )
    assert growth == [(date(2024, 1, 1), 0), (date(2024, 2, 1), 25)]


def test_above_customer_average_returns_only_amounts_strictly_above_mean(run):
    amounts = {"varied": [10, 20, 30], "even": [5, 5], "single": [9], None: [1, 99]}
    payments = [
        paid(amount, customer_id=customer)
        for customer in amounts
        for amount in amounts[customer]
    ]
    assert run(reports.above_customer_average, payments=payments) == [
        ("T2", "varied", 30, 20)
    ]


def test_busiest_accounts_excludes_null_ids_and_small_merchant_payments(run):
    payments = [
        paid(100, customer_id=customer)
        for customer in ["f", *"fedcba", None, None, None]
    ]
    payments += [
        paid("100.01", merchant_id=merchant, customer_id=None)
        for merchant in ("M2", None)
    ]
    customers = [
        ("customer", rank, name, 2 if name == "f" else 1)
        for rank, name in enumerate("fabcd", start=1)
    ]
    assert run(reports.busiest_accounts, payments=payments) == [
        *customers,
        ("merchant", 1, "M2", 1),
    ]


def test_dormant_customers_have_no_transactions_in_last_thirty_days(run):
    customers = [
        {"customer_id": customer_id, "account_tier": "gold", "city": "VELMORA"}
        for customer_id in "ABCD"
    ]
    customers += [{"customer_id": "E", "city": "Velmora"}]
    txn_dates = [("A", march(1)), ("B", march(2)), ("C", date(2024, 4, 1)), ("C", None)]
    payments = [
        {"customer_id": customer_id, "transaction_date": day}
        for customer_id, day in txn_dates
    ]
    dormant = run(
        feeds.dormant_customers,
        "customer_id",
        "last_txn_date",
        payments=payments,
        customers=customers,
    )
    assert dormant == [("A", march(1)), ("C", None), ("D", None)]


def test_merchant_is_suspicious_only_when_failure_rate_exceeds_thirty_percent(run):
    counts = {"A": 10, "B": 9, None: 3}
    payments = [
        {"merchant_id": m, "status": "failed" if n < 3 else None}
        for m in counts
        for n in range(counts[m])
    ]
    assert [row[2:] for row in run(feeds.merchant_risk_scores, payments=payments)] == [
        (10, 3, 30, False, "MEDIUM"),
        (9, 3, 33.33, True, "LOW"),
    ]


def test_amount_is_outlier_only_when_it_exceeds_three_times_mean(run):
    payments = [
        paid(31),
        paid(30),
        paid(9, transaction_date=date(2024, 4, 1)),
        paid(0, transaction_date=None),
    ]
    payments += [paid(0, transaction_date=march(31))] * 3
    flags = run(
        quality.outlier_rows,
        "transaction_id",
        "amount_outlier",
        "future_date",
        payments=payments,
    )
    assert flags == [("T0", True, False), ("T2", False, True)]


def test_user_behaviour_uses_latest_order_versions_and_ratings(run):
    def make_order(change_no, order_id, hour, **fields):
        timestamps = {
            "loaded_at": datetime(2024, 3, 2),
            "order_placed_at": datetime(2024, 3, 1, hour, 59),
        }
        return {
            "change_no": change_no,
            "order_id": order_id,
            "user_id": "U",
            "outlet_id": "M1",
            **timestamps,
            **fields,
        }

    ratings = [{"food_rating": 5, "rated_at": datetime(2024, 3, 2)}, {"food_rating": 1}]
    orders = [
        make_order(1, 1, 3, final_amount_paid=Decimal(99), payment_method="UPI"),
        make_order(
            2,
            1,
            10,
            final_amount_paid=Decimal(10),
            payment_method="UPI",
            ratings=ratings,
        ),
        *[make_order(3, 2, 13, payment_method="CASH", order_status="cancelled")] * 2,
        make_order(4, None, 23),
    ]
    expected = ("U", 2, 10, datetime(2024, 3, 1, 13, 59), 1, "CASH", 11.5, 1, None, 5)
    assert run(warehouse.user_behaviour, delivery_orders=orders) == [expected]


def test_ledger_anomaly_total_excludes_negative_amounts(run):
    columns = (
        "transaction_id",
        "merchant_name",
        "customer_id",
        "transaction_amount",
        "transaction_timestamp",
    )
    entries = [
        ("A", "Shop", "C", Decimal(0), "2024-03-01 10:00:00"),
        ("A", "Shop Ltd", "", Decimal(-1), "01-03-2024"),
        (None, "SHOP", None, None, "2099-01-01 00:00:00"),
        (None, None, "C", Decimal(1), None),
    ]
    records = [
        dict(zip(columns, entry, strict=True), entry_no=n)
        for n, entry in enumerate(entries)
    ]
    assert run(ledger.ledger_anomaly_counts, ledger_entries=records) == [
        (4, 1, 2, 1, 1, 1, 2, 2, 9)
    ]


# Synthetic model replies, each with a human verdict and a customer ID.
REPLIES = [
    ('Sure: {"decision": "FRAUD", "confidence": 0.9}', "FRAUD", "A"),
    ('{"decision": "fraud", "confidence": 0.6}', "FRAUD", "A"),
    ('{"decision": "FRAUD", "confidence": 0.5}', "LEGITIMATE", "B"),
    ('{"decision": "FRAUD", "confidence": "0.99"}', None, "C"),
    ('{"decision": "FRAUD"', "FRAUD", None),
]
SPANS = [
    {
        "span_id": n,
        "span_kind": "LLM",
        "reply": reply,
        "verdict": verdict,
        "customer_id": customer,
        "input_tokens": 2,
    }
    for n, (reply, verdict, customer) in enumerate(REPLIES)
]


def test_decision_accuracy_is_case_sensitive(run):
    spans = [*SPANS, {"span_id": 9, "span_kind": "TOOL", "latency_ms": 7}]
    assert run(text.decision_accuracy, model_traces=spans) == [
        ("LLM", None, 5, 4, 1, 1, 0.25, 10, 0),
        ("TOOL", None, 1, 0, 0, 0, None, 0, 7),
    ]


def test_confidence_equal_to_threshold_is_flagged(run):
    impact = [row[1:] for row in run(text.fraud_threshold_impact, model_traces=SPANS)]
    assert impact == [
        (3, 2, 1, 2, 1),
        (2, 1, 0, 2, 1),
        *[(1, 1, 0, 1, 2)] * 3,
        (0, 0, 0, 0, 3),
    ]


def test_pii_surface_counts_tables_columns_and_values(run):
    def summarize_pii(spark, data_dir):
        return governance.pii_surface(
            spark, data_dir, tables=["customers", "merchants"]
        )

    customers = [{"email": "a@example.org"}, {"email": "none"}, {}]
    merchant_records = [{"contact_email": "b@example.org", "city": "c@example.org"}] + [
        {"city": "Pune"}
    ] * 4
    summary = run(summarize_pii, customers=customers, merchants=merchant_records)
    assert summary == [
        (
            "Confidential",
            "email_address",
            2,
            2,
            3,
            "customers.email,merchants.contact_email",
        )
    ]

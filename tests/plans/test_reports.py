from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import measures
from ledgerlake.plans.measures import (
    MeasureRequest,
    query_measures,
    evaluate_measure_requests,
)
from ledgerlake.plans.reports import jobs
from ledgerlake.plans.reports.audit import RequestRejectedError
from ledgerlake.plans.reports.questions import ask
from ledgerlake.plans.silver import read_silver
from ledgerlake.sources.tables import read_table
from tests.support import (
    make_raw_transactions,
    collect_as_dict,
    read_json_records,
    march,
    rows,
    get_sample_data_dir,
    table,
)


def test_batched_measure_requests_match_individual_queries(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_transactions")
    measure_names = [
        *measures.COUNTS,
        *measures.AMOUNTS,
        *measures.RATIOS,
        *measures.DISTINCT_COUNTS,
    ]
    is_upi = F.col("payment_method") == "UPI"
    batched_df = evaluate_measure_requests(
        raw_df,
        measure_names,
        {"overall": MeasureRequest(), "upi": MeasureRequest("currency", is_upi)},
    )
    assert rows(batched_df.filter("request = 'overall'"), *measure_names) == rows(
        query_measures(raw_df, measure_names)
    )
    by_currency_df = query_measures(
        raw_df.fillna({"currency": "UNKNOWN"}), measure_names, ["currency"], is_upi
    )
    assert rows(batched_df.filter("request = 'upi'").drop("request")) == rows(
        by_currency_df
    )


def test_rejects_unknown_measure(spark):
    with pytest.raises(ValueError, match="profit"):
        query_measures(make_raw_transactions(spark), ["profit"])


@pytest.fixture
def asked(spark, tmp_path):
    silver_df = make_raw_transactions(
        spark,
        {},
        {"status": "failed", "transaction_date": march(2)},
        {"merchant_id": "M2", "amount": Decimal(250), "payment_method": "CREDIT_CARD"},
    )
    merchants_df = table(
        spark,
        "merchants",
        {"merchant_id": "M1", "merchant_name": "One"},
        {"merchant_id": "M2", "merchant_name": "Two"},
    )
    return lambda question: rows(
        ask(silver_df, merchants_df, question, march(8), str(tmp_path))
    )


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        ("How many payments are there overall?", [(3,)]),
        ("How many payments failed?", [(1,)]),
        ("What revenue was generated across all merchants?", [(350,)]),
        ("Which merchant earned the most revenue?", [(1, "Two", 250)]),
        ("Which merchant had the lowest revenue in March 2024?", [(1, "One", 100)]),
        ("Which 2 merchants have the most payments?", [(1, "One", 2), (2, "Two", 1)]),
        ("List the failure rates per method", [("CREDIT_CARD", 0.0), ("UPI", 50.0)]),
        ("Show the daily UPI volume trend", [(march(1), 1), (march(2), 1)]),
        ("Which customers made more than 0 failed payments?", [("C1", 1)]),
        ("Merchants with revenue over 100 and under 1,000.50", [("Two", 250)]),
        ("Merchants with a failure rate over 60% in the last 7 days", [("One", 100.0)]),
    ],
)
def test_questions_are_answered_and_logged(asked, tmp_path, question, expected):
    assert asked(question) == expected
    (entry,) = read_json_records(tmp_path)
    assert (entry["question"], entry["outcome"], entry["row_count"]) == (
        question,
        "ANSWERED",
        len(expected),
    )


# The SQL injection attempt is synthetic test data.
@pytest.mark.parametrize(
    "question",
    [
        "Revenue; DROP TABLE merchants",
        "Revenue except UPI",
        "How many payments over 100 per merchant?",
        "Revenue above 100",
        "Merchants with revenue above -5",
        "Top 3 merchants by revenue and volume",
        "Show the merchants",
        "",
    ],
)
def test_unsupported_questions_are_rejected_and_logged(asked, tmp_path, question):
    with pytest.raises(RequestRejectedError):
        asked(question)
    assert [entry["outcome"] for entry in read_json_records(tmp_path)] == ["REFUSED"]


def test_run_sql_queries_silver_and_gold_and_preserves_sort_order(spark, awkward_dir):
    statement = """
        WITH counted AS (SELECT transaction_date, count(*) AS n FROM silver_transactions GROUP BY ALL)
        SELECT n, total_txns FROM counted JOIN gold_daily_summary USING (transaction_date) ORDER BY n DESC;"""
    silver_counts, gold_counts = zip(
        *jobs.run_sql(spark, awkward_dir, statement=statement).collect(), strict=True
    )
    assert list(silver_counts) == list(gold_counts) == sorted(gold_counts, reverse=True)


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW merchants", "SELECT 1; DROP VIEW merchants", "SELECT * FROM nowhere"],
)
def test_run_sql_requires_single_valid_query(spark, awkward_dir, statement):
    with pytest.raises(RequestRejectedError):
        jobs.run_sql(spark, awkward_dir, statement=statement)
    assert spark.catalog.tableExists("merchants")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_sample_data_dir("sf0.01") if request.param == "sample" else awkward_dir


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    amounts_by_customer = defaultdict(list)
    for customer_id, amount in rows(
        read_silver(spark, data_dir).dropna(subset="customer_id"),
        "customer_id",
        "amount",
    ):
        amounts_by_customer[customer_id].append(amount)
    estimates = collect_as_dict(
        jobs.customer_median_approx(spark, data_dir), "customer_id", "approx_median"
    )
    assert set(estimates) == set(amounts_by_customer)
    for customer_id, amounts in amounts_by_customer.items():
        ranked_amounts = enumerate(sorted(amounts), start=1)
        assert estimates[customer_id] in [
            amount
            for rank, amount in ranked_amounts
            if 0.49 * len(amounts) <= rank <= 0.51 * len(amounts) + 1
        ]


def test_approx_distinct_counts_are_within_tolerance_per_period(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_silver(spark, data_dir).dropna(subset="transaction_date").collect():
        for period in (
            ("day", row.transaction_date),
            ("month", row.transaction_date.replace(day=1)),
            ("all", None),
        ):
            rows_by_period[period].append(row)
    estimates = jobs.unique_customers_approx(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_period)
    for grain, period_start, row_count, *approx_counts in estimates:
        period_rows = rows_by_period[grain, period_start]
        exact_counts = [
            len({row[column] for row in period_rows} - {None})
            for column in ("customer_id", "merchant_id")
        ]
        assert row_count == len(period_rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)

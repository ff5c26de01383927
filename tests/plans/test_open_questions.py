"""Job-level tests for natural-language queries, comment search and text models. All user comments are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerlake.plans.reports.audit import RequestRejectedError
from ledgerlake.plans.reports.jobs import answer_plain_question
from ledgerlake.plans.text import jobs
from tests.support import (
    make_raw_transactions,
    collect_as_dict,
    rows,
    write_input_tables,
    table,
)

COMMENTS = [
    "an average meal - rider was rude",
    "Cold food, rider an hour late (had the rice bowl)",
    "great food but the rider was slow",
    "food cold",
    "cold food",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    orders = [
        {
            "change_no": n,
            "order_id": n,
            "loaded_at": datetime(2024, 3, 1),
            "ratings": [{"user_comment": comment}],
        }
        for n, comment in enumerate(COMMENTS)
    ]
    transactions_df = make_raw_transactions(
        spark,
        {},
        {
            "payment_method": "CREDIT_CARD",
            "amount": Decimal(30),
            "transaction_date": date(2024, 2, 29),
        },
        {
            "payment_method": "WALLET",
            "amount": Decimal(7),
            "transaction_date": date(2023, 12, 31),
        },
        {"status": "FAILED"},
    )
    tables = {
        "delivery_orders": table(spark, "delivery_orders", *orders),
        "merchants": table(spark, "merchants"),
    }
    return write_input_tables(
        tmp_path_factory.mktemp("questions"), raw_transactions=transactions_df, **tables
    )


@pytest.mark.parametrize(
    ("question", "answer"),
    [
        ("Compare UPI and credit card revenue", [("CREDIT_CARD", 30), ("UPI", 100)]),
        ("Revenue of UPI and credit cards combined", [(130,)]),
        (
            "Compare failed and completed transactions",
            [("COMPLETED", 3), ("FAILED", 1)],
        ),
        ("What was the revenue last month?", [(30,)]),
        ("What was the revenue in 2024?", [(130,)]),
        ("Revenue this year vs last year", [("2023", 7), ("2024", 130)]),
    ],
)
def test_question_returns_expected_answer(spark, folder, question, answer):
    assert rows(answer_plain_question(spark, folder, question=question)) == answer


@pytest.mark.parametrize(
    "question",
    ["Compare UPI and failed transactions", "Revenue last month and in 2023"],
)
def test_rejects_ambiguous_comparison(spark, folder, question):
    with pytest.raises(RequestRejectedError):
        answer_plain_question(spark, folder, question=question)


def test_extracts_summary_clause_and_returns_null_answer_for_irrelevant_comment(
    spark, folder
):
    assert rows(
        jobs.generative_text_columns(spark, folder), "order_id", "summary", "answer"
    )[:3] == [
        (0, "an average meal", None),
        (1, "Cold food", "rider an hour late"),
        (2, "great food", "the rider was slow"),
    ]


def test_semantic_search_matches_without_word_overlap_and_preserves_keys(spark, folder):
    matches_df = jobs.semantic_text_search(
        spark, folder, phrase="chilly supper, delayed courier", k=4
    )
    assert {order_id for order_id, _ in rows(matches_df, "order_id", "rating_no")} == {
        1,
        2,
        3,
        4,
    }


def test_semantic_search_accepts_custom_embedding_function(spark, folder):
    matches_df = jobs.semantic_text_search(
        spark, folder, phrase="-", embed=lambda text: [text.count("-"), text.count(",")]
    )
    assert rows(matches_df, "place", "order_id", "similarity") == [
        (1, 0, 1.0),
        (2, 1, 0.0),
    ]


def test_batch_scoring_reports_wrong_result_type_as_row_level_error(spark, folder):
    scored_df = jobs.batch_score_texts(
        spark, folder, model=lambda text: "n/a" if "rude" in text else 1
    )
    assert collect_as_dict(scored_df, "order_id", "result") == {
        0: None,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }
    assert "n/a" in collect_as_dict(scored_df, "order_id", "error")[0]

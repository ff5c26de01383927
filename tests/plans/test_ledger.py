import json
from decimal import Decimal

import pytest

from ledgerlake.plans.ledger import treatment
from tests.support import collect_as_dict, rows, table


@pytest.fixture
def ledger(spark):
    entries = [("A", 100), ("A", 105), ("B", -40), (None, 7), (None, 7)]
    return table(
        spark,
        "ledger_entries",
        *[
            {
                "entry_no": entry_no,
                "transaction_id": transaction_id,
                "transaction_amount": Decimal(amount),
                "transaction_type": "PURCHASE",
            }
            for entry_no, (transaction_id, amount) in enumerate(entries)
        ],
    )


def test_applies_only_approved_treatments_using_latest_decision(
    spark, ledger, tmp_path
):
    output_dir = str(tmp_path)
    treatment.record_decisions(
        spark,
        output_dir,
        {"duplicates": "APPLY", "null_customers": "APPLY", "null_ids": "INVESTIGATE"},
    )
    silver_df = treatment.rebuild_silver(ledger, output_dir)
    assert sorted(rows(silver_df, "transaction_amount", "customer_id")) == [
        (-40, "GUEST"),
        (7, "GUEST"),
        (7, "GUEST"),
        (105, "GUEST"),
    ]

    treatment.record_decisions(spark, output_dir, {"duplicates": "REJECT"})
    assert treatment.rebuild_silver(ledger, output_dir).count() == 5
    report = json.loads((tmp_path / "treatment_report.json").read_text())
    assert report["applied"] == ["null_customers"]
    assert (report["skipped"]["duplicates"], report["skipped"]["outliers"]) == (
        "REJECT",
        "UNDECIDED",
    )


@pytest.mark.parametrize("decisions", [{"duplicates": "MAYBE"}, {"typos": "APPLY"}])
def test_rejects_unknown_decisions_and_issues(spark, tmp_path, decisions):
    with pytest.raises(ValueError):
        treatment.record_decisions(spark, str(tmp_path), decisions)


def test_naive_repair_counts_refunds_as_revenue_and_safe_repair_preserves_them(ledger):
    impact_df = treatment.treatment_impact(ledger)
    assert collect_as_dict(impact_df, "variant", "net_revenue") == {
        "raw": 179,
        "naive": 145,
        "safe": 65,
    }
    assert collect_as_dict(impact_df, "variant", "refunds_count") == {
        "raw": 1,
        "naive": 0,
        "safe": 1,
    }

import json
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from ledgerlake.functions.parsing import parse_amount
from ledgerlake.operators.expectations import Expectation, run_suite
from ledgerlake.plans.intake import gate, healing, jobs
from ledgerlake.plans.intake.suggestions import as_suite, suggest_suite
from ledgerlake.plans.intake.triage import triage_rows
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.text_files import read_raw_csv
from tests.support import read_json_records, march, rows, table

# The data quality issues in the test rows below are synthetic.
SUITE = [
    Expectation("not_null", "id", "critical"),
    Expectation("unique", "id", "critical"),
    Expectation("not_null", "amount", fix="fill_median"),
    Expectation("regex", "day", pattern=r"\d{4}-\d\d-\d\d", fix="mark_invalid_date"),
]
RUN_AT = datetime(2024, 4, 1, 2)


def test_gate_repairs_quarantines_and_decides_load_idempotently(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "fair.csv").write_text(
        "id,amount,day\n A ,10,2024-03-01\nB,,2024-02-30\nC,20,\nD,90,2024-03-01\n,30,2024-03-01\n"
    )
    (input_dir / "poor.csv").write_text(
        "id,amount,day\nA,1,2024-03-01\nA,2,2024-03-01\nB,3,2024-03-01\n"
    )
    for _ in range(2):
        report_df = gate.run_gate(spark, str(input_dir), SUITE, str(output_dir), RUN_AT)

    assert [row[1:] for row in rows(report_df)] == [
        (5, 1, 20.0, 1, 1, "quarantine_and_load", True, 4),
        (3, 2, 66.7, 0, 0, "reject_all", True, 0),
    ]
    assert rows(
        read_raw_csv(spark, f"{output_dir}/loadable"), "id", "amount", "day"
    ) == [
        ("A", "10.00", "2024-03-01"),
        ("B", "25.00", "INVALID_DATE"),
        ("C", "20.00", None),
        ("D", "90.00", "2024-03-01"),
    ]
    quarantined_rows = rows(
        read_raw_csv(spark, f"{output_dir}/quarantine"),
        "quarantine_reason",
        "quarantined_at",
    )
    assert [reason for reason, _ in quarantined_rows] == [
        "not_null:id",
        "unique:id",
        "unique:id",
    ]
    assert {datetime.fromisoformat(timestamp) for _, timestamp in quarantined_rows} == {
        RUN_AT
    }
    fix_counts = {
        entry["fix"]: entry["rows_affected"]
        for entry in read_json_records(output_dir / "fix_log")
    }
    assert fix_counts == {
        "fill_median:amount": 1,
        "mark_invalid_date:day": 1,
        "trim_text": 1,
    }
    assert (
        len(read_json_records(output_dir / "profile")),
        len(read_json_records(output_dir / "checks")),
    ) == (2 * 3, 2 * len(SUITE))


def test_gate_isolates_bad_files_and_writes_parseable_amounts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    files = {
        "plain": "id,amount,day\nA,10.01,\nB,10.02,\nC,,",
        "wider": "day,extra,amount,id\n,x,12000000.00,D\n,x,9999999999999999.99,E\n,x,9999999999999999.99,F\n,x,,G",
        "keyless": "amount,day\n1,",
        "ragged": "id,amount,day\nH,1,200.50,",
        "unclosed": 'id,amount,day\nI,1,"\nJ,2,',
    }
    for name, content in files.items():
        (input_dir / name).write_text(content)
    report_rows = gate.run_gate(
        spark, str(input_dir), SUITE, str(output_dir), RUN_AT
    ).collect()

    counts = {
        row.source_file.rpartition("/")[2]: (row.total_rows, row.loaded_rows)
        for row in report_rows
    }
    assert counts == {
        "plain": (3, 3),
        "wider": (4, 4),
        "keyless": (1, 0),
        "ragged": (1, 0),
        "unclosed": (2, 0),
    }
    amounts_df = read_raw_csv(spark, f"{output_dir}/loadable").select(
        "id", parse_amount("amount").cast("string")
    )
    max_amounts = dict.fromkeys("EFG", "9999999999999999.99")
    assert dict(rows(amounts_df)) == {
        "A": "10.01",
        "B": "10.02",
        "C": "10.02",
        "D": "12000000.00",
        **max_amounts,
    }


def test_suggested_value_set_includes_all_equally_frequent_codes(spark):
    codes = [f"code {letter}" for letter in "abcdefghijklmnopqrstuv"]
    suite = as_suite(
        suggest_suite(create_local_df(spark, zip(codes * 5), "kind string"), ["kind"])
    )
    assert [rule.values for rule in suite if rule.check_type == "in_set"] == [codes]


def test_onboarding_profiles_new_files_and_validates_with_suggested_suite(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    lines = [f"S{n % 2},B{n},{n}.50,user{n}@example.org,yes" for n in range(18)] + [
        "S1,B0,2,,yes",
        "S1,B99,,,yes",
    ]
    (tmp_path / "inbox/bills.csv").write_text(
        "\n".join(["shop_id,bill_id,net.total,contact,held", *lines])
    )
    (tmp_path / "inbox/notes.csv").write_text("note,mood\nhello,\n,good")
    result_df = jobs.onboard_csv_files(
        spark, f"{tmp_path}/inbox", output_dir=str(tmp_path), run_at=RUN_AT
    )

    assert rows(
        result_df.filter("is_key OR inferred_type = 'numeric' OR column_name = 'note'")
    ) == [
        ("bills.csv", "bill_id", 0, "string", True, 20, 2, "quarantine_and_load", 18),
        (
            "bills.csv",
            "net.total",
            1,
            "numeric",
            False,
            20,
            2,
            "quarantine_and_load",
            18,
        ),
        ("notes.csv", "note", 1, "string", False, 2, 0, "load_clean", 2),
    ]
    bills_dir = tmp_path / "onboarding/bills.csv"
    report = json.loads((bills_dir / "report.json").read_text())
    assert (report["failed_rows"]["unique:bill_id"], report["load_restriction"]) == (
        2,
        "mask_before_load",
    )
    loadable_df = read_raw_csv(spark, f"{bills_dir}/loadable")
    assert ("B99", "8.50", "yes") in rows(
        loadable_df, "bill_id", "`net.total`", "delivered_held"
    )


def test_rejects_unknown_fix(spark):
    with pytest.raises(ValueError, match="guess"):
        gate.validate_and_repair(
            table(spark, "csv_transactions"),
            [Expectation("not_null", "amount", fix="guess")],
        )


def test_self_healing_logs_each_attempt_and_is_idempotent(spark, tmp_path):
    files = {
        "clean": [("A", "1")],
        "curable": [(" ", "9"), ("A", "one"), ("B", "2")],
        "hopeless": [("A", "1"), ("A", None)],
        "void": [(None, "x")],
    }
    raw_schema = "source_file string, transaction_id string, amount string"
    target_schema = StructType.fromDDL(
        "source_file string, transaction_id string, amount decimal(18,2), upi_ref_id string"
    )
    raw_df = create_local_df(
        spark,
        [(file, *row) for file, records in files.items() for row in records],
        raw_schema,
    )
    assert rows(healing.heal_files(raw_df, target_schema, f"{tmp_path}/first")) == [
        ("clean", 0, "", 1, 0, 1, "clean"),
        (
            "curable",
            3,
            "drop_bad_rows,cast_column_type,fill_nulls_with_default",
            3,
            1,
            2,
            "healed",
        ),
        ("hopeless", 1, "fill_nulls_with_default", 2, 0, 1, "escalated"),
        ("void", 1, "drop_bad_rows", 1, 1, 0, "healed"),
    ]
    incidents = read_json_records(tmp_path / "first" / "incidents")
    assert len(incidents) == 6
    assert [incident["source_file"] for incident in incidents if incident["alert"]] == [
        "hopeless"
    ]

    repaired_df = spark.read.parquet(f"{tmp_path}/first/fixed_rows")
    assert repaired_df.columns == target_schema.names
    rerun_df = healing.heal_files(
        repaired_df.to(raw_df.schema), target_schema, f"{tmp_path}/second"
    )
    assert set(rows(rerun_df, "actions")) == {("",)}


def test_triage_returns_first_matching_reason(spark):
    cases = [
        ({"transaction_id": " ", "amount": "-1"}, "QUARANTINE", "null_id"),
        (
            {"currency": "inr", "transaction_date": "2099-01-01"},
            "QUARANTINE",
            "unknown_currency",
        ),
        ({"amount": "500000.01"}, "FLAG", "large_amount"),
        ({"amount": "500000.01", "category": " Healthcare"}, "PASS", None),
        ({"amount": "-1e9", "transaction_date": "2099-02-30"}, "PASS", None),
    ]
    records = [
        {"line_id": line_id, "transaction_id": "T", "currency": "INR", **case[0]}
        for line_id, case in enumerate(cases)
    ]
    actual = rows(
        triage_rows(table(spark, "csv_transactions", *records), march(31)),
        "line_id",
        "decision",
        "reason",
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_suggested_suite_passes_new_valid_rows_and_detects_injected_errors(spark):
    def make_valid_rows(indices):
        return [
            (
                f"T{n:05d}",
                f"{10 + n * 7 % 900}.50",
                str(march(1 + n % 28)),
                ["INR", "USD"][n % 2],
                None,
            )
            for n in indices
        ]

    schema = "ref string, amount string, day string, currency string, remarks string"
    invalid_rows = [
        (None, "-5", "03/01/2024", "XXX", "odd"),
        ("T1", "900000000", "soon", "INR", None),
    ]
    baseline_df = create_local_df(
        spark, make_valid_rows(range(300)) + invalid_rows, schema
    )
    suite = as_suite(suggest_suite(baseline_df, baseline_df.columns))
    assert {rule.label for rule in suite if rule.severity == "critical"} == {
        "not_null:ref",
        "unique:ref",
    }
    assert {(rule.column, rule.fix) for rule in suite if rule.fix} == {
        ("amount", "fill_median"),
        ("day", "mark_invalid_date"),
    }

    results_df = run_suite(
        create_local_df(spark, make_valid_rows(range(300, 400)) + invalid_rows, schema),
        suite,
    )
    assert rows(
        results_df.filter("NOT passed"), "column_name", "check_type", "failed_rows"
    ) == [
        ("amount", "between", 2),
        ("currency", "in_set", 1),
        ("day", "regex", 2),
        ("ref", "length", 2),
        ("ref", "not_null", 1),
    ]


def test_suggests_no_expectations_for_empty_input(spark, empty_dir):
    assert jobs.suggest_expectation_suite(spark, empty_dir).isEmpty()

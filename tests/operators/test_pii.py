import pytest

from ledgerlake.operators import pii
from ledgerlake.operators.masking import mask_columns
from ledgerlake.operators.pii_context import detect_contextual_pii, name_words
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, rows

# All PII below is synthetic test data.
EXAMPLES = {
    "pan_number": " AAAAA0000A\t",
    "aadhaar_number": "0000 0000 0001",
    "phone_number": "+917000000001",
    "email_address": "ada@example.com",
    "account_number": "000000004",
    "credit_card": "0000-0000-0000-0005",
    "full_name": "Ada Example",
    "ip_address": "192.0.2.1",
}


def make_string_df(spark, **columns):
    return create_local_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} string" for name in columns),
    )


@pytest.fixture
def anonymous_columns(spark):
    return make_string_df(
        spark, **{f"c{i}": [value] for i, value in enumerate(EXAMPLES.values())}
    )


def test_detects_every_pii_type_from_values_alone(anonymous_columns):
    findings = pii.pii_scan({"people": anonymous_columns})
    assert [
        pii_type for _, pii_type in rows(findings, "column_name", "pii_type")
    ] == list(EXAMPLES)


def test_match_rates_exclude_nulls_and_must_exceed_thresholds(spark):
    email = EXAMPLES["email_address"]
    df = make_string_df(
        spark,
        fifth=[email] + ["x"] * 4,
        half=[email, "x"] + [None] * 3,
        twelve_digits=["000000000001"] + [None] * 4,
    )
    assert rows(
        pii.pii_scan({"t": df}),
        "column_name",
        "confidence",
        "sensitivity",
        "matching_types",
    ) == [
        ("fifth", None, "Public", None),
        ("half", "medium", "Confidential", "email_address"),
        ("twelve_digits", "high", "Restricted", "aadhaar_number,account_number"),
    ]


def test_table_inherits_highest_column_sensitivity(spark, anonymous_columns):
    tables = {
        "people": anonymous_columns,
        "visits": anonymous_columns.select("c7"),
        "numbers": spark.range(1),
    }
    assert rows(pii.classify_tables(pii.pii_scan(tables), list(tables))) == [
        ("numbers", 0, 0, 0, 0, "Public", "none"),
        ("people", 8, 4, 3, 1, "Restricted", "block_until_masked"),
        ("visits", 1, 0, 0, 1, "Internal", "internal_only"),
    ]


def test_masking_plan_masks_all_raw_values(anonymous_columns):
    plan = collect_as_dict(
        pii.masking_plan(pii.pii_scan({"people": anonymous_columns})),
        "column_name",
        "strategy",
    )
    masked_row = mask_columns(anonymous_columns, plan, "test-secret").first()
    assert not any(
        raw.strip() in value for raw in EXAMPLES.values() for value in masked_row
    )


def test_splits_snake_and_camel_case_column_names():
    assert name_words("rep_mob") | name_words("customerDOB") == {
        "rep",
        "mob",
        "customer",
        "dob",
    }


def test_contextual_detection_finds_pii_missed_by_full_match_patterns(spark):
    df = make_string_df(
        spark,
        rep_mob=["call 70000 00002 after five", "front desk"],
        notes=["left at 12, Example Road", None],
        dob=["1990-01-31", None],
        backup_email=[None, None],
        booking_date=["2024-01-31", "2024-02-01"],
        shop=["corner shop", "tea stall"],
        account_tier=["GOLD", "BASIC"],
    )
    assert pii.pii_scan({"t": df}).filter("pii_type IS NOT NULL").isEmpty()
    assert rows(
        detect_contextual_pii({"t": df}).filter("is_pii"),
        "column_name",
        "pii_type",
        "evidence",
    ) == [
        ("backup_email", "email_address", "name"),
        ("dob", "date_of_birth", "name_and_content"),
        ("notes", "postal_address", "content"),
        ("rep_mob", "phone_number", "name_and_content"),
    ]

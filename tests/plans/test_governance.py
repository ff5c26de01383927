import pytest

from ledgerlake.operators.pii import LOAD_RESTRICTIONS
from ledgerlake.plans.governance import jobs
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.tables import read_table
from tests.support import (
    read_json_records,
    rows,
    get_sample_data_dir,
    write_input_tables,
    table,
    written_plans,
)

# Dummy secret for testing.
SECRET = "test-secret"


@pytest.fixture(scope="module")
def raw_identifiers(spark):
    customers_df = read_table(spark, get_sample_data_dir("sf0.001"), "customers")
    return {
        value
        for row in rows(customers_df, *jobs.CUSTOMER_MASKS)
        for value in row
        if value
    }


def test_masked_table_does_not_leak_identifiers_or_secret(
    spark, tmp_path, raw_identifiers
):
    masked_df = jobs.mask_pii(
        spark, get_sample_data_dir("sf0.001"), output_dir=str(tmp_path), secret=SECRET
    )
    assert raw_identifiers.isdisjoint(
        value for row in masked_df.collect() for value in row
    )
    assert not any(
        SECRET.encode() in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )


def test_masking_is_deterministic_and_returns_null_only_for_null_input(
    spark, awkward_dir
):
    masked_cols = [name for _, name in jobs.CUSTOMER_MASKS.values()]
    first, second = (
        rows(jobs.mask_pii(spark, awkward_dir), "customer_id", *masked_cols)
        for _ in range(2)
    )
    raw = rows(
        read_table(spark, awkward_dir, "customers"), "customer_id", *jobs.CUSTOMER_MASKS
    )
    assert first == second
    assert [[value is None for value in row] for row in first] == [
        [value is None for value in row] for row in raw
    ]


def test_mask_pii_rejects_demo_secret_when_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        jobs.mask_pii(spark, awkward_dir, output_dir=str(tmp_path))


def test_sensitivity_report_is_sorted_covers_all_masks_and_omits_raw_values(
    spark, tmp_path, raw_identifiers
):
    jobs.sensitivity_report(
        spark,
        get_sample_data_dir("sf0.001"),
        output_dir=str(tmp_path),
        tables=["customers"],
    )
    findings, plan = (
        read_json_records(tmp_path / "sensitivity" / name)
        for name in ("findings", "masking_plan")
    )
    tiers = [
        list(LOAD_RESTRICTIONS).index(finding["sensitivity"]) for finding in findings
    ]
    assert tiers == sorted(tiers, reverse=True)
    assert {step["column_name"] for step in plan} == set(jobs.CUSTOMER_MASKS)
    assert raw_identifiers.isdisjoint(
        value for record in read_json_records(tmp_path) for value in record.values()
    )


def test_contextual_detection_flags_addresses_and_abbreviated_contact_columns_not_business_fields(
    spark,
):
    findings_df = jobs.contextual_pii_detection(spark, get_sample_data_dir("sf0.01"))
    pii_cols = {name for (name,) in rows(findings_df.filter("is_pii"), "column_name")}
    assert pii_cols == {
        "home_address",
        "rep_mob",
        "date_of_birth",
        *jobs.CUSTOMER_MASKS,
    }


def test_detected_pii_is_masked_in_any_table(spark, tmp_path):
    # Synthetic contact details.
    records = [
        (1, "+919876543210", "a@example.org", "kept"),
        (2, "ask 12", "nobody", None),
        (3, None, None, "kept"),
    ]
    contacts_df = create_local_df(
        spark, records, "id int, c1 string, c2 string, note string"
    )
    tables = {
        "contacts": contacts_df,
        "again": contacts_df.select("id", "c2"),
        "plain": contacts_df.select("note"),
    }
    data_dir = write_input_tables(tmp_path, **tables)
    cells_df = jobs.mask_detected_pii(
        spark,
        data_dir,
        output_dir=f"{tmp_path}/out",
        tables=list(tables),
        secret=SECRET,
    )

    phones = rows(cells_df.filter("column_name = 'c1'"), "kept_text", "masked_value")
    assert phones == [("12", "XXXXXX12"), ("3210", "XXXXXX3210")]
    emails = rows(
        cells_df.filter("pii_type = 'email_address'").drop("table_name").distinct(),
        "kept_text",
        "masked_value",
    )
    assert [(domain, masked[32:]) for domain, masked in emails] == [
        ("", ""),
        ("@example.org", "@example.org"),
    ]
    masked_df = spark.read.parquet(f"{tmp_path}/out/masked/tables/contacts")
    assert rows(masked_df.filter("id = 3")) == records[2:]
    assert rows(masked_df, "id", "note") == rows(contacts_df, "id", "note")


def test_catalogue_lists_columns_lineage_and_pii(spark, tmp_path):
    columns = (
        "source_table",
        "source_column",
        "target_table",
        "target_column",
        "transformation",
    )
    edges = [
        ("CRM.RAW_USERS", "EMAIL", "crm.stg_users", "mail", "trim"),
        ("crm.stg_users", "mail", "crm.dim_users", "mail_hash", "sha256"),
        (None, None, "crm.stg_users", "one", "constant"),
    ]
    lineage_df = table(
        spark,
        "lineage_edges",
        *[dict(zip(columns, edge, strict=True)) for edge in edges * 2],
    )
    catalogue_df = jobs.table_catalogue(
        spark, write_input_tables(tmp_path, lineage_edges=lineage_df)
    )
    assert [row[4:] for row in rows(catalogue_df.filter("layer = 'stg'"))] == [
        ("column", "mail", "exposed", None, None),
        ("column", "one", None, None, None),
        ("column_source", "mail", None, "crm.raw_users", "email"),
        ("dependent_table", None, None, "crm.dim_users", None),
        ("source_table", None, None, "crm.raw_users", None),
    ]
    tiers = dict(rows(catalogue_df, "layer", "sensitivity"))
    assert tiers == {"raw": "Confidential", "stg": "Confidential", "dim": "Internal"}


def test_catalogue_does_not_broadcast_column_level_joins(spark, tmp_path):
    edge = {
        "source_table": "crm.raw_users",
        "source_column": "email",
        "target_table": "crm.x",
        "target_column": "y",
    }
    data_dir = write_input_tables(
        tmp_path, lineage_edges=table(spark, "lineage_edges", edge)
    )
    with written_plans(spark) as plans:
        assert (
            jobs.table_catalogue(spark, data_dir)
            .filter("personal_data = 'exposed'")
            .count()
            == 2
        )
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Join" in line and "column_name" in line
    ]
    assert joins
    assert not any("Broadcast" in join for join in joins)

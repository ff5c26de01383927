"""Schemas and readers for the raw tables, each stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import require_path

# Fields of a partner CSV record, and the metadata columns added at ingestion.
PARTNER_FIELDS = (
    "transaction_id",
    "merchant_id",
    "merchant_name",
    "category",
    "amount",
    "currency",
    "transaction_date",
    "status",
    "customer_id",
    "payment_method",
    "merchant_city",
    "rep_mob",
    "remarks",
)
LANDING_FIELDS = ("line_id", "sender", "source_file", "landed_at")

SCHEMAS = {
    "raw_transactions": """
        ingest_seq bigint, transaction_id string, merchant_id string, customer_id string, amount decimal(18,2),
        currency string, status string, failure_reason string, payment_method string, transaction_date date,
        txn_timestamp timestamp_ntz, merchant_rating double, device_id string, ip_address string,
        payment_gateway string, discount_amount double, refund_flag boolean, ingestion_timestamp timestamp_ntz""",
    "csv_transactions": "line_id bigint, sender string, source_file string, landed_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in PARTNER_FIELDS),
    "ledger_entries": """
        entry_no bigint, transaction_id string, customer_id string, merchant_name string,
        transaction_amount decimal(18,2), transaction_timestamp string, transaction_type string,
        source_system string, payment_method string, region string""",
    "settlements": """
        settlement_no bigint, gateway string, transaction_id string, settled_amount decimal(18,2),
        settlement_date date""",
    "merchants": """
        merchant_id string, merchant_name string, category string, city string, cuisine_type string, gstin string,
        bank_account_number string, contact_email string, contact_phone string, onboarding_date date,
        sla_threshold_inr decimal(18,2), is_active boolean, partner_ids array<string>""",
    "customers": """
        customer_id string, full_name string, email string, phone string, pan_number string, aadhaar_number string,
        card_number string, account_number string, date_of_birth date, home_address string, city string,
        account_tier string, kyc_status string, registration_date date, last_login_at timestamp_ntz,
        preferred_payment string, is_active boolean, is_premium boolean,
        promotions array<struct<promo_id: string, channel: string, discount_pct: int, sent_date: date>>""",
    "delivery_orders": """
        change_no bigint, order_id bigint, user_id string, outlet_id string, rider_id bigint,
        order_placed_at timestamp_ntz, picked_up_at timestamp_ntz, delivered_at timestamp_ntz,
        item_total decimal(18,2), delivery_fee decimal(18,2), platform_discount decimal(18,2),
        final_amount_paid decimal(18,2), surge_multiplier double, payment_method string, order_status string,
        ratings array<struct<food_rating: int, rider_rating: int, user_comment: string, rated_at: timestamp_ntz>>,
        loaded_at timestamp_ntz""",
    "workforce": """
        emp_id bigint, full_name string, personal_email string, pan_number string, date_of_birth date,
        joining_date date, department_id string, employment_type string, work_location string, is_active boolean,
        compensation array<struct<effective_date: date, gross_ctc: decimal(18,2), grade_band: string>>,
        reviews array<struct<review_cycle: string, final_rating: int, promotion_recommended: boolean>>,
        separation struct<separation_type: string, last_working_date: date>""",
    "payroll": """
        payroll_id bigint, emp_id bigint, payroll_month date, gross_earnings decimal(18,2),
        performance_bonus decimal(18,2), tds_deducted decimal(18,2), pf_deducted decimal(18,2),
        net_take_home decimal(18,2), payment_status string, payment_date date, loaded_at timestamp_ntz""",
    "model_traces": """
        span_id bigint, span_kind string, model_name string, transaction_id string, customer_id string,
        started_at timestamp_ntz, reply string, input_tokens int, output_tokens int, latency_ms int,
        verdict string""",
    "job_runs": """
        run_id bigint, job_name string, started_at timestamp_ntz, completed_at timestamp_ntz, run_status string,
        row_count bigint, passed_rows bigint, min_rows bigint, max_rows bigint, error_text string, fix_text string,
        fix_succeeded boolean""",
    "lineage_edges": """
        target_table string, target_column string, source_table string, source_column string,
        transformation string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must detect schema drift."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a raw table's path, failing fast with ``FileNotFoundError`` if it is missing."""
    return require_path(spark, f"{data_dir}/{name}.parquet")

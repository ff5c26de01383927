"""Check that every job with a SQL equivalent matches DuckDB on realistic, edge-case and empty tables."""

import pytest

from ledgerlake.plans.feeds import duckdb_sql as feeds_sql
from ledgerlake.plans.feeds import jobs as feeds
from ledgerlake.plans.governance import duckdb_sql as governance_sql
from ledgerlake.plans.governance import jobs as governance
from ledgerlake.plans.intake import duckdb_sql as intake_sql
from ledgerlake.plans.intake import jobs as intake
from ledgerlake.plans.ledger import duckdb_sql as ledger_sql
from ledgerlake.plans.ledger import jobs as ledger
from ledgerlake.plans.medallion import duckdb_sql as medallion_sql
from ledgerlake.plans.medallion import jobs as medallion
from ledgerlake.plans.monitoring import duckdb_sql as monitoring_sql
from ledgerlake.plans.monitoring import jobs as monitoring
from ledgerlake.plans.quality import duckdb_sql as quality_sql
from ledgerlake.plans.quality import jobs as quality
from ledgerlake.plans.reports import duckdb_sql as reports_sql
from ledgerlake.plans.reports import jobs as reports
from ledgerlake.plans.text import duckdb_sql as text_sql
from ledgerlake.plans.text import jobs as text
from ledgerlake.plans.warehouse import duckdb_sql as warehouse_sql
from ledgerlake.plans.warehouse import jobs as warehouse
from ledgerlake.session import overridden
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    submit_parametrized_checks,
    get_sample_data_dir,
)

SQL_BY_JOB = {
    medallion.silver_transactions_merge: medallion_sql.SILVER_TRANSACTIONS_MERGE,
    medallion.silver_append_load: medallion_sql.SILVER_APPEND_LOAD,
    medallion.silver_incremental_load: medallion_sql.CURRENT_TRANSACTIONS,
    medallion.gold_merchant_daily: medallion_sql.GOLD_MERCHANT_DAILY,
    medallion.gold_daily_summary: medallion_sql.GOLD_DAILY_SUMMARY,
    medallion.gold_customer_ltv: medallion_sql.GOLD_CUSTOMER_LTV,
    medallion.gold_merchant_performance: medallion_sql.GOLD_MERCHANT_PERFORMANCE,
    warehouse.payments_warehouse_build: warehouse_sql.PAYMENTS_WAREHOUSE_MODELS,
    warehouse.fct_transactions_incremental: warehouse_sql.FCT_TRANSACTIONS,
    warehouse.daily_gmv: warehouse_sql.DAILY_GMV,
    warehouse.dim_merchants_tiered: warehouse_sql.DIM_MERCHANTS,
    warehouse.daily_revenue_growth: warehouse_sql.DAILY_REVENUE_GROWTH,
    warehouse.dim_customers_masked: warehouse_sql.DIM_CUSTOMERS,
    warehouse.merchant_kpi_mart: warehouse_sql.MERCHANT_KPIS,
    warehouse.workforce_warehouse_build: warehouse_sql.WORKFORCE_WAREHOUSE_MODELS,
    warehouse.dim_people: warehouse_sql.DIM_PEOPLE,
    warehouse.headcount: warehouse_sql.HEADCOUNT,
    warehouse.fct_payroll_ledger: warehouse_sql.FCT_PAYROLL_LEDGER,
    warehouse.delivery_warehouse_build: warehouse_sql.DELIVERY_WAREHOUSE_MODELS,
    warehouse.fct_deliveries: warehouse_sql.FCT_DELIVERIES,
    warehouse.user_behaviour: warehouse_sql.USER_BEHAVIOUR,
    warehouse.dim_users: warehouse_sql.DIM_USERS,
    feeds.churn_risk: feeds_sql.CHURN_RISK,
    feeds.customer_segments: feeds_sql.CUSTOMER_SEGMENTS,
    feeds.dormant_customers: feeds_sql.DORMANT_CUSTOMERS,
    feeds.marketing_attribution: feeds_sql.MARKETING_ATTRIBUTION,
    feeds.merchant_risk_scores: feeds_sql.MERCHANT_RISK_SCORES,
    feeds.merchant_risk_rolling: feeds_sql.MERCHANT_RISK_ROLLING,
    feeds.compliance_daily_summary: feeds_sql.COMPLIANCE_DAILY_SUMMARY,
    feeds.fee_analysis: feeds_sql.FEE_ANALYSIS,
    feeds.settlement_reconciliation: feeds_sql.SETTLEMENT_RECONCILIATION,
    feeds.settlement_exceptions: feeds_sql.SETTLEMENT_EXCEPTIONS,
    feeds.daily_feeds_run: feeds_sql.DAILY_FEED_INVENTORY,
    feeds.partner_feed_export: feeds_sql.PARTNER_FEEDS,
    reports.semantic_measures: reports_sql.SEMANTIC_MEASURES,
    reports.failure_by_method: reports_sql.FAILURE_BY_METHOD,
    reports.daily_failure_rate: reports_sql.DAILY_FAILURE_RATE,
    reports.average_amount: reports_sql.AVERAGE_AMOUNTS,
    reports.failure_reasons: reports_sql.FAILURE_REASONS,
    reports.merchant_summary: reports_sql.MERCHANT_SUMMARY,
    reports.top_merchants: reports_sql.TOP_MERCHANTS,
    reports.top_refund_rate: reports_sql.TOP_REFUND_RATE,
    reports.low_ticket_merchants: reports_sql.LOW_TICKET_MERCHANTS,
    reports.unusual_merchants: reports_sql.UNUSUAL_MERCHANTS,
    reports.customer_spend: reports_sql.CUSTOMER_SPEND,
    reports.above_customer_average: reports_sql.ABOVE_CUSTOMER_AVERAGE,
    reports.repeat_failure_customers: reports_sql.REPEAT_FAILURE_CUSTOMERS,
    reports.busiest_accounts: reports_sql.BUSIEST_ACCOUNTS,
    reports.monthly_method_growth: reports_sql.MONTHLY_METHOD_GROWTH,
    reports.answer_plain_question: reports_sql.TOP_MERCHANTS_OF_MARCH,
    intake.intake_repair_quarantine: intake_sql.REPAIRED_LINES,
    intake.expectation_suite_run: intake_sql.SUITE_RESULTS,
    intake.self_heal_load: intake_sql.HEALING_OUTCOMES,
    intake.triage_rows: intake_sql.TRIAGE_DECISIONS,
    intake.clean_text_values: intake_sql.CLEANED_VALUES,
    ledger.ledger_anomaly_counts: ledger_sql.ANOMALY_COUNTS,
    ledger.ledger_treatment_run: ledger_sql.TREATED_LEDGER,
    ledger.ledger_treatment_impact: ledger_sql.TREATMENT_IMPACT,
    ledger.top_net_merchants: ledger_sql.TOP_NET_MERCHANTS,
    ledger.spelling_variants: ledger_sql.SPELLING_VARIANTS,
    quality.contract_scan: quality_sql.CONTRACT_SCAN,
    quality.silver_table_checks: quality_sql.SILVER_TABLE_CHECKS,
    quality.failed_row_samples: quality_sql.FAILED_ROW_SAMPLES,
    quality.quality_scorecard: quality_sql.QUALITY_SCORECARD,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.outlier_rows: quality_sql.OUTLIER_ROWS,
    quality.domain_violations: quality_sql.DOMAIN_VIOLATIONS,
    quality.profile_columns: quality_sql.COLUMN_PROFILE,
    quality.profile_top_values: quality_sql.TOP_VALUES,
    quality.profile_correlations: quality_sql.CORRELATIONS,
    quality.silver_null_rates: quality_sql.SILVER_NULL_RATES,
    quality.code_distributions: quality_sql.CODE_DISTRIBUTIONS,
    monitoring.morning_health_report: monitoring_sql.MORNING_SUMMARY,
    monitoring.distribution_drift: monitoring_sql.DISTRIBUTION_DRIFT,
    monitoring.value_set_drift: monitoring_sql.VALUE_SET_DRIFT,
    monitoring.new_categories: monitoring_sql.NEW_CATEGORIES,
    monitoring.compare_datasets: monitoring_sql.DATASET_COMPARISON,
    monitoring.slo_alerts: monitoring_sql.SLO_ALERTS,
    monitoring.file_delivery_completeness: monitoring_sql.DELIVERY_COMPLETENESS,
    monitoring.error_fingerprints: monitoring_sql.ERROR_FINGERPRINTS,
    monitoring.error_classification: monitoring_sql.ERROR_CLASSES,
    monitoring.latest_failures: monitoring_sql.LATEST_FAILURES,
    governance.pii_scan: governance_sql.PII_FINDINGS,
    governance.pii_surface: governance_sql.PII_SURFACE,
    governance.sensitivity_report: governance_sql.TABLE_SENSITIVITY,
    governance.table_catalogue: governance_sql.TABLE_CATALOGUE,
    governance.lineage_impact: governance_sql.LINEAGE_IMPACT,
    governance.pii_lineage_exposure: governance_sql.PII_EXPOSURE,
    text.model_reply_extract: text_sql.TYPED_DECISIONS,
    text.decision_accuracy: text_sql.DECISION_ACCURACY,
    text.fraud_threshold_impact: text_sql.THRESHOLD_IMPACT,
    text.batch_score_texts: text_sql.COMMENT_WORD_COUNTS,
    text.comment_sentiment_lexicon: text_sql.LEXICON_SENTIMENT,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_dir, empty_dir):
    """Submit the DuckDB comparisons. Edge-case data also uses the large-table code paths and a DST time zone."""
    data_dir, conf_overrides = {
        "sample": (get_sample_data_dir("sf0.01"), {}),
        "awkward": (
            awkward_dir,
            {**LARGE_TABLE_CONF, "spark.sql.session.timeZone": "America/Los_Angeles"},
        ),
        "empty": (empty_dir, {}),
    }[request.param]

    def compare(job):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    with overridden(spark, conf_overrides):
        return submit_parametrized_checks(request, "job", compare)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()

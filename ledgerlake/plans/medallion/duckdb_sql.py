"""DuckDB SQL equivalents of the Silver and Gold tables."""

from ledgerlake.plans.duckdb_fragments import (
    FAILURE_RATE,
    FAILURE_COUNT,
    REVENUE,
    SILVER,
    parse_amount,
    parse_date,
    trim_spaces,
)

# Cast the landing records, drop dates that exceed the halt threshold, and keep the latest valid record per ID.
LOADED_LINES = f"""typed AS (
    SELECT nullif(transaction_id, '') AS transaction_id, {parse_amount("amount")} AS amount, nullif(status, '') AS status,
        nullif(merchant_id, '') AS merchant_id, nullif(customer_id, '') AS customer_id,
        {parse_date(trim_spaces("transaction_date"))} AS transaction_date,
        nullif(payment_method, '') AS payment_method, landed_at, line_id, landed_at::DATE AS run_date
    FROM csv_transactions),
lines AS (SELECT *, coalesce(transaction_id IS NOT NULL AND amount >= 0, false) AS passes FROM typed),
good_days AS (SELECT run_date FROM lines GROUP BY ALL HAVING count(*) FILTER (WHERE NOT passes) * 20 <= count(*)),
loaded AS (
    SELECT * FROM lines JOIN good_days USING (run_date) WHERE passes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, line_id DESC) = 1)"""

ENRICHED_COLUMNS = """transaction_id, amount, status, t.merchant_id, customer_id, transaction_date, payment_method,
    merchant_name, category, city, if(m.merchant_id IS NULL, 'UNMATCHED', 'CLEAN') AS quality_flag"""

SILVER_TRANSACTIONS_MERGE = f"""
WITH {LOADED_LINES}
SELECT {ENRICHED_COLUMNS}, landed_at AS ingestion_timestamp
FROM loaded t LEFT JOIN merchants m ON t.merchant_id = m.merchant_id"""

SILVER_APPEND_LOAD = f"""
SELECT {ENRICHED_COLUMNS}
FROM raw_transactions t LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
WHERE transaction_date > DATE '2024-01-15' AND transaction_id IS NOT NULL AND amount >= 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp, ingest_seq) = 1"""

CURRENT_TRANSACTIONS = f"WITH {SILVER} SELECT * FROM silver"

GOLD_MERCHANT_DAILY = f"""
WITH {SILVER}
SELECT merchant_id, transaction_date, merchant_name, category, city,
    {REVENUE} AS total_revenue, count(*) AS txn_count, {FAILURE_RATE} AS failure_rate_pct
FROM silver LEFT JOIN merchants USING (merchant_id) GROUP BY ALL"""

GOLD_DAILY_SUMMARY = f"""
WITH {SILVER}
SELECT transaction_date, {REVENUE} AS total_revenue, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT merchant_id) AS unique_merchants,
    {FAILURE_RATE} AS failure_rate_pct
FROM silver GROUP BY ALL"""

GOLD_CUSTOMER_LTV = f"""
WITH {SILVER},
counted AS (SELECT *, count(payment_method) OVER (PARTITION BY customer_id, payment_method) AS uses FROM silver)
SELECT customer_id, {REVENUE} AS total_spent, count(*) AS total_txns, avg(amount) AS avg_txn_value,
    median(amount::DOUBLE) AS median_amount, min(transaction_date) AS first_txn_date,
    max(transaction_date) AS last_txn_date,
    first(payment_method ORDER BY uses DESC, payment_method) AS preferred_payment_method
FROM counted GROUP BY ALL"""

GOLD_MERCHANT_PERFORMANCE = f"""
WITH first_arrivals AS (
    SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL AND amount >= 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp, ingest_seq) = 1)
SELECT merchant_id, coalesce(merchant_name, '') AS merchant_name, coalesce(category, '') AS category,
    coalesce(city, '') AS city, DATE '2024-03-31' AS report_date,
    {REVENUE} AS total_revenue, count(*) AS txn_count, {FAILURE_RATE} AS failure_rate_pct
FROM first_arrivals LEFT JOIN merchants USING (merchant_id) GROUP BY ALL"""

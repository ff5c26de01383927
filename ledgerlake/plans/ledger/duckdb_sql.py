"""DuckDB SQL equivalents of the ledger's data quality and cleaning jobs."""

from ledgerlake.plans.duckdb_fragments import count_where, trim_spaces, total

BRANDS = "brands AS (SELECT unnest(['Brixolo', 'Kavundi', 'Melvaro', 'Ondrixa', 'Quessel', 'Tavrino']) AS brand)"
LATEST = """latest AS (
    SELECT * FROM ledger_entries WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY transaction_timestamp DESC NULLS LAST, entry_no DESC) = 1)"""
CORRECTED_TRANSACTION_TYPE = """CASE WHEN transaction_amount < 0 AND transaction_type <> 'CHARGEBACK' THEN 'REFUND'
    ELSE transaction_type END"""

TREATED_LEDGER = rf"""
WITH {BRANDS}, {LATEST},
timed AS (
    SELECT *, coalesce(strftime(CASE
        WHEN regexp_full_match(transaction_timestamp, '\d{{4}}/\d\d/\d\d \d\d:\d\d')
            THEN try_strptime(transaction_timestamp, '%Y/%m/%d %H:%M')
        WHEN regexp_full_match(transaction_timestamp, '\d\d-\d\d-\d{{4}}')
            THEN try_strptime(transaction_timestamp, '%d-%m-%Y') END, '%Y-%m-%d %H:%M:%S'),
                transaction_timestamp) AS iso
    FROM latest)
SELECT transaction_id, coalesce(customer_id, 'GUEST') AS customer_id,
    coalesce(brand, {trim_spaces("merchant_name")}, 'UNKNOWN') AS merchant_name, transaction_amount,
    iso AS transaction_timestamp, {CORRECTED_TRANSACTION_TYPE} AS transaction_type, source_system, payment_method, region,
    'CLEANED' AS quality_flag
FROM timed LEFT JOIN brands ON starts_with(lower({trim_spaces("merchant_name")}), lower(brand))
WHERE (iso >= '2099-01-01') IS NOT TRUE AND (abs(transaction_amount) > 100000) IS NOT TRUE"""

TREATMENT_IMPACT = f"""
WITH {LATEST},
entries AS (
    SELECT 'raw' AS variant, entry_no, transaction_amount AS amount, transaction_type AS kind FROM ledger_entries
    UNION ALL SELECT 'naive', entry_no, abs(transaction_amount), transaction_type FROM latest
    UNION ALL SELECT 'safe', entry_no, transaction_amount, {CORRECTED_TRANSACTION_TYPE} FROM latest),
classed AS (
    SELECT *, coalesce(kind, 'PURCHASE') IN ('PURCHASE', 'SUCCESS') AS purchase, amount < 0 OR kind = 'REFUND' AS refund
    FROM entries)
SELECT variant, count(entry_no) AS total_rows, {count_where("purchase")} AS purchase_count,
    {total(condition="purchase AND amount > 0")} AS gross_revenue, {count_where("refund")} AS refunds_count,
    {total(condition="refund")} AS refunds_amount, {count_where("kind = 'CHARGEBACK'")} AS chargeback_count,
    {total()} AS net_revenue, {count_where("abs(amount) > 100000")} AS high_value_alerts
FROM (SELECT unnest(['raw', 'naive', 'safe']) AS variant) LEFT JOIN classed USING (variant) GROUP BY ALL"""

ANOMALY_COUNTS = """
SELECT count(*) AS total_rows, count(transaction_id) - count(DISTINCT transaction_id) AS duplicate_ids,
    count(*) - count(transaction_id) AS null_ids, count(*) - count(merchant_name) AS null_merchants,
    count(*) - count(customer_id) AS null_customers, count(*) FILTER (WHERE transaction_amount < 0) AS negative_amounts,
    count(*) FILTER (WHERE transaction_timestamp >= '2099-01-01' OR contains(transaction_timestamp, '/')
        OR (contains(transaction_timestamp, '-') AND length(transaction_timestamp) = 10)) AS bad_timestamps,
    count(*) FILTER (WHERE regexp_matches(merchant_name, 'Inc|Ltd|Subscription|Rides|Delivery|^ | $')
        OR merchant_name IN (lower(merchant_name), upper(merchant_name))) AS inconsistent_merchants,
    duplicate_ids + null_ids + null_merchants + null_customers + bad_timestamps + inconsistent_merchants
        AS total_anomalies
FROM ledger_entries"""

TOP_NET_MERCHANTS = f"""
WITH totals AS (
    SELECT coalesce(merchant_name, 'NULL') AS merchant, {total("transaction_amount")} AS net_revenue,
        count(*) AS txn_count
    FROM ledger_entries GROUP BY ALL)
SELECT row_number() OVER (ORDER BY net_revenue DESC, merchant)::INT AS place, * FROM totals QUALIFY place <= 5"""

SPELLING_VARIANTS = f"""
WITH {BRANDS}
SELECT brand, merchant_name AS spelling, count(*) AS row_count
FROM ledger_entries JOIN brands ON contains(lower(merchant_name), lower(brand)) GROUP BY ALL"""

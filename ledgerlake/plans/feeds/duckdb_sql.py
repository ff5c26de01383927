"""DuckDB reference queries for the business feeds."""

from ledgerlake.plans.duckdb_fragments import (
    COMPLETED,
    FAILURE_RATE,
    FAILURE_COUNT,
    REVENUE,
    SILVER,
    percent,
    count_where,
    total,
)

LAST_30_DAYS = "transaction_date BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'"

CHURN_RISK = f"""
WITH {SILVER}
SELECT customer_id, max(transaction_date) AS last_txn_date,
    (DATE '2024-03-31' - max(transaction_date))::INT AS recency_days, count(*) AS frequency, {REVENUE} AS monetary,
    max(transaction_date) <= DATE '2024-03-17' AS at_risk
FROM silver WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2024-03-31' GROUP BY ALL"""

CUSTOMER_SEGMENTS = f"""
WITH {SILVER}
SELECT customer_id, {REVENUE} AS total_spent, count(*) AS txn_frequency,
    CASE WHEN total_spent > 5000 THEN 'VIP' WHEN total_spent >= 1000 THEN 'High' WHEN total_spent >= 200 THEN 'Mid'
        ELSE 'Low' END AS segment,
    DATE '2024-03-31' AS segment_updated_date
FROM silver WHERE customer_id IS NOT NULL AND {LAST_30_DAYS} GROUP BY customer_id"""

DORMANT_CUSTOMERS = f"""
WITH {SILVER}
SELECT customer_id, kyc_status, registration_date,
    (SELECT max(transaction_date) FROM silver s
     WHERE s.customer_id = c.customer_id AND transaction_date < DATE '2024-03-02') AS last_txn_date
FROM customers c
WHERE upper(account_tier) = 'GOLD' AND upper(city) = 'VELMORA'
    AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.customer_id = c.customer_id AND {LAST_30_DAYS})"""

MARKETING_ATTRIBUTION = f"""
WITH {SILVER},
offers AS (
    SELECT customer_id, unnest(promotions) AS offer, generate_subscripts(promotions, 1) AS position FROM customers),
credited AS (
    SELECT *, amount::DECIMAL(28,2) * coalesce(offer.discount_pct, 0) AS cost_x100
    FROM silver JOIN offers USING (customer_id) WHERE {COMPLETED} AND offer.sent_date <= transaction_date
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY offer.sent_date DESC, position DESC) = 1)
SELECT offer.channel AS channel, count(*) AS attributed_txns, count(DISTINCT customer_id) AS customer_count,
    {total()} AS revenue, sum(cost_x100) / 100 AS discount_cost,
    (sum(amount) * 100 - sum(cost_x100)) / nullif(sum(cost_x100), 0) AS roi
FROM credited GROUP BY ALL"""

MERCHANT_RISK_SCORES = f"""
WITH {SILVER}
SELECT merchant_id, transaction_date, count(*) AS txn_count, {FAILURE_COUNT} AS failed_count,
    {FAILURE_RATE} AS failure_rate_pct, {FAILURE_COUNT} * 10 > count(*) * 3 AS suspicious,
    CASE WHEN count(*) >= 30 THEN 'HIGH' WHEN count(*) >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS confidence_level
FROM silver WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL"""

MERCHANT_RISK_ROLLING = f"""
WITH days AS ({MERCHANT_RISK_SCORES})
SELECT d.merchant_id, d.transaction_date, sum(w.txn_count)::BIGINT AS txn_count_7d,
    sum(w.failed_count)::BIGINT AS failed_count_7d, {percent("failed_count_7d", "txn_count_7d")} AS failure_rate_pct
FROM days d JOIN days w ON d.merchant_id = w.merchant_id AND d.transaction_date - w.transaction_date BETWEEN 0 AND 6
GROUP BY 1, 2 HAVING failed_count_7d * 5 > txn_count_7d"""

COMPLIANCE_DAILY_SUMMARY = f"""
WITH {SILVER}
SELECT transaction_date, payment_method, count(*) AS txn_count, {total()} AS total_amount,
    {count_where("amount > 50000")} AS review_count, {total(condition="amount > 50000")} AS review_amount,
    TIMESTAMP '2024-04-01 02:00:00' AS report_generated_at
FROM silver GROUP BY ALL"""

FEE_ANALYSIS = f"""
WITH {SILVER},
rates(payment_method, rate) AS (VALUES ('CREDIT_CARD', 2.0), ('DEBIT_CARD', 1.5), ('UPI', 0.0))
SELECT transaction_date, payment_method, count(*) AS txn_count, {REVENUE} AS gross_revenue,
    rate::DOUBLE AS fee_rate_pct,
    round(gross_revenue * rate * 0.01, 2)::DECIMAL(28,2) AS fee_amount,
    (gross_revenue - fee_amount)::DECIMAL(28,2) AS effective_revenue
FROM silver LEFT JOIN rates USING (payment_method) GROUP BY transaction_date, payment_method, rate"""

RECONCILED = f"""{SILVER},
standing AS (
    SELECT * FROM settlements
    QUALIFY row_number() OVER (PARTITION BY gateway, transaction_id
        ORDER BY settlement_date DESC, settlement_no DESC) = 1),
reconciled AS (
    SELECT l.transaction_id, payment_gateway AS gateway, transaction_date, amount, settled_amount, settlement_date,
        CASE WHEN s.transaction_id IS NULL THEN 'missing'
            WHEN settled_amount IS NULL OR abs(settled_amount::DECIMAL(28,2) - amount) > 1 THEN 'disputed'
            ELSE 'matched' END AS match_status
    FROM silver l LEFT JOIN standing s ON l.transaction_id = s.transaction_id AND payment_gateway = s.gateway
    WHERE {COMPLETED})"""

SETTLEMENT_RECONCILIATION = f"""
WITH {RECONCILED}
SELECT gateway, transaction_date AS reconciliation_date, {count_where("match_status = 'matched'")} AS matched_count,
    {count_where("match_status = 'disputed'")} AS disputed_count,
        {count_where("match_status = 'missing'")} AS missing_count,
    {total()} AS ledger_amount, {total("settled_amount")} AS settled_amount,
    ({total()} - {total("settled_amount")})::DECIMAL(28,2) AS net_variance
FROM reconciled GROUP BY ALL"""

SETTLEMENT_EXCEPTIONS = (
    f"WITH {RECONCILED} SELECT * FROM reconciled WHERE match_status <> 'matched'"
)

PARTNER_FEEDS = """
WITH arrivals AS (SELECT *, ingestion_timestamp::DATE AS run_date FROM raw_transactions),
good_runs AS (
    SELECT run_date FROM arrivals GROUP BY ALL
    HAVING (count(transaction_id) - count(DISTINCT transaction_id)) * 50 <= count(*)
        AND (count(*) - count(merchant_id)) * 100 <= count(*)),
survivors AS (
    SELECT * FROM arrivals JOIN good_runs USING (run_date)
    WHERE transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND customer_id IS NOT NULL AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY run_date, transaction_id ORDER BY txn_timestamp DESC NULLS LAST, ingest_seq DESC) = 1),
owners AS (SELECT DISTINCT merchant_id, unnest(partner_ids) AS partner_id FROM merchants),
salts(partner_id, salt) AS (VALUES ('P1', 'salt-one'), ('P2', 'salt-two'), ('P3', 'salt-three'), ('P5', 'salt-five'))
SELECT run_date, partner_id, transaction_id, merchant_id, sha256(customer_id || salt) AS masked_customer_id,
    amount, payment_method, txn_timestamp, merchant_rating
FROM survivors JOIN owners USING (merchant_id) JOIN salts USING (partner_id)"""

DAILY_FEED_INVENTORY = f"""
WITH {SILVER},
feed_rows AS (
    SELECT unnest(['fee_analysis', 'compliance_daily_summary']) AS feed, transaction_date, count(*) AS covered
    FROM silver GROUP BY transaction_date, payment_method
    UNION ALL
    SELECT 'settlement_reconciliation', transaction_date, count(*)
    FROM silver WHERE {COMPLETED} GROUP BY transaction_date, payment_gateway
    UNION ALL
    SELECT 'merchant_risk_scores', transaction_date, count(*)
    FROM silver WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY transaction_date, merchant_id)
SELECT feed, transaction_date AS feed_date, count(*) AS row_count, sum(covered)::BIGINT AS txn_count
FROM feed_rows GROUP BY ALL
UNION ALL
SELECT unnest(['quality_scorecard', 'contract_scan']), ingestion_timestamp::DATE AS day, unnest([7, 8]), count(*)
FROM raw_transactions GROUP BY day"""

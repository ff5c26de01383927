"""DuckDB SQL equivalents of the reports."""

from ledgerlake.plans.duckdb_fragments import (
    COMPLETED,
    FAILED,
    FAILURE_RATE,
    FAILURE_COUNT,
    REVENUE,
    SILVER,
    count_where,
    total,
)

FIRST_QUARTER = "transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"

SEMANTIC_MEASURES = f"""
WITH {SILVER},
requested AS (
    SELECT 'overall' AS request, 'ALL' AS grouped_by, status, amount FROM silver
    UNION ALL SELECT 'by_method', payment_method, status, amount FROM silver
    UNION ALL SELECT 'by_status', upper(status), status, amount FROM silver
    UNION ALL SELECT 'upi_daily', transaction_date::VARCHAR, status, amount FROM silver WHERE payment_method = 'UPI'
    UNION ALL SELECT 'dining_by_city', city, status, amount
        FROM silver JOIN merchants USING (merchant_id) WHERE category = 'Dining')
SELECT request, coalesce(grouped_by, 'UNKNOWN') AS group_value, count(*) AS total_txns,
    {count_where(COMPLETED)} AS completed_txns, {FAILURE_COUNT} AS failed_txns, {total()} AS total_amount,
    {REVENUE} AS total_revenue, avg(amount) AS avg_amount,
    avg(amount) FILTER (WHERE {COMPLETED}) AS avg_completed_amount, {FAILURE_RATE} AS failure_rate_pct
FROM requested GROUP BY ALL"""

FAILURE_BY_METHOD = f"""
WITH {SILVER}
SELECT payment_method, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns, {FAILURE_RATE} AS failure_rate_pct
FROM silver GROUP BY ALL"""

DAILY_FAILURE_RATE = f"""
WITH {SILVER}
SELECT transaction_date, count(*) AS total_txns, {FAILURE_COUNT} AS failed_txns, {FAILURE_RATE} AS failure_rate_pct
FROM silver GROUP BY ALL"""

AVERAGE_AMOUNTS = f"""
WITH {SILVER}
SELECT merchant_id, payment_method, count(*) AS total_txns, avg(amount) AS avg_amount,
    avg(amount) FILTER (WHERE {COMPLETED}) AS avg_completed_amount
FROM silver GROUP BY ALL"""

FAILURE_REASONS = f"""
WITH {SILVER}
SELECT payment_method, payment_gateway, failure_reason, count(*) AS failed_txns, {total()} AS failed_amount,
    count(DISTINCT customer_id) AS unique_customers
FROM silver WHERE {FAILED} GROUP BY ALL"""

MERCHANT_SUMMARY = f"""
WITH {SILVER}
SELECT merchant_name, category, count(*) AS total_txns, {count_where(COMPLETED)} AS completed_txns,
    {FAILURE_COUNT} AS failed_txns, {FAILURE_RATE} AS failure_rate_pct, {REVENUE} AS revenue
FROM silver JOIN merchants USING (merchant_id) GROUP BY ALL"""

TOP_MERCHANTS = f"""
WITH {SILVER}
SELECT row_number() OVER (ORDER BY sum(amount) DESC, merchant_name NULLS LAST)::INT AS place, merchant_name,
    {total()} AS total_revenue, count(*) AS txn_count
FROM silver JOIN merchants USING (merchant_id) WHERE {COMPLETED} AND {FIRST_QUARTER}
GROUP BY merchant_name QUALIFY place <= 10"""

TOP_REFUND_RATE = f"""
WITH {SILVER},
rates AS (
    SELECT merchant_id, merchant_name, {count_where("upper(status) = 'REFUNDED'")} AS refund_count, count(*) AS txn_count,
        100 * refund_count / txn_count AS refund_rate_pct
    FROM silver JOIN merchants USING (merchant_id)
    WHERE upper(status) IN ('REFUNDED', 'COMPLETED', 'FAILED') AND {FIRST_QUARTER} GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY refund_rate_pct DESC, merchant_id)::INT AS place, * FROM rates QUALIFY place <= 5"""

LOW_TICKET_MERCHANTS = f"""
WITH {SILVER}
SELECT merchant_id, count(*) AS txn_count, {REVENUE} AS total_revenue, total_revenue / txn_count AS avg_ticket,
    txn_count || ' transactions brought only ' || total_revenue || ' in revenue, under 1000 each' AS reason
FROM silver WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING txn_count >= 2 AND total_revenue < 1000 * txn_count"""

UNUSUAL_MERCHANTS = f"""
WITH {SILVER},
known AS (
    SELECT merchant_id, merchant_name, count(*) AS txn_count, avg(amount) AS avg_amount
    FROM silver JOIN merchants USING (merchant_id) GROUP BY ALL),
candidates AS (
    SELECT *, coalesce((avg_amount - avg(avg_amount) OVER ()) / nullif(stddev_pop(avg_amount) OVER (), 0), 0) AS z_score
    FROM known QUALIFY txn_count >= median(txn_count) OVER ())
SELECT row_number() OVER (ORDER BY round(abs(z_score), 12) DESC, merchant_id)::INT AS place, *
FROM candidates QUALIFY place <= 3"""

CUSTOMER_SPEND = f"""
WITH {SILVER}
SELECT customer_id, full_name, account_tier, {total()} AS lifetime_value, count(*) AS total_orders
FROM silver JOIN customers USING (customer_id) WHERE {COMPLETED} GROUP BY ALL HAVING sum(amount) > 1000"""

ABOVE_CUSTOMER_AVERAGE = f"""
WITH {SILVER}
SELECT transaction_id, customer_id, amount, avg(amount) OVER theirs AS customer_mean
FROM silver WHERE customer_id IS NOT NULL WINDOW theirs AS (PARTITION BY customer_id)
QUALIFY amount::DECIMAL(28,2) * count(*) OVER theirs > sum(amount) OVER theirs"""

REPEAT_FAILURE_CUSTOMERS = f"""
WITH {SILVER}
SELECT customer_id, {FAILURE_COUNT} AS failed_count, count(*) AS txn_count
FROM silver WHERE customer_id IS NOT NULL GROUP BY ALL HAVING failed_count > 3"""

BUSIEST_ACCOUNTS = f"""
WITH {SILVER},
accounts AS (
    SELECT 'merchant' AS account_kind, merchant_id AS account_id FROM silver WHERE amount > 100
    UNION ALL SELECT 'customer', customer_id FROM silver)
SELECT account_kind, row_number() OVER (PARTITION BY account_kind ORDER BY count(*) DESC, account_id)::INT AS place,
    account_id, count(*) AS txn_count
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_kind, account_id QUALIFY place <= 5"""

MONTHLY_METHOD_GROWTH = f"""
WITH {SILVER},
months AS (
    SELECT payment_method, date_trunc('month', transaction_date)::DATE AS month_start, {total()} AS amount
    FROM silver GROUP BY ALL)
SELECT c.payment_method, c.month_start, c.amount AS current_amount, p.amount AS previous_amount,
    if(p.amount = 0, 0, 100 * (c.amount - p.amount) / p.amount) AS growth_pct
FROM months c JOIN months p
    ON c.payment_method = p.payment_method AND c.month_start = p.month_start + INTERVAL 1 MONTH"""

TOP_MERCHANTS_OF_MARCH = f"""
WITH {SILVER}
SELECT row_number() OVER (ORDER BY {REVENUE} DESC, merchant_name NULLS LAST)::INT AS place, merchant_name,
    {REVENUE} AS total_revenue
FROM silver JOIN merchants USING (merchant_id) WHERE transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY merchant_name QUALIFY place <= 5"""

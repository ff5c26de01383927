"""DuckDB SQL equivalents of the warehouse models."""

from ledgerlake.plans.duckdb_fragments import (
    COMPLETED,
    CURRENT_ORDERS,
    FAILED,
    FAILURE_RATE,
    FAILURE_COUNT,
    REVENUE,
    divide_to_hundredths,
    latest,
    percent,
    count_where,
    total,
)

AS_OF = "DATE '2024-03-31'"
STAGED_CTE = "staged AS (SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL AND amount > 0)"
TRAILING_WINDOW_FILTER = f"transaction_date BETWEEN DATE '2024-03-01' AND {AS_OF}"
CURRENT_GRADE = latest(
    "compensation", "grade_band", "effective_date", f"entry.effective_date <= {AS_OF}"
)

FCT_TRANSACTIONS = f"""
WITH {STAGED_CTE}
SELECT transaction_id, transaction_date, customer_id, account_tier AS customer_tier, merchant_id, merchant_name,
    category AS business_category, merchants.city AS merchant_city, amount, currency, payment_method,
    status AS transaction_status, failure_reason, if({COMPLETED}, amount, 0)::DECIMAL(18,2) AS gmv_contribution,
    ingestion_timestamp AS loaded_at
FROM staged LEFT JOIN customers USING (customer_id) LEFT JOIN merchants USING (merchant_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, ingest_seq DESC) = 1"""

DAILY_GMV = f"""
WITH {STAGED_CTE}
SELECT transaction_date, merchant_id, merchant_name, category AS business_category, count(*) AS transaction_count,
    {REVENUE} AS gmv_inr, {total(condition=FAILED)} AS failed_amount_inr, {FAILURE_COUNT} AS failed_count,
    {FAILURE_RATE} AS failure_rate_pct
FROM staged JOIN merchants USING (merchant_id) GROUP BY ALL"""

DIM_MERCHANTS = f"""
WITH recent AS (SELECT * EXCLUDE (merchant_name) FROM ({DAILY_GMV}) WHERE {TRAILING_WINDOW_FILTER})
SELECT merchant_id, merchant_name, category, city, gstin, contact_email, onboarding_date, sla_threshold_inr,
    CASE WHEN sum(gmv_inr) >= 1000000 THEN 'PLATINUM' WHEN sum(gmv_inr) >= 500000 THEN 'GOLD'
        WHEN sum(gmv_inr) >= 100000 THEN 'SILVER' ELSE 'BRONZE' END AS current_tier,
    {total("gmv_inr")} AS gmv_30d_inr, coalesce(sum(transaction_count), 0)::BIGINT AS transactions_30d,
    coalesce(avg(failure_rate_pct), 0) AS failure_rate_30d_pct, max(transaction_date) AS last_transaction_date
FROM merchants LEFT JOIN recent USING (merchant_id) WHERE is_active GROUP BY ALL"""

DAILY_REVENUE_GROWTH = f"""
WITH totals AS (
    SELECT transaction_date, {total("gmv_inr")} AS total_gmv_inr, sum(transaction_count)::BIGINT AS total_transactions,
        count(DISTINCT merchant_id) AS active_merchants, {total("failed_amount_inr")} AS total_failed_inr,
        {percent("sum((failure_rate_pct * 100)::BIGINT)", "count(*) * 10000")} AS avg_failure_rate_pct
    FROM ({DAILY_GMV}) GROUP BY ALL),
paired AS (SELECT *, lag(total_gmv_inr) OVER (ORDER BY transaction_date NULLS LAST) AS previous FROM totals)
SELECT * EXCLUDE (previous), (total_gmv_inr - previous)::DECIMAL(28,2) AS gmv_change,
    {divide_to_hundredths("(total_gmv_inr - previous) * 100", "previous")}::DOUBLE / 100 AS gmv_growth_pct
FROM paired"""

DIM_CUSTOMERS = """
SELECT customer_id, account_tier, kyc_status, date_trunc('month', date_of_birth)::DATE AS birth_month,
    (2024 - year(date_of_birth))::INT AS age_years, registration_date, last_login_at,
    sha256(email) AS email_hash, sha256(phone) AS phone_hash, sha256(pan_number) AS pan_hash
FROM customers WHERE is_active"""

PAYMENTS_WAREHOUSE_MODELS = f"""
WITH {STAGED_CTE}, daily AS ({DAILY_GMV})
SELECT 'stg_transactions' AS model, count(*) AS row_count, NULL::DECIMAL(28,2) AS gmv_total FROM staged
UNION ALL SELECT 'stg_customers', count(*), NULL FROM customers
UNION ALL SELECT 'stg_merchants', count(*), NULL FROM merchants
UNION ALL SELECT 'stg_events', count(*), NULL FROM events
UNION ALL SELECT 'fct_transactions', count(*), {total("gmv_contribution")} FROM ({FCT_TRANSACTIONS})
UNION ALL SELECT 'int_daily_gmv', count(*), {total("gmv_inr")} FROM daily
UNION ALL SELECT 'int_merchant_performance', count(DISTINCT merchant_id), {total("gmv_inr")}
    FROM daily WHERE {TRAILING_WINDOW_FILTER}
UNION ALL SELECT 'fct_daily_revenue', count(*), {total("total_gmv_inr")} FROM ({DAILY_REVENUE_GROWTH})
UNION ALL SELECT 'dim_customers', count(*), NULL FROM customers WHERE is_active
UNION ALL SELECT 'dim_merchants', count(*), NULL FROM merchants WHERE is_active"""

MERCHANT_KPIS = f"""
SELECT m.merchant_id, merchant_name, category, city, onboarding_date, count(transaction_id) AS total_transactions,
    {FAILURE_COUNT} AS failed_count, {REVENUE} AS total_revenue,
    avg(amount) FILTER (WHERE {COMPLETED}) AS avg_transaction_value,
    count(DISTINCT lower(customer_id)) AS unique_customers,
    100 * {FAILURE_COUNT} / nullif(count(transaction_id), 0) AS failure_rate_pct
FROM raw_transactions t JOIN merchants m ON lower(t.merchant_id) = lower(m.merchant_id)
WHERE NOT (starts_with(t.merchant_id, 'TEST') AND length(t.merchant_id) > 4) AND ({COMPLETED} OR {FAILED})
GROUP BY ALL"""

HEADCOUNT = f"""
WITH graded AS (SELECT *, {CURRENT_GRADE} AS grade_band FROM workforce)
SELECT department_id, work_location, employment_type, grade_band, count(*) AS headcount,
    {count_where("is_active")} AS active_count, {count_where("employment_type = 'CONTRACT'")} AS contractor_count,
    avg({AS_OF} - joining_date) AS avg_tenure_days
FROM graded GROUP BY ALL"""

DIM_PEOPLE = f"""
WITH last_cycle AS (
    SELECT * FROM (SELECT emp_id, unnest(reviews) AS review FROM workforce) WHERE review.review_cycle IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY review.review_cycle DESC) = 1)
SELECT emp_id, department_id, {CURRENT_GRADE} AS grade_band, employment_type, work_location, joining_date, is_active,
    (2024 - year(date_of_birth))::INT AS age_years, ({AS_OF} - joining_date)::INT AS tenure_days,
    coalesce(review.final_rating::VARCHAR, 'NOT_REVIEWED') AS latest_rating,
    coalesce(review.promotion_recommended, false) AS promotion_flag,
    sha256(personal_email) AS email_hash, sha256(pan_number) AS pan_hash
FROM workforce LEFT JOIN last_cycle USING (emp_id)"""

FCT_PAYROLL_LEDGER = f"""
SELECT payroll_id, payroll_month, emp_id, department_id, work_location, employment_type,
    {latest("compensation", "grade_band", "effective_date", "entry.effective_date <= payroll_month")} AS grade_band,
    gross_earnings, net_take_home, tds_deducted, pf_deducted, performance_bonus, payment_status, payment_date, loaded_at
FROM payroll JOIN workforce USING (emp_id)
QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY loaded_at DESC) = 1"""

WORKFORCE_WAREHOUSE_MODELS = f"""
SELECT 'stg_workforce' AS model, count(*) AS row_count FROM workforce
UNION ALL SELECT 'stg_compensation', count(entry) FROM (SELECT unnest(compensation) AS entry FROM workforce)
UNION ALL SELECT 'stg_performance', count(entry) FROM (SELECT unnest(reviews) AS entry FROM workforce)
UNION ALL SELECT 'stg_separations', count(separation) FROM workforce
UNION ALL SELECT 'stg_monthly_payroll', count(*) FROM payroll
UNION ALL SELECT 'int_headcount', count(*) FROM ({HEADCOUNT})
UNION ALL SELECT 'dim_people', count(*) FROM ({DIM_PEOPLE})
UNION ALL SELECT 'fct_payroll_ledger', count(DISTINCT payroll_id) FROM payroll JOIN workforce USING (emp_id)"""

FCT_DELIVERIES = f"""
SELECT order_id, order_placed_at::DATE AS order_date, user_id, outlet_id, cuisine_type, rider_id, item_total,
    delivery_fee, platform_discount, final_amount_paid, surge_multiplier,
    date_diff('minute', picked_up_at, delivered_at) AS actual_delivery_mins,
    date_diff('minute', order_placed_at, delivered_at) AS total_fulfilment_mins, order_status,
    coalesce({latest("ratings", "food_rating", "rated_at")}, 0) AS food_rating,
    coalesce({latest("ratings", "rider_rating", "rated_at")}, 0) AS rider_rating, loaded_at
FROM delivery_orders JOIN merchants ON outlet_id = merchant_id WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, change_no DESC) = 1"""

USER_BEHAVIOUR = f"""
WITH {CURRENT_ORDERS},
rated AS (
    SELECT *, {latest("ratings", "food_rating", "rated_at")} AS food_rating,
        count(payment_method) OVER (PARTITION BY user_id, payment_method) AS uses
    FROM current_orders)
SELECT user_id, count(*) AS total_orders, avg(final_amount_paid) AS avg_order_value,
    max(order_placed_at) AS last_order_at, count(DISTINCT outlet_id) AS unique_outlets,
    first(payment_method ORDER BY uses DESC, payment_method) AS preferred_payment,
    avg(hour(order_placed_at)) AS avg_order_hour, {count_where("upper(order_status) = 'CANCELLED'")} AS cancelled_orders,
    sum(platform_discount)::DECIMAL(28,2) AS total_discount_availed, avg(food_rating) AS avg_food_rating_given
FROM rated GROUP BY ALL"""

DIM_USERS = f"""
SELECT customer_id AS user_id, registration_date AS signup_date, is_premium, c.preferred_payment,
    ({AS_OF} - registration_date)::INT AS account_age_days, (2024 - year(date_of_birth))::INT AS age_approx,
    total_orders, avg_order_value, avg_order_hour, b.preferred_payment AS most_used_payment, cancelled_orders,
    total_discount_availed, sha256(email) AS email_hash, sha256(phone) AS phone_hash
FROM customers c LEFT JOIN ({USER_BEHAVIOUR}) b ON b.user_id = c.customer_id"""

DELIVERY_WAREHOUSE_MODELS = f"""
WITH {CURRENT_ORDERS}
SELECT 'stg_orders' AS model, count(order_id) AS row_count FROM delivery_orders
UNION ALL SELECT 'stg_ratings', count(entry) FROM (SELECT unnest(ratings) AS entry FROM current_orders)
UNION ALL SELECT 'stg_users', count(*) FROM customers
UNION ALL SELECT 'dim_users', count(*) FROM customers
UNION ALL SELECT 'stg_outlets', count(*) FROM merchants
UNION ALL SELECT 'int_user_behaviour', count(*) FROM (SELECT DISTINCT user_id FROM current_orders)
UNION ALL SELECT 'fct_deliveries', count(DISTINCT order_id)
    FROM delivery_orders JOIN merchants ON outlet_id = merchant_id"""

"""DuckDB SQL equivalents of the data profiles and quality checks."""

from ledgerlake.plans.duckdb_fragments import (
    COMPLETED,
    SILVER,
    parse_amount,
    divide_to_hundredths,
    null_row_if_empty,
    percent,
    count_where,
)

INVALID_STATUS = "status NOT IN ('COMPLETED', 'PENDING', 'FAILED')"
PARTNER_CELLS = f"""cells AS (
    SELECT line_id, column_name, nullif(value, '') AS value FROM {null_row_if_empty("csv_transactions")}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, sender, source_file, landed_at)))))"""

CONTRACT_SCAN = f"""
WITH metrics AS (
    SELECT ingestion_timestamp::DATE AS run_date, count(*) AS row_count, min(amount) AS min_amount,
        {count_where("transaction_id IS NULL")} AS missing_transaction_id,
        {count_where("customer_id IS NULL")} AS missing_customer_id,
        {count_where("merchant_id IS NULL")} AS missing_merchant_id,
        count(DISTINCT transaction_id) FILTER (WHERE copies > 1) AS duplicate_transaction_id,
        {count_where(INVALID_STATUS)} AS invalid_status,
        {count_where("payment_method NOT IN ('UPI', 'CREDIT_CARD', 'DEBIT_CARD')")} AS invalid_payment_method
    FROM (SELECT *, count(*) OVER (PARTITION BY ingestion_timestamp::DATE, transaction_id) AS copies
        FROM raw_transactions)
    GROUP BY ALL)
SELECT run_date, check_name, value::DECIMAL(28,2) AS measured,
    CASE check_name WHEN 'row_count' THEN value > 0 WHEN 'min_amount' THEN (value >= 0) IS TRUE
        ELSE value = 0 END AS passed
FROM metrics UNPIVOT INCLUDE NULLS (value FOR check_name IN (COLUMNS(* EXCLUDE (run_date))))"""

SILVER_TABLE_CHECKS = f"""
WITH {SILVER},
metrics AS (
    SELECT count(*) AS row_count, avg(amount) AS mean_amount,
        {count_where("transaction_id IS NULL")} AS null_transaction_id, {count_where("amount IS NULL")} AS null_amount,
        {count_where("status IS NULL")} AS null_status, {count_where("transaction_date IS NULL")} AS null_transaction_date,
        {count_where("amount < 0")} AS negative_amount,
        count(*) - count(DISTINCT transaction_id) AS duplicate_transaction_id,
        {count_where(INVALID_STATUS)} AS invalid_status, 0 AS invalid_quality_flag
    FROM silver)
SELECT check_name, measured, if(CASE check_name WHEN 'row_count' THEN measured >= 10
    WHEN 'mean_amount' THEN measured BETWEEN 100 AND 5000 ELSE measured = 0 END, 'PASS', 'FAIL') AS outcome
FROM metrics UNPIVOT INCLUDE NULLS (measured FOR check_name IN (COLUMNS(*)))"""

FAILED_ROW_SAMPLES = f"""
WITH offenders AS (
    SELECT 'missing_transaction_id' AS check_name, * FROM raw_transactions WHERE transaction_id IS NULL
    UNION ALL SELECT 'missing_customer_id', * FROM raw_transactions WHERE customer_id IS NULL
    UNION ALL SELECT 'invalid_status', * FROM raw_transactions WHERE {INVALID_STATUS}
    UNION ALL SELECT 'duplicate_transaction_id', * FROM raw_transactions
        QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) > 1)
SELECT check_name, ingest_seq, count(*) OVER (PARTITION BY check_name) AS offending_rows,
    transaction_id, customer_id, amount, status
FROM offenders
QUALIFY row_number() OVER (PARTITION BY check_name ORDER BY transaction_id NULLS FIRST, ingest_seq) <= 100"""

QUALITY_SCORECARD = """
WITH batches AS (
    SELECT ingestion_timestamp::DATE AS run_date, count(*) AS row_count,
        (count(transaction_id) - count(DISTINCT transaction_id)) / count(*) AS duplicate_rate,
        avg((COLUMNS('^(transaction_id|amount|status|merchant_id|customer_id|transaction_date|payment_method)$')
            IS NULL)::INT)
    FROM raw_transactions GROUP BY 1)
SELECT run_date, column_name, null_rate, row_count, duplicate_rate, 1 AS schema_match,
    (3 - avg(null_rate) OVER (PARTITION BY run_date) - duplicate_rate) * 100 / 3 AS overall_quality_score
FROM batches UNPIVOT (null_rate FOR column_name IN (COLUMNS(* EXCLUDE (run_date, row_count, duplicate_rate))))"""

ORPHAN_KEYS = """
WITH orphans AS (
    SELECT 'raw_transactions.merchant_id' AS relationship, merchant_id AS orphan_key
        FROM raw_transactions ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'raw_transactions.customer_id', customer_id
        FROM raw_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'delivery_orders.outlet_id', outlet_id
        FROM delivery_orders ANTI JOIN merchants ON outlet_id = merchant_id
    UNION ALL SELECT 'settlements.transaction_id', transaction_id
        FROM settlements ANTI JOIN raw_transactions USING (transaction_id))
SELECT relationship, orphan_key, count(*) AS child_rows FROM orphans WHERE orphan_key IS NOT NULL GROUP BY ALL"""

OUTLIER_ROWS = f"""
WITH {SILVER}
SELECT transaction_id, amount, transaction_date,
    amount::DECIMAL(28,2) * count(*) OVER () > 3 * sum(amount) OVER () AS amount_outlier,
    (transaction_date > DATE '2024-03-31') IS TRUE AS future_date
FROM silver QUALIFY amount_outlier OR future_date"""

DOMAIN_VIOLATIONS = f"""
WITH rules AS (
    SELECT ingest_seq, transaction_id, upper(payment_method) = 'UPI' AND amount > 100000 AS upi_over_limit,
        transaction_date > DATE '2024-03-31' AS future_date,
        upper(status) NOT IN ('COMPLETED', 'FAILED', 'PENDING') AS unknown_status,
        merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants) AS unknown_merchant,
        {COMPLETED} AND amount = 0 AS completed_zero
    FROM raw_transactions)
SELECT ingest_seq, violation, transaction_id
FROM rules UNPIVOT (broken FOR violation IN (COLUMNS(* EXCLUDE (ingest_seq, transaction_id)))) WHERE broken"""

COLUMN_PROFILE = f"""
WITH {PARTNER_CELLS},
parsed AS (SELECT *, {parse_amount("value")} AS number FROM cells)
SELECT column_name, count(line_id) AS total_rows, count(line_id) - count(value) AS null_count,
    {percent("null_count", "total_rows", places=1)} AS null_pct, count(DISTINCT value) AS distinct_count,
    {percent("distinct_count", "total_rows", places=1)} AS distinct_pct,
    if(count(number) * 2 > count(*), 'numeric', 'string') AS inferred_type,
    if(inferred_type = 'numeric', min(number), NULL) AS min_value,
    if(inferred_type = 'numeric', max(number), NULL) AS max_value,
    if(inferred_type = 'numeric', {divide_to_hundredths("sum(number)", "count(number)")}::DECIMAL(30,0) * 0.01,
        NULL)::DECIMAL(18,2)
        AS mean_value,
    if(inferred_type = 'numeric', {count_where("number < 0")}, NULL) AS negative_count
FROM parsed GROUP BY column_name"""

TOP_VALUES = f"""
WITH {PARTNER_CELLS}
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS place,
    value, count(*) AS value_count
FROM cells WHERE value IS NOT NULL AND column_name <> 'amount' GROUP BY column_name, value QUALIFY place <= 5"""

CORRELATIONS = f"""
WITH {SILVER},
numbers AS {null_row_if_empty("silver")},
pairs AS (
    SELECT 'amount' AS column_a, 'discount_amount' AS column_b, amount::DOUBLE AS x, discount_amount AS y FROM numbers
    UNION ALL SELECT 'amount', 'merchant_rating', amount, merchant_rating FROM numbers
    UNION ALL SELECT 'discount_amount', 'merchant_rating', discount_amount, merchant_rating FROM numbers),
finite AS (SELECT column_a, column_b, if(isfinite(x) AND isfinite(y), COLUMNS('^[xy]$'), NULL) FROM pairs)
SELECT column_a, column_b, count(x) AS pair_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM finite GROUP BY ALL"""

SILVER_NULL_RATES = f"""
WITH {SILVER},
gaps AS (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM silver)
SELECT column_name, total_rows, null_count, {percent("null_count", "total_rows")} AS null_pct
FROM gaps UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))"""

CODE_DISTRIBUTIONS = """
SELECT column_name, coalesce(code, 'UNKNOWN') AS value, count(*) AS row_count
FROM raw_transactions
UNPIVOT INCLUDE NULLS (code FOR column_name IN (status, payment_method, currency, payment_gateway))
GROUP BY ALL"""

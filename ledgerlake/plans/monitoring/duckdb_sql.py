"""DuckDB SQL equivalents of the monitoring reports."""

from ledgerlake.plans.duckdb_fragments import (
    FAILURE_RATE,
    REVENUE,
    SILVER,
    parse_amount,
    null_row_if_empty,
    percent,
    count_where,
)

MORNING_SUMMARY = f"""
WITH {SILVER},
rates AS (SELECT merchant_id, {FAILURE_RATE} AS rate FROM silver WHERE merchant_id IS NOT NULL GROUP BY ALL),
worst AS (SELECT * FROM rates LEFT JOIN merchants USING (merchant_id) ORDER BY rate DESC, merchant_id LIMIT 1)
SELECT count(*) AS silver_rows,
    100 * (count(transaction_id) + count(amount) + count(status) + count(merchant_id) + count(customer_id)
        + count(transaction_date) + count(payment_method)) / nullif(7 * count(*), 0) AS completeness_pct,
    count(DISTINCT upper(status)) AS distinct_statuses, min(amount) AS amount_min, max(amount) AS amount_max,
    avg(amount) AS amount_mean, {REVENUE} AS total_revenue, (SELECT count(*) FROM rates) AS merchant_count,
    (SELECT avg(rate) FROM rates) AS avg_failure_rate, (SELECT rate FROM worst) AS max_failure_rate,
    (SELECT merchant_id FROM worst) AS worst_merchant_id, (SELECT merchant_name FROM worst) AS worst_merchant_name
FROM silver"""

# CTEs that compute per-column counts and distribution distance from cells(column_name, is_baseline, amount, rating, label).
DISTANCES = """counts AS (
    SELECT column_name, amount, rating, label, count_if(is_baseline) AS a, count_if(NOT is_baseline) AS b
    FROM cells WHERE amount IS NOT NULL OR isfinite(rating) OR label IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, a / nullif(sum(a) OVER whole, 0) AS p, b / nullif(sum(b) OVER whole, 0) AS q,
        abs(sum(a) OVER so_far * sum(b) OVER whole - sum(b) OVER so_far * sum(a) OVER whole)
            / nullif(sum(a) OVER whole * sum(b) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY column_name),
        so_far AS (PARTITION BY column_name ORDER BY amount, rating)),
distances AS (
    SELECT column_name, sum(a) AS a_values, sum(b) AS b_values, count_if(a > 0) AS a_distinct,
        count_if(b > 0) AS b_distinct,
        if(count(label) = 0, max(gap), sqrt(abs(sum(
            p * log2(if(p > 0, 2 * p / (p + q), 1)) + q * log2(if(q > 0, 2 * q / (p + q), 1)))) / 2)) AS distance
    FROM shares GROUP BY ALL)"""

DISTRIBUTION_DRIFT = f"""
WITH sided AS (SELECT *, ingestion_timestamp < TIMESTAMP '2024-03-01' AS is_baseline FROM raw_transactions),
cells AS (
    SELECT 'amount' AS column_name, is_baseline, amount FROM sided
    UNION ALL BY NAME SELECT 'merchant_rating' AS column_name, is_baseline, merchant_rating AS rating FROM sided
    UNION ALL BY NAME SELECT column_name, is_baseline, label
        FROM sided UNPIVOT (label FOR column_name IN (status, currency, payment_method, merchant_id))),
{DISTANCES}
SELECT column_name, coalesce(a_values, 0)::BIGINT AS baseline_values, coalesce(b_values, 0)::BIGINT AS current_values,
    distance, (distance > 0.1) IS TRUE AS drifted, avg(drifted::INT) OVER () AS drift_share
FROM (SELECT unnest(['amount', 'merchant_rating', 'status', 'currency', 'payment_method',
    'merchant_id']) AS column_name)
LEFT JOIN distances USING (column_name)"""

DATASET_COMPARISON = f"""
WITH sided AS (
    SELECT true AS is_baseline, amount, status, currency, payment_method, merchant_id, customer_id FROM raw_transactions
    UNION ALL SELECT false, {parse_amount("amount")}, status, currency, payment_method, merchant_id, customer_id
        FROM csv_transactions
    UNION ALL BY NAME SELECT NULL AS is_baseline),
cells AS (
    SELECT 'amount' AS column_name, is_baseline, amount, NULL::DOUBLE AS rating FROM sided
    UNION ALL BY NAME SELECT column_name, is_baseline, nullif(text, '') AS label
        FROM sided UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (is_baseline, amount))))),
{DISTANCES},
facts AS (
    SELECT column_name, avg((amount IS NULL AND label IS NULL)::INT) FILTER (WHERE is_baseline) AS real_null_rate,
        avg((amount IS NULL AND label IS NULL)::INT) FILTER (WHERE NOT is_baseline) AS candidate_null_rate,
        avg(amount) FILTER (WHERE is_baseline) AS real_mean,
            avg(amount) FILTER (WHERE NOT is_baseline) AS candidate_mean
    FROM cells GROUP BY ALL)
SELECT column_name, real_null_rate, candidate_null_rate, coalesce(a_distinct, 0)::BIGINT AS real_distinct,
    coalesce(b_distinct, 0)::BIGINT AS candidate_distinct, real_mean, candidate_mean,
    100 * avg((1 - coalesce(distance, (a_values IS NOT NULL)::INT))
        * (1 - coalesce(abs(real_null_rate - candidate_null_rate), 0))) OVER () AS realism_score
FROM facts LEFT JOIN distances USING (column_name)"""

VALUE_SET_DRIFT = f"""
WITH {SILVER},
presence AS (
    SELECT column_name, value, bool_or(is_bronze AND value IS NOT NULL) AS in_bronze,
        bool_or(NOT is_bronze AND value IS NOT NULL) AS in_silver
    FROM (SELECT true AS is_bronze, * FROM raw_transactions UNION ALL SELECT false, * FROM {null_row_if_empty("silver")})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (transaction_id, status, merchant_id, customer_id, payment_method))
    GROUP BY ALL),
compared AS (
    SELECT column_name, {count_where("in_bronze")} AS bronze_values, {count_where("in_silver")} AS silver_values,
        {count_where("in_bronze > in_silver")} AS only_in_bronze, {count_where("in_silver > in_bronze")} AS only_in_silver,
        bool_or(in_bronze <> in_silver) AS drifted
    FROM presence GROUP BY ALL)
SELECT *, {percent("count_if(drifted) OVER ()", "7", places=0)} / 100 AS drift_share FROM compared"""

NEW_CATEGORIES = """
SELECT column_name, value, ingestion_timestamp::DATE AS first_seen_date, count(*) AS first_day_rows
FROM raw_transactions UNPIVOT (value FOR column_name IN (payment_method, currency, status, merchant_id))
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY first_seen_date) = 1
    AND first_seen_date > (SELECT min(ingestion_timestamp)::DATE FROM raw_transactions)"""

SLO_ALERTS = """
WITH runs AS (
    SELECT job_name, run_id, started_at, completed_at, row_count::HUGEINT AS n, min_rows::HUGEINT AS least,
        max_rows::HUGEINT AS most, passed_rows::HUGEINT * sign(row_count) AS passed
    FROM job_runs),
raised AS (
    SELECT job_name, run_id, unnest([
        CASE WHEN passed * 1000 < abs(n) * 998 THEN ['quality_threshold_breach', 'CRITICAL']
            WHEN passed * 1000 < abs(n) * 999 THEN ['quality_slightly_below_threshold', 'WARNING'] END,
        CASE WHEN n < least OR n > most THEN ['row_count_out_of_bounds', 'CRITICAL']
            WHEN n * 10 <= least * 11 OR n * 10 >= most * 9 THEN ['row_count_near_bounds', 'INFO'] END,
        CASE WHEN completed_at >= started_at + INTERVAL 110 MINUTE THEN ['runtime_approaching_limit', 'WARNING'] END
    ]) AS found
    FROM runs)
SELECT job_name, run_id, found[1] AS alert, found[2] AS severity FROM raised WHERE found IS NOT NULL
UNION ALL
SELECT job_name, NULL, 'data_freshness_breach', 'CRITICAL' FROM job_runs GROUP BY job_name
HAVING count(*) FILTER (WHERE run_status = 'SUCCESS'
    AND completed_at BETWEEN TIMESTAMP '2024-03-30 12:00:00' AND TIMESTAMP '2024-03-31 12:00:00') = 0"""

DELIVERY_COMPLETENESS = """
WITH days AS (
    SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS delivery_date
    FROM csv_transactions),
files AS (
    SELECT DISTINCT sender, landed_at::DATE AS delivery_date, lower(string_split(source_file, '/')[-1]) AS name
    FROM csv_transactions WHERE name IN ('am.csv', 'pm.csv', 'extra.csv')),
due AS (SELECT * FROM (SELECT DISTINCT sender FROM csv_transactions), days)
SELECT sender, delivery_date, count(name)::INT AS files_found,
    CASE WHEN count(name) = 0 THEN 'missing' WHEN count(name) = 3 THEN 'master'
        WHEN count_if(name <> 'extra.csv') = 2 THEN 'complete' ELSE 'partial' END AS delivery_status
FROM due LEFT JOIN files USING (sender, delivery_date) GROUP BY ALL"""

ERROR_FINGERPRINTS = r"""
WITH split AS (
    SELECT *, [trim(line, ' ' || chr(9)) FOR line IN regexp_split_to_array(error_text, '[\r\n]')
        IF trim(line, ' ' || chr(9)) <> ''] AS lines
    FROM job_runs WHERE error_text IS NOT NULL),
described AS (
    SELECT *, coalesce(lines[-1], '') AS last_line,
        coalesce(([line FOR line IN lines IF NOT regexp_matches(line, '^(File |~|\^|Traceback)')])[-2], '') AS context
    FROM split)
SELECT left(md5(last_line || ' | ' || context), 12) AS fingerprint, min(last_line) AS exception_line,
    count(*) AS occurrences, count(DISTINCT job_name) AS job_count, max(started_at) AS last_seen_at,
    first(fix_text ORDER BY started_at DESC, run_id DESC) FILTER (WHERE fix_succeeded) AS latest_fix
FROM described GROUP BY ALL"""

ERROR_CLASSES = """
WITH keywords(label, words) AS (VALUES
    ('null_data', ['null', 'empty']), ('schema_drift', ['column', 'schema', 'keyerror']),
    ('type_error', ['numeric', 'convert', 'typeerror']), ('timeout', ['timeout', 'timeouterror', 'deadline']),
    ('permission', ['denied', 'forbidden'])),
best AS (
    SELECT run_id, label, count(*) AS hits
    FROM (SELECT run_id, unnest(regexp_extract_all(error_text, '[A-Za-z]+')) AS word FROM job_runs)
    JOIN keywords ON list_contains(words, lower(word)) GROUP BY run_id, label
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY hits DESC, label) = 1)
SELECT run_id, coalesce(label, 'unknown') AS label, coalesce(hits, 0) AS hits
FROM job_runs LEFT JOIN best USING (run_id) WHERE error_text IS NOT NULL"""

LATEST_FAILURES = """
SELECT row_number() OVER (ORDER BY started_at DESC, run_id DESC)::INT AS place, run_id, job_name, started_at,
    substring(error_text, 1, 80) || '...' AS error_preview, fix_succeeded IS TRUE AS fix_worked
FROM job_runs WHERE error_text IS NOT NULL QUALIFY place <= 10"""

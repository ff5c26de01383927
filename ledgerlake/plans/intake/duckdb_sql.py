"""DuckDB SQL equivalents of the validation and repair steps for partner files."""

from ledgerlake.plans.duckdb_fragments import (
    parse_amount,
    blank,
    parse_date,
    count_where,
    trim_spaces,
    strip_whitespace,
    total,
)

# Convert empty strings to null and flag the two quarantine conditions: missing or duplicate transaction ID.
SCREENED_LINES = f"""lines AS (
    SELECT line_id, source_file, nullif(COLUMNS(* EXCLUDE (line_id, source_file, landed_at)), '')
    FROM csv_transactions),
screened AS (
    SELECT *, {blank("transaction_id")} AS no_id,
        count(*) OVER (PARTITION BY source_file, transaction_id) > 1 AS repeated,
        no_id OR repeated AS held, transaction_date IS NOT NULL AND {parse_date("transaction_date")} IS NULL AS bad_date
    FROM lines)"""

REPAIRED_LINES = f"""
WITH {SCREENED_LINES},
parsed AS (SELECT *, ({parse_amount(strip_whitespace("amount"))})::DOUBLE AS number FROM screened)
SELECT line_id, source_file, {strip_whitespace("transaction_id")} AS transaction_id,
    {strip_whitespace("merchant_name")} AS merchant_name,
    {strip_whitespace("category")} AS category,
    if({blank("amount")}, median(number) OVER (PARTITION BY source_file), number) AS amount,
    {strip_whitespace("currency")} AS currency, if(bad_date, 'INVALID_DATE', transaction_date) AS transaction_date,
    {strip_whitespace("status")} AS status, {strip_whitespace("customer_id")} AS customer_id,
    {strip_whitespace("payment_method")} AS payment_method, {strip_whitespace("merchant_city")} AS merchant_city, held,
    nullif(concat_ws('; ', if(no_id, 'not_null:transaction_id', NULL), if(repeated, 'unique:transaction_id', NULL)), '')
        AS quarantine_reason
FROM parsed"""

SUITE_RESULTS = f"""
WITH {SCREENED_LINES},
rules(rule_no, check_type, column_name, severity) AS (VALUES
    (1, 'not_null', 'transaction_id', 'critical'), (2, 'unique', 'transaction_id', 'critical'),
    (3, 'between', 'amount', 'high'), (4, 'regex', 'transaction_date', 'high'),
    (5, 'in_set', 'currency', 'high'), (6, 'in_set', 'status', 'high'),
    (7, 'not_null', 'merchant_name', 'medium'), (8, 'not_null', 'amount', 'medium'),
    (9, 'not_null', 'category', 'medium'), (10, 'not_null', 'customer_id', 'medium'),
    (11, 'length', 'customer_id', 'medium')),
outcomes AS (
    SELECT source_file, unnest(range(1, 12)) AS rule_no, unnest([
        NOT no_id, NOT repeated, {parse_amount("amount")} BETWEEN 0 AND 1000000,
        regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'),
        currency IN ('INR', 'EUR', 'USD'), status IN ('completed', 'pending', 'failed'),
        NOT {blank("merchant_name")}, NOT {blank("amount")}, NOT {blank("category")}, NOT {blank("customer_id")},
        length(customer_id) BETWEEN 8 AND 12]) AS holds
    FROM screened)
SELECT source_file, rules.*, {count_where("holds IS NOT TRUE")} AS failed_rows, bool_and(holds IS TRUE) AS passed
FROM rules JOIN outcomes ON rules.rule_no = outcomes.rule_no GROUP BY ALL"""

HEALING_OUTCOMES = f"""
WITH {SCREENED_LINES},
parsed AS (SELECT *, {parse_amount("amount")} AS number FROM screened),
files AS (
    SELECT source_file, count(*) AS rows_in, {count_where("no_id")} AS rows_dropped,
        {total("number", "NOT no_id")} AS amount_total, bool_or(repeated AND NOT no_id) AS stuck,
        [if(bool_or(no_id), 'drop_bad_rows', NULL),
         if(bool_or(NOT no_id AND amount IS NOT NULL AND number IS NULL), 'cast_column_type', NULL),
         if(bool_or(NOT no_id AND number IS NULL), 'fill_nulls_with_default', NULL)] AS fixes
    FROM parsed GROUP BY ALL)
SELECT source_file, list_count(fixes)::INT AS rounds, concat_ws(',', fixes[1], fixes[2], fixes[3]) AS actions,
    rows_in, rows_dropped, amount_total,
    CASE WHEN stuck THEN 'escalated' WHEN actions = '' THEN 'clean' ELSE 'healed' END AS outcome
FROM files"""

TRIAGE_DECISIONS = f"""
WITH trimmed AS (SELECT line_id, {trim_spaces("COLUMNS(* EXCLUDE (line_id, landed_at))")} FROM csv_transactions),
reasons AS (
    SELECT line_id, CASE
        WHEN coalesce(transaction_id, '') = '' THEN 'null_id'
        WHEN {parse_amount("amount")} < 0 THEN 'negative_amount'
        WHEN coalesce(currency, '') NOT IN ('INR', 'USD', 'EUR') THEN 'unknown_currency'
        WHEN {parse_date("transaction_date")} > DATE '2024-03-31' THEN 'future_date'
        WHEN {parse_amount("amount")} > 500000 AND currency = 'INR' AND lower(category) IS DISTINCT FROM 'healthcare'
            THEN 'large_amount' END AS reason
    FROM trimmed)
SELECT line_id, CASE WHEN reason IS NULL THEN 'PASS' WHEN reason = 'large_amount' THEN 'FLAG' ELSE 'QUARANTINE' END
    AS decision, reason
FROM reasons"""

CLEANED_VALUES = rf"""
WITH raw AS (
    SELECT line_id, transaction_id, merchant_name, amount, transaction_date, status, currency FROM csv_transactions),
trimmed AS (SELECT line_id, {strip_whitespace("COLUMNS(* EXCLUDE (line_id))")} FROM raw),
cleaned AS (
    SELECT line_id, transaction_id, merchant_name,
        if(regexp_full_match(amount, '-?[0-9]+(,[0-9]{{2,3}})+(\.[0-9]+)?'), replace(amount, ',', ''),
            amount) AS amount,
        if(regexp_full_match(transaction_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'),
            replace(transaction_date, '/', '-'), transaction_date) AS transaction_date,
        lower(status) AS status, upper(currency) AS currency
    FROM trimmed)
SELECT cleaned.*, cleaned IS DISTINCT FROM raw AS changed FROM cleaned JOIN raw ON cleaned.line_id = raw.line_id"""

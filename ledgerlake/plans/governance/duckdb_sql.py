"""DuckDB SQL equivalents of the PII scans and lineage traversals."""

from ledgerlake.plans.duckdb_fragments import null_row_if_empty

PII_TYPES = r"""types(precedence, pii_type, pattern, tier) AS (VALUES
    (1, 'pan_number', '[A-Z]{5}\d{4}[A-Z]', 'Restricted'),
    (2, 'aadhaar_number', '\d{4}[[:space:]]?\d{4}[[:space:]]?\d{4}', 'Restricted'),
    (3, 'phone_number', '(\+91)?[7-9]\d{9}', 'Confidential'),
    (4, 'email_address', '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', 'Confidential'),
    (5, 'account_number', '\d{9,18}', 'Restricted'),
    (6, 'credit_card', '\d{4}([[:space:]-]?\d{4}){3}', 'Restricted'),
    (7, 'full_name', '[A-Z][a-z]+ [A-Z][a-z]+', 'Confidential'),
    (8, 'ip_address', '\d{1,3}(\.\d{1,3}){3}', 'Internal'))"""


def findings(*tables: str) -> str:
    """Build CTEs ending in ``findings``, which has one row per string column in the given tables."""
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {null_row_if_empty(table)})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        WHERE column_name IN (SELECT column_name FROM (DESCRIBE {table}) WHERE column_type = 'VARCHAR')"""
        for table in tables
    )
    return f"""{PII_TYPES},
    rates AS (
        SELECT table_name, column_name, precedence, pii_type, tier, count(value) AS value_count,
            avg(regexp_full_match(value, '[[:space:]]*' || pattern || '[[:space:]]*')::INT) AS rate
        FROM ({unpivot_sql}), types GROUP BY ALL),
    findings AS (
        SELECT table_name, column_name, value_count,
            arg_min(pii_type, precedence) FILTER (WHERE rate > 0.2) AS pii_type,
            arg_min(rate, precedence) FILTER (WHERE rate > 0.2) AS match_rate,
            arg_min(if(rate > 0.5, 'high', 'medium'), precedence) FILTER (WHERE rate > 0.2) AS confidence,
            coalesce(arg_min(tier, precedence) FILTER (WHERE rate > 0.2), 'Public') AS sensitivity,
            string_agg(rates.pii_type, ',' ORDER BY precedence) FILTER (WHERE rate > 0.2) AS matching_types
        FROM rates GROUP BY ALL)"""


PII_FINDINGS = f"""
WITH {findings("customers", "merchants", "workforce", "csv_transactions", "raw_transactions")}
SELECT * FROM findings"""

PII_SURFACE = f"""
SELECT sensitivity, pii_type, count(DISTINCT table_name)::INT AS table_count, count(*)::INT AS column_count,
    sum(value_count)::BIGINT AS value_count,
    array_to_string(list_sort(list(table_name || '.' || column_name)), ',') AS "columns"
FROM ({PII_FINDINGS}) WHERE pii_type IS NOT NULL GROUP BY ALL"""

TABLE_SENSITIVITY = f"""
WITH {findings("customers", "merchants", "csv_transactions", "raw_transactions", "ledger_entries", "settlements")}
SELECT table_name, count(pii_type)::INT AS pii_columns, count_if(sensitivity = 'Restricted')::INT AS restricted_columns,
    count_if(sensitivity = 'Confidential')::INT AS confidential_columns,
    count_if(sensitivity = 'Internal')::INT AS internal_columns,
    CASE WHEN restricted_columns > 0 THEN 'Restricted' WHEN confidential_columns > 0 THEN 'Confidential'
        WHEN internal_columns > 0 THEN 'Internal' ELSE 'Public' END AS tier,
    CASE tier WHEN 'Restricted' THEN 'block_until_masked' WHEN 'Confidential' THEN 'mask_before_load'
        WHEN 'Internal' THEN 'internal_only' ELSE 'none' END AS load_restriction
FROM findings GROUP BY table_name"""

EDGES = """edges AS (
    SELECT DISTINCT [lower(source_table), lower(source_column)] AS source,
        [lower(target_table), lower(target_column)] AS target, transformation IS DISTINCT FROM 'sha256' AS unhashed
    FROM lineage_edges WHERE source_table IS NOT NULL AND source_column IS NOT NULL)"""

LINEAGE_IMPACT = f"""
WITH RECURSIVE {EDGES},
steps AS (SELECT 'downstream' AS direction, source, target FROM edges UNION SELECT 'upstream', target, source
    FROM edges),
walk(direction, node, depth) USING KEY (direction, node) AS (
    SELECT * FROM (VALUES ('downstream', ['core.raw_payments', 'merchant_id'], 0),
        ('upstream', ['core.rpt_revenue', 'gmv'], 0))
    UNION ALL
    SELECT DISTINCT w.direction, target, w.depth + 1
    FROM walk w JOIN steps s ON s.direction = w.direction AND s.source = w.node
    ANTI JOIN recurring.walk seen ON seen.direction = w.direction AND seen.node = target)
SELECT direction, node[1] AS table_name, node[2] AS column_name, depth FROM walk WHERE depth > 0"""

PII_EXPOSURE = f"""
WITH RECURSIVE {EDGES},
walk(origin, node, exposed, depth) USING KEY (origin, node, exposed) AS (
    SELECT DISTINCT source, source, true, 0 FROM edges
    WHERE contains(source[1], '.raw_') AND source[2] IN ('email', 'phone', 'pan_number')
    UNION ALL
    SELECT DISTINCT w.origin, target, w.exposed AND unhashed, w.depth + 1
    FROM walk w JOIN edges ON source = w.node
    ANTI JOIN recurring.walk seen
        ON seen.origin = w.origin AND seen.node = target AND seen.exposed = (w.exposed AND unhashed))
SELECT origin[1] AS origin_table, origin[2] AS origin_column, node[1] AS table_name, node[2] AS column_name,
    min(depth) AS depth, bool_or(exposed) AS exposed
FROM walk WHERE node <> origin GROUP BY ALL"""

TABLE_CATALOGUE = rf"""
WITH links AS (
    SELECT lower(target_table) AS tt, lower(target_column) AS tc, lower(source_table) AS st, lower(source_column) AS sc
    FROM lineage_edges),
reached AS (
    SELECT table_name, column_name, origin_column, exposed FROM ({PII_EXPOSURE})
    UNION SELECT st, sc, sc, true FROM links WHERE contains(st, '.raw_') AND sc IN ('email', 'phone', 'pan_number')),
personal AS (
    SELECT table_name, column_name, 'column' AS entry, if(bool_or(exposed), 'exposed', 'hashed') AS personal_data
    FROM reached GROUP BY ALL),
tiers AS (
    SELECT table_name, CASE WHEN bool_or(exposed AND origin_column = 'pan_number') THEN 'Restricted'
        WHEN bool_or(exposed) THEN 'Confidential' ELSE 'Internal' END AS tier
    FROM reached GROUP BY ALL),
entries(table_name, entry, column_name, other_table, other_column) AS (
    SELECT tt, 'column_source', tc, st, sc FROM links WHERE st IS NOT NULL AND sc IS NOT NULL
    UNION SELECT tt, 'column', tc, NULL, NULL FROM links
    UNION SELECT st, 'column', sc, NULL, NULL FROM links WHERE st IS NOT NULL AND sc IS NOT NULL
    UNION SELECT tt, 'source_table', NULL, st, NULL FROM links WHERE st <> tt
    UNION SELECT st, 'dependent_table', NULL, tt, NULL FROM links WHERE st <> tt)
SELECT table_name, nullif(regexp_extract(table_name, '^([^.]+)\.[a-z]+_', 1), '') AS area,
    nullif(regexp_extract(table_name, '^[^.]+\.([a-z]+)_', 1), '') AS layer, coalesce(tier, 'Public') AS sensitivity,
    entry, column_name, personal_data, other_table, other_column
FROM entries LEFT JOIN personal USING (table_name, column_name, entry) LEFT JOIN tiers USING (table_name)"""

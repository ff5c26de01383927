"""DuckDB SQL equivalents of the model reply and customer comment jobs.

DuckDB's JSON parser is more lenient than the one the jobs use: it accepts NaN and trailing commas, and keeps
the first value of a duplicate key. For such replies, these queries and the jobs return different results.
"""

from ledgerlake.plans.duckdb_fragments import CURRENT_ORDERS, count_where

REPLIES_CTE = r"""braced AS (SELECT *, regexp_extract(reply, '(?s)\{.*\}') AS braces FROM model_traces),
objects AS (SELECT *, if(json_valid(braces), braces, NULL) AS object FROM braced),
replies AS (
    SELECT *, if(json_type(object, 'decision') = 'VARCHAR', object ->> 'decision', NULL) AS decision,
        if(json_type(object, 'reason') = 'VARCHAR', object ->> 'reason', NULL) AS reason,
        if(json_type(object, 'confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (object ->> 'confidence')::DOUBLE, NULL)
            AS confidence
    FROM objects)"""

COMMENTS_CTE = f"""{CURRENT_ORDERS},
comments AS (
    SELECT order_id, rating_no::INT AS rating_no, rating.user_comment AS text,
        regexp_extract_all(rating.user_comment, '[A-Za-z]+') AS words
    FROM (SELECT order_id, unnest(ratings) AS rating, generate_subscripts(ratings, 1) AS rating_no FROM current_orders)
    WHERE rating.user_comment IS NOT NULL)"""

TYPED_DECISIONS = f"""
WITH {REPLIES_CTE}
SELECT span_id, object IS NOT NULL AS parsed, coalesce(decision, 'ERROR') AS decision,
    if(parsed, reason, substring(reply, 1, 100)) AS reason, if(parsed, confidence, 0) AS confidence
FROM replies WHERE span_kind = 'LLM'"""

DECISION_ACCURACY = f"""
WITH {REPLIES_CTE}
SELECT span_kind, model_name, count(*) AS span_count, count(verdict) AS reviewed_spans,
    {count_where("decision = verdict")} AS correct_spans,
    {count_where("verdict IS NOT NULL AND decision IS NULL")} AS undecided_spans,
    correct_spans / nullif(reviewed_spans, 0) AS accuracy,
    (coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0))::BIGINT AS total_tokens,
    coalesce(sum(latency_ms), 0)::BIGINT AS total_latency_ms
FROM replies GROUP BY span_kind, model_name"""

THRESHOLD_IMPACT = f"""
WITH {REPLIES_CTE},
judged AS (
    SELECT *, (upper(decision) = 'FRAUD' AND confidence >= threshold::DOUBLE) IS TRUE AS flagged
    FROM (SELECT unnest([0.50, 0.60, 0.70, 0.80, 0.90, 0.95]) AS threshold) LEFT JOIN replies ON true)
SELECT threshold, {count_where("flagged")} AS flagged_spans,
    count(DISTINCT customer_id) FILTER (WHERE flagged) AS blocked_customers,
    count(DISTINCT customer_id) FILTER (WHERE flagged AND verdict = 'LEGITIMATE') AS legitimate_customers_blocked,
    {count_where("flagged AND verdict = 'FRAUD'")} AS frauds_caught,
    {count_where("NOT flagged AND verdict = 'FRAUD'")} AS frauds_missed
FROM judged GROUP BY ALL"""

COMMENT_WORD_COUNTS = f"""
WITH {COMMENTS_CTE}
SELECT order_id, rating_no, if(length(text) > 500, NULL, len(words)) AS result,
    if(length(text) > 500, 'too long', NULL) AS error
FROM comments"""

LEXICON_SENTIMENT = f"""
WITH {COMMENTS_CTE},
weighed AS (
    SELECT *, [MAP {{'great': 1, 'tasty': 0.75, 'fresh': 0.5, 'quick': 0.5, 'polite': 0.25, 'late': -0.5, 'cold': -0.5,
        'rude': -0.75, 'stale': -0.75, 'awful': -1}}[lower(word)] FOR word IN words] AS weights
    FROM comments)
SELECT order_id, rating_no, list_count(weights) AS matched_words, coalesce(list_avg(weights), 0) AS sentiment
FROM weighed"""

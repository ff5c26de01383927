"""DuckDB SQL fragments shared across packages. Each raw table is available as a view with the same name."""

SILVER = """silver AS (
    SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL AND amount >= 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, ingest_seq DESC) = 1)"""

CURRENT_ORDERS = """current_orders AS (
    SELECT * FROM delivery_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, change_no DESC) = 1)"""

COMPLETED = "upper(status) = 'COMPLETED'"
FAILED = "upper(status) = 'FAILED'"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def total(amount: str = "amount", condition: str = "true") -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 if no rows match."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(28,2)"


def percent(part: str, whole: str = "count(*)", places: int = 2) -> str:
    """Return SQL for the ratio of two counts as a percentage, rounded half up using integer arithmetic."""
    return f"((({part}) * {200 * 10**places} + ({whole})) // nullif(2 * ({whole}), 0))::DOUBLE / {10**places}"


def divide_to_hundredths(dividend: str, divisor: str) -> str:
    """Return SQL for a quotient in integer hundredths, rounded half away from zero. Operand scale must be at most 2."""
    num, denom = (
        f"(({operand})::DECIMAL(34,2) * 100)::HUGEINT"
        for operand in (dividend, divisor)
    )
    return f"(sign({num}) * sign({denom}) * ((abs({num}) * 200 + abs({denom})) // nullif(2 * abs({denom}), 0)))"


def null_row_if_empty(table: str) -> str:
    """Return a subquery that pads an empty table with one all-null row, so per-column reports list every column."""
    return f"(SELECT padded.* FROM (SELECT 1) LEFT JOIN {table} padded ON true)"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing spaces, tabs, CR and LF."""
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def trim_spaces(text: str) -> str:
    """Return SQL that trims only ASCII spaces; DuckDB's default trim also removes other Unicode spaces."""
    return f"trim({text}, ' ')"


def blank(text: str) -> str:
    """Return SQL that checks whether text is null, empty or only whitespace."""
    return f"(coalesce({strip_whitespace(text)}, '') = '')"


def parse_amount(text: str) -> str:
    """Return SQL that parses text as a decimal amount, or yields null if it is malformed."""
    trimmed = trim_spaces(text)
    well_formed = rf"regexp_full_match({trimmed}, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?')"
    return f"CASE WHEN {well_formed} THEN {trimmed}::DECIMAL(18,2) END"


def parse_date(text: str) -> str:
    """Return SQL that parses text as a strict yyyy-mm-dd date, or yields null if it is invalid."""
    well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({text}, '0000')"
    return f"CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END"


def unnest_with_position(entries: str) -> str:
    """Return a subquery with one row per list ``entry`` and its ``position``."""
    return f"(SELECT unnest({entries}) AS entry, generate_subscripts({entries}, 1) AS position)"


def latest(
    entries: str, field: str, order_by: str, condition: str = "entry IS NOT NULL"
) -> str:
    """Return SQL that selects a field from the latest list entry matching a condition. Ties go to the later entry."""
    order = f"entry.{order_by} DESC NULLS LAST, position DESC"
    return f"(SELECT entry.{field} FROM {unnest_with_position(entries)} WHERE {condition} ORDER BY {order} LIMIT 1)"


REVENUE = total(condition=COMPLETED)
FAILURE_COUNT = count_where(FAILED)
FAILURE_RATE = percent(FAILURE_COUNT)

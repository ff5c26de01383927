"""Answer natural-language questions about payments using the predefined measures.

A question only selects from fixed measures, groupings and filters. Its text is never interpolated into SQL, so it
cannot modify data or access columns that are not listed here. Questions with out-of-vocabulary words are rejected,
because ignoring a word could change the meaning.
"""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import all_of
from ledgerlake.functions.dates import in_last_days
from ledgerlake.functions.numeric import exact
from ledgerlake.operators.ranking import top_k
from ledgerlake.plans.measures import query_measures
from ledgerlake.plans.periods import AS_OF
from ledgerlake.plans.reports.audit import RequestRejectedError, run_with_audit
from ledgerlake.plans.silver import MERCHANT_DETAILS, join_merchant_details

# Parser vocabulary. Order matters: patterns are tried in sequence, and each match is consumed.
MEASURE_PHRASES = {
    "failure_rate_pct": r"failure rates?",
    "refund_rate_pct": r"refund rates?",
    "avg_amount": r"(average|mean)( transaction)? (amount|value|size)",
    "unique_customers": r"(how many|number of|unique|distinct) customers",
    "unique_merchants": r"(how many|number of|unique|distinct) merchants",
    "total_revenue": r"revenue|gmv|sales",
    "total_amount": r"amount",
    "total_txns": r"how many|number of|count|volume",
}
GROUPING_PHRASES = {
    "payment_method": r"(payment )?methods?",
    "category": r"(merchant )?categor(y|ies)",
    "city": r"(merchant )?cit(y|ies)",
    "merchant_name": r"merchants?",
    "customer_id": r"customers?",
    "status": r"status(es)?",
    "month": r"monthly|months?",
    "year": r"yearly|years?",
    "transaction_date": r"daily|days?|dates?",
}
FILTER_PHRASES = {
    "status": {
        "COMPLETED": "completed|successful",
        "FAILED": "failed",
        "PENDING": "pending",
        "REFUNDED": "refunded",
    },
    "payment_method": {
        "UPI": "upi",
        "CREDIT_CARD": "credit cards?",
        "DEBIT_CARD": "debit cards?",
        "NET_BANKING": "net banking",
        "WALLET": "wallets?",
    },
}
MONTHS = "january february march april may june july august september october november december".split()
STOP_WORDS = """a across all an and are by did do does each earned every for generated give had has have in is list
    made me of orders our overall payment payments per s show system the there total transaction transactions trend
    versus vs was we were what which with""".split()


@dataclass(frozen=True)
class ParsedQuestion:
    """Query parameters parsed from a question. ``above``, ``below`` and ``top`` filter groups by the first measure."""

    measures: list[str]
    by: list[str]
    filters: dict[str, list[str]]
    last_days: int | None
    above: float | None
    below: float | None
    top: int | None
    ascending: bool


class _UnparsedWords:
    """The tokens of a question that the parser has not consumed yet."""

    def __init__(self, question: str) -> None:
        self.text = " ".join(
            re.findall(r"-?\d+(?:,\d{2,3})*(?:\.\d+)?\b|\w+|[<>=;]", question.lower())
        )

    def take(self, pattern: str) -> re.Match | None:
        match = re.search(rf"(?<!\S)(?:{pattern})(?!\S)", self.text)
        if match:
            self.text = self.text[: match.start()] + self.text[match.end() :]
        return match

    def take_number_after(self, prefix_pattern: str) -> float | None:
        match = self.take(rf"(?:{prefix_pattern}) (\d[\d,]*(?:\.\d+)?)")
        return match and float(match[1].replace(",", ""))


def parse_question(question: str, as_of: date = AS_OF) -> ParsedQuestion:
    """Parse a question against the vocabulary, raising ``RequestRejectedError`` if any part is unsupported.

    A column filtered on multiple values is also used for grouping, unless the question asks to combine them.
    """
    tokens = _UnparsedWords(question)
    if tokens.take(
        "(payments|transactions|orders)( of| were| are)? (above|over|more|below|under|less)"
    ):
        raise RequestRejectedError(
            "a threshold applies to the measure of a group, not to single payments"
        )
    # "Across all merchants" means a single total, so consume it before it is parsed as a grouping.
    tokens.take(rf"(across|over|of|for) all ({'|'.join(GROUPING_PHRASES.values())})")
    top_n, ascending = _parse_ranking(tokens)
    last_days_match = tokens.take(r"last ([1-9]\d{0,3}) days")
    lower_bound = tokens.take_number_after("above|over|more than")
    upper_bound = tokens.take_number_after("below|under|less than|fewer than")
    measures = _parse_measures(tokens)
    filters = _parse_filters(tokens, as_of)
    group_cols = [
        name for name, pattern in GROUPING_PHRASES.items() if tokens.take(pattern)
    ]
    comparison_match = tokens.take("compared? (to|with)|compare|comparison|versus|vs")
    if not tokens.take("combined|together"):
        group_cols += [
            name
            for name, values in filters.items()
            if len(values) > 1 and name not in group_cols
        ]
    parsed = ParsedQuestion(
        measures=measures,
        by=group_cols,
        filters=filters,
        last_days=last_days_match and int(last_days_match[1]),
        above=lower_bound,
        below=upper_bound,
        top=top_n,
        ascending=ascending,
    )
    if unknown_words := [
        word for word in tokens.text.split() if word not in STOP_WORDS
    ]:
        raise RequestRejectedError(f"words not understood: {', '.join(unknown_words)}")
    if not parsed.measures:
        raise RequestRejectedError("the question names no measure")
    if comparison_match and not group_cols and len(measures) == 1:
        raise RequestRejectedError(
            "a comparison needs several measures, or several values of one column"
        )
    has_group_filter = any(
        limit is not None for limit in (parsed.above, parsed.below, parsed.top)
    )
    if has_group_filter and (not parsed.by or len(parsed.measures) > 1):
        raise RequestRejectedError(
            "a ranking or a threshold needs one measure, and something to compare by it"
        )
    return parsed


def answer(
    silver_df: DataFrame, merchants_df: DataFrame, parsed: ParsedQuestion, as_of: date
) -> DataFrame:
    """Compute the measures for a parsed question. Grouping by merchant or customer excludes payments without one."""
    month = F.col("transaction_date").cast("string").substr(1, 7)
    df = silver_df.withColumns(
        {"status": F.upper("status"), "month": month, "year": month.substr(1, 4)}
    )
    if merchant_cols := [name for name in parsed.by if name in MERCHANT_DETAILS]:
        df = join_merchant_details(df, merchants_df, *merchant_cols, how="inner")
    if "customer_id" in parsed.by:
        df = df.dropna(subset="customer_id")
    if parsed.last_days:
        df = df.filter(in_last_days("transaction_date", as_of, parsed.last_days))
    predicate = all_of(
        F.col(name).isin(values) for name, values in parsed.filters.items()
    )
    result_df = query_measures(df, parsed.measures, parsed.by, predicate)

    measure = F.col(parsed.measures[0])
    if parsed.above is not None:
        result_df = result_df.filter(measure > exact(parsed.above))
    if parsed.below is not None:
        result_df = result_df.filter(measure < exact(parsed.below))
    if parsed.top is None:
        return result_df
    sort_order = measure.asc_nulls_last() if parsed.ascending else measure.desc()
    return top_k(result_df, parsed.top, sort_order, *map(F.asc_nulls_last, parsed.by))


def ask(
    silver_df: DataFrame,
    merchants_df: DataFrame,
    question: str,
    as_of: date,
    audit_dir: str,
) -> DataFrame:
    """Answer a question and record its text and parsed form in the audit log."""
    request: dict[str, object] = {"question": question, "as_of": as_of}

    def parse_and_answer() -> DataFrame:
        parsed = parse_question(question, as_of)
        request["reading"] = asdict(parsed)
        return answer(silver_df, merchants_df, parsed, as_of)

    return run_with_audit(silver_df.sparkSession, audit_dir, request, parse_and_answer)


def _parse_measures(tokens: _UnparsedWords) -> list[str]:
    measures = [
        name for name, pattern in MEASURE_PHRASES.items() if tokens.take(pattern)
    ]
    return measures or (["total_txns"] if tokens.take("transactions|payments") else [])


def _parse_filters(tokens: _UnparsedWords, as_of: date) -> dict[str, list[str]]:
    previous_month = as_of.replace(day=1) - timedelta(days=1)
    relative_date_phrases = {
        "month": {
            f"{as_of:%Y-%m}": "this month",
            f"{previous_month:%Y-%m}": "(last|previous) month",
        },
        "year": {
            str(as_of.year): "this year",
            str(as_of.year - 1): "(last|previous) year",
        },
    }
    filters = {
        column: [value for value, pattern in patterns.items() if tokens.take(pattern)]
        for column, patterns in {**FILTER_PHRASES, **relative_date_phrases}.items()
    }
    while month_match := tokens.take(rf"({'|'.join(MONTHS)}) (\d{{4}})"):
        filters["month"].append(
            f"{month_match[2]}-{MONTHS.index(month_match[1]) + 1:02d}"
        )
    while year_match := tokens.take(r"(19|20)\d\d"):
        filters["year"].append(year_match[0])
    if filters["month"] and filters["year"]:
        raise RequestRejectedError("a question may name months or years, but not both")
    return {column: values for column, values in filters.items() if values}


def _parse_ranking(tokens: _UnparsedWords) -> tuple[int | None, bool]:
    """Return the group limit (``None`` for all groups) and whether to sort ascending."""
    limit_match = tokens.take(r"(top|bottom|which) ([1-9]\d{0,2})")
    ascending = bool(tokens.take("lowest|least|fewest"))
    has_superlative = ascending or tokens.take("highest|most")
    if limit_match:
        return int(limit_match[2]), ascending or limit_match[1] == "bottom"
    return (1 if has_superlative else None), ascending

"""Row-level triage that classifies each incoming row independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import first_matching_label, is_true
from ledgerlake.functions.parsing import parse_amount, parse_date
from ledgerlake.functions.text import empty_to_null

CURRENCIES = ("INR", "USD", "EUR")


def triage_rows(
    df: DataFrame,
    as_of: date,
    large_inr_threshold: int = 500_000,
    exempt_categories: Sequence[str] = ("healthcare",),
) -> DataFrame:
    """Add a ``decision`` and the first matching ``reason``.

    Invalid rows get QUARANTINE. INR amounts above the threshold get FLAG, unless the lowercased category is in
    ``exempt_categories``, where large amounts are normal. All other rows get PASS.
    """
    amount = parse_amount("amount")
    currency = F.trim("currency")
    is_exempt = is_true(F.lower(F.trim("category")).isin(list(exempt_categories)))
    rules = {
        "null_id": empty_to_null(F.trim("transaction_id")).isNull(),
        "negative_amount": amount < 0,
        "unknown_currency": ~is_true(currency.isin(*CURRENCIES)),
        "future_date": parse_date(F.trim("transaction_date")) > as_of,
        "large_amount": (amount > large_inr_threshold)
        & (currency == "INR")
        & ~is_exempt,
    }
    reason = F.col("reason")
    decision = first_matching_label(
        {"PASS": reason.isNull(), "FLAG": reason == "large_amount"}, "QUARANTINE"
    )
    return df.withColumn("reason", first_matching_label(rules)).withColumn(
        "decision", decision
    )

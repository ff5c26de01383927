"""Strict parsers for amount, date and timestamp strings. Malformed input parses to null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column
from ledgerlake.functions.numeric import MONEY
from ledgerlake.functions.text import full_match

AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Legacy timestamp formats used by the ledger's source systems: yyyy/mm/dd hh:mm and dd-mm-yyyy.
SLASHED_MINUTE_PATTERN = (
    r"([0-9]{4})/([0-9]{2})/([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9])"
)
DAY_FIRST_PATTERN = r"([0-9]{2})-([0-9]{2})-([0-9]{4})"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount in plain notation with at most two decimal places, ignoring surrounding spaces.

    A plain cast would also accept ``1e3`` and round ``1.005``, masking malformed input.
    """
    trimmed = F.trim(as_column(text))
    return F.when(full_match(trimmed, AMOUNT_PATTERN), trimmed.try_cast(MONEY))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict yyyy-mm-dd format. Year 0000 is rejected."""
    text = as_column(text)
    return F.when(full_match(text, f"(?!0000){DATE_PATTERN}"), text.try_cast("date"))


def normalise_timestamp_text(text: ColumnOrName) -> Column:
    """Normalise valid legacy timestamps to ``yyyy-mm-dd hh:mm:ss``, leaving other strings unchanged.

    Values remain strings, so the session time zone and its DST gaps do not affect the result.
    """
    text = as_column(text)
    normalised = F.when(
        full_match(text, SLASHED_MINUTE_PATTERN),
        F.regexp_replace(text, SLASHED_MINUTE_PATTERN, "$1-$2-$3 $4:$5:00"),
    ).when(
        full_match(text, DAY_FIRST_PATTERN),
        F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1 00:00:00"),
    )
    return F.when(
        parse_date(F.substring(normalised, 1, 10)).isNotNull(), normalised
    ).otherwise(text)

"""Detection of PII that full-match patterns miss: addresses, birth dates, and contacts in mixed or cryptic columns.

Two weak signals are combined: keywords in the column name, including abbreviations, and the fraction of
values that contain a match for a content pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ledgerlake.functions.columns import (
    all_of,
    as_column,
    first_matching_label,
    explode_records,
    map_code,
)
from ledgerlake.operators.pii import count_matches
from ledgerlake.operators.ranking import top_k_per_group


class PiiIndicator(NamedTuple):
    """The column name keywords and content pattern that indicate a PII type.

    Set ``needs_name`` for patterns that also match non-PII data, such as shop names, booking dates and long IDs.
    Values shorter than ``min_length`` or without the substring ``mark`` cannot match and skip the regex.
    """

    name_words: str
    content: str
    sensitivity: str
    needs_name: bool = False
    min_length: int = 0
    mark: str = ""

    def is_named(self, column_names: Iterable[str]) -> Column:
        """Return whether ``column_name`` is one of the given names and contains a keyword."""
        keywords = set(self.name_words.split())
        return F.col("column_name").isin(
            [name for name in column_names if name_words(name) & keywords]
        )

    def is_in(self, value: Column, name_match: Column) -> Column:
        """Return whether the value contains the content pattern, also requiring a name match if ``needs_name``."""
        prefilters = [
            F.octet_length(value) >= self.min_length,
            value.contains(self.mark),
        ]
        if self.needs_name:
            prefilters.append(name_match)
        return all_of([*prefilters, value.rlike(self.content)])


PII_INDICATORS = {
    "pan_number": PiiIndicator(
        "pan tin taxid",
        r"(?i)(?<![a-z])[a-z]{5}\d{4}[a-z](?![a-z])",
        "Restricted",
        min_length=10,
    ),
    "credit_card": PiiIndicator(
        "card cc ccn", r"(?<!\d)\d{4}([ -]?\d{4}){3}(?!\d)", "Restricted", min_length=16
    ),
    "aadhaar_number": PiiIndicator(
        "aadhaar aadhar uid",
        r"(?<!\d)\d{4}([ -]?\d{4}){2}(?!\d)",
        "Restricted",
        needs_name=True,
    ),
    "account_number": PiiIndicator(
        "account acct acc iban", r"(?<!\d)\d{9,18}(?!\d)", "Restricted", needs_name=True
    ),
    "phone_number": PiiIndicator(
        "phone ph mob mobile cell tel msisdn whatsapp",
        r"(?<!\w)(\+91[ -]?)?[6-9]\d{4}[ -]?\d{5}(?!\d)",
        "Confidential",
        min_length=10,
    ),
    "email_address": PiiIndicator(
        "email mail eml", r"\w@[\w-]++\.\w", "Confidential", mark="@"
    ),
    "postal_address": PiiIndicator(
        "address addr adr street residence",
        r"(?i)\d,? (\p{L}++ ){1,3}(road|rd|street|st|lane|cross|avenue|nagar|marg|colony)\b",
        "Confidential",
        mark=" ",
    ),
    "date_of_birth": PiiIndicator(
        "dob birth birthday born",
        r"\d{4}-\d\d-\d\d|\d\d[-/]\d\d[-/]\d{4}",
        "Confidential",
        needs_name=True,
    ),
    "full_name": PiiIndicator(
        "full fname lname surname nm holder nominee",
        r"\A\p{L}[\p{L}.'-]*+( \p{L}[\p{L}.'-]*+){1,3}\z",
        "Confidential",
        needs_name=True,
    ),
    "ip_address": PiiIndicator(
        "ip ipv4",
        r"(?<![\d.])\d{1,3}(\.\d{1,3}){3}(?![\d.])",
        "Internal",
        min_length=7,
        mark=".",
    ),
}


def name_words(column_name: str) -> set[str]:
    """Split a snake_case or camelCase name into lowercase words."""
    return {
        word.lower()
        for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+", column_name)
    }


def detect_contextual_pii(
    tables: Mapping[str, DataFrame], min_rate: float = 0.01
) -> DataFrame:
    """Report whether each string or date column contains PII, with its type and supporting ``evidence``.

    The content match rate must reach ``min_rate``, but a single match is enough if the column name also matches.
    A name match alone counts only when the column has no values.
    """
    name_match = F.col("named")
    match_rate = F.try_divide("hits", "value_count")
    evidence = first_matching_label(
        {
            "name_and_content": name_match & (match_rate > 0),
            "content": ~F.col("needs_name") & (match_rate >= min_rate),
            "name": name_match & match_rate.isNull(),
        }
    )
    candidates_df = _count_indicator_matches(tables).withColumn("evidence", evidence)
    is_pii = F.col("evidence").isNotNull()
    best_match_df = top_k_per_group(
        candidates_df,
        ["table_name", "column_name"],
        1,
        is_pii.desc(),
        name_match.desc(),
        F.desc("hits"),
        F.asc("precedence"),
    )
    pii_type = F.when(is_pii, F.col("kind"))
    tiers = {kind: spec.sensitivity for kind, spec in PII_INDICATORS.items()}
    return best_match_df.select(
        "table_name",
        "column_name",
        is_pii.alias("is_pii"),
        pii_type.alias("pii_type"),
        map_code(pii_type, tiers, "Public").alias("sensitivity"),
        "evidence",
        "value_count",
        F.when(is_pii, match_rate).alias("content_rate"),
    )


def _count_indicator_matches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name match flag (``named``) and content match count (``hits``) per column and indicator ``kind``."""
    text_tables = {
        name: _select_text_and_date_columns(table) for name, table in tables.items()
    }
    column_names = sorted(
        {column for table in text_tables.values() for column in table.columns}
    )
    name_matches = {
        kind: spec.is_named(column_names) for kind, spec in PII_INDICATORS.items()
    }
    counts_df = count_matches(
        text_tables,
        {
            kind: spec.is_in(F.col("value"), name_matches[kind])
            for kind, spec in PII_INDICATORS.items()
        },
    )
    per_indicator = explode_records(
        {
            "kind": kind,
            "precedence": index,
            "hits": F.col(kind),
            "named": name_matches[kind],
            "needs_name": spec.needs_name,
        }
        for index, (kind, spec) in enumerate(PII_INDICATORS.items())
    )
    return counts_df.select("table_name", "column_name", "value_count", per_indicator)


def _select_text_and_date_columns(df: DataFrame) -> DataFrame:
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, StringType | DateType)
    ]
    return df.select(*[as_column(field.name).cast("string") for field in fields])

"""Extraction and parsing of JSON objects embedded in free text, such as an LLM response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json_object_text(text: ColumnOrName) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``, or an empty string if there is no match."""
    return F.regexp_extract(as_column(text), r"(?s)\A[^{]*+(\{.*\})", 1)


def parse_strict_json_object(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of variants; null unless the text is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in a JSON
    array followed by a sentinel holding its checksum. The sentinel parses as the second element only if there
    is no trailing content.
    """
    text = as_column(text)
    checksum = F.md5(text)
    fields_ddl = "".join(f"`{name}`: variant, " for name in field_names)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_checksum":"'), checksum, F.lit('"}]')
    )
    items = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}_checksum: string>>", STRICT_JSON
    )
    valid_pairs = F.filter(
        F.array(items), lambda pair: F.get(pair, 1)["_checksum"] == checksum
    )
    return F.get(F.flatten(valid_pairs), 0)


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_number(variant: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null, even for strings like ``"0.5"``."""
    return F.when(
        F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )

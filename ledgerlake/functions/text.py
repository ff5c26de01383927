"""String trimming, matching and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\r\n"


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Strip the given characters from both ends of the string. Spark's ``trim`` removes only spaces."""
    return F.btrim(as_column(text), F.lit(characters))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(as_column(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or whitespace-only. Never returns null."""
    return F.coalesce(strip(text) == "", F.lit(True))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike ``$``, the end anchor rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_words(text: ColumnOrName) -> Column:
    """Tokenise the string into lowercase runs of ASCII letters, preserving order.

    Other characters are replaced with spaces first because some, such as the Kelvin sign, lowercase to ASCII.
    """
    letters = F.lower(F.regexp_replace(as_column(text), "[^A-Za-z]+", " "))
    return F.array_remove(F.split(letters, " "), "")


def word_bigrams(words: ColumnOrName) -> Column:
    """Build space-separated word bigrams, so that "not fresh" can be distinguished from "fresh"."""
    words = as_column(words)
    next_words = F.slice(words, 2, F.greatest(F.size(words), F.lit(0)))
    return F.array_compact(
        F.zip_with(
            words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
    )


def sha256_hex(text: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 digest of the string, without normalising it; null for null input."""
    return F.sha2(as_column(text), 256)

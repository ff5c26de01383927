"""Irreversible PII masking. Tokens are deterministic (HMAC-SHA256), so they can be joined across tables and runs."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.sizing import spread

# 128 bits keeps the collision probability negligible for any realistic number of customers.
TOKEN_HEX_DIGITS = 32

# Translation tables that map each hex digit to a letter, used to generate synthetic names.
HEX_DIGITS = "0123456789abcdef"
CONSONANTS = "bdfghjklmnprstvz"
VOWELS = "aeiouaeiouaeioua"

# Each strategy builds a masked column from a value and its keyed digest.
STRATEGIES: Mapping[str, Callable[[Column, Column], Column]] = {
    "token": lambda value, digest: _token(digest),
    "same_shape_token": lambda value, digest: _format_preserving_mask(value, digest),
    "keep_domain": lambda email, digest: F.concat(
        _token(digest), _email_domain_suffix(email)
    ),
    "last_four": lambda value, digest: last_four(value),
    "covered_last_four": lambda value, digest: F.concat(
        F.lit("XXXXXX"), last_four(value)
    ),
    "pseudonym": lambda name, digest: F.when(name.isNotNull(), _synthetic_name(digest)),
}


def keyed_hash(spark: SparkSession, secret: str) -> Callable[[Column], Column]:
    """Return a function that computes the hex HMAC-SHA256 (RFC 2104) of a column inside the JVM.

    The key is passed as a one-row DataFrame rather than a literal, to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    key = secret.encode()
    key_block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    padded_keys = create_local_df(
        spark,
        [[bytes(byte ^ pad for byte in key_block) for pad in (0x36, 0x5C)]],
        "inner binary, outer binary",
    )
    inner_key = padded_keys.select("inner").scalar()
    outer_key = padded_keys.select("outer").scalar()

    def compute_hmac(value: Column) -> Column:
        message = value.cast("string").cast("binary")
        return F.sha2(
            F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
        )

    return compute_hmac


def last_four(value: ColumnOrName) -> Column:
    """Return the last four digits, ignoring non-digit characters."""
    return F.right(F.regexp_replace(as_column(value), "[^0-9]+", ""), F.lit(4))


def email_domain(email: ColumnOrName) -> Column:
    """Return the text after the last @, or null if there is no @."""
    email = as_column(email)
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))


def mask_columns(
    df: DataFrame, policy: Mapping[str, str], secret: str, identity: str | None = None
) -> DataFrame:
    """Mask each column in ``policy`` using its assigned strategy, preserving nulls.

    If ``identity`` is given, pseudonyms are derived from that column, so they are stable across name changes and do
    not reveal which people share a name.
    """
    unknown = sorted(set(policy.values()) - set(STRATEGIES))
    if unknown:
        raise ValueError(f"unknown masking strategies: {', '.join(unknown)}")
    hmac = keyed_hash(df.sparkSession, secret)
    digests, masks = {}, {}
    for index, (name, strategy) in enumerate(policy.items()):
        value = as_column(name)
        message = {
            "keep_domain": _email_local_part(value),
            "pseudonym": as_column(identity or name),
        }.get(strategy, value)
        digests[f"_digest_{index}"] = hmac(message)
        masks[name] = STRATEGIES[strategy](value, F.col(f"_digest_{index}"))
    return spread(df).withColumns(digests).withColumns(masks).drop(*digests)


def kept_text(masked: ColumnOrName, strategy: str) -> Column:
    """Return the part of the original value that is left unmasked, or an empty string if there is none."""
    if strategy in ("last_four", "covered_last_four"):
        return last_four(masked)
    return (
        _email_domain_suffix(as_column(masked))
        if strategy == "keep_domain"
        else F.lit("")
    )


def _token(digest: Column) -> Column:
    return F.substring(digest, 1, TOKEN_HEX_DIGITS)


def _email_domain_suffix(email: Column) -> Column:
    return F.coalesce(F.concat(F.lit("@"), email_domain(email)), F.lit(""))


def _email_local_part(email: Column) -> Column:
    return F.left(email, F.length(email) - F.length(_email_domain_suffix(email)))


def _format_preserving_mask(value: Column, digest: Column) -> Column:
    """Replace each letter or digit with one of the same class derived from the digest, preserving separators."""

    def mask_character(character: Column, position_hash: Column) -> Column:
        def pick_from(alphabet: str) -> Column:
            return F.substr(
                F.lit(alphabet),
                F.pmod(position_hash, F.lit(len(alphabet))).cast("int") + 1,
                F.lit(1),
            )

        return (
            F.when(character.between("A", "Z"), pick_from(string.ascii_uppercase))
            .when(character.between("0", "9"), pick_from(string.digits))
            .when(character.rlike(r"\p{Ll}"), pick_from(string.ascii_lowercase))
            .when(character.rlike(r"\p{L}"), pick_from(string.ascii_uppercase))
            .when(character.rlike(r"\p{Nd}"), pick_from(string.digits))
            .otherwise(character)
        )

    hashes = F.transform(
        F.array_repeat(digest, F.length(value)),
        lambda seed, position: F.xxhash64(seed, position),
    )
    return F.array_join(F.zip_with(F.split(value, ""), hashes, mask_character), "")


def _synthetic_name(digest: Column) -> Column:
    """Generate a name of two three-syllable words from the digest."""
    consonants = F.translate(F.substring(digest, 1, 6), HEX_DIGITS, CONSONANTS)
    vowels = F.translate(F.substring(digest, 7, 6), HEX_DIGITS, VOWELS)
    letters = F.array_join(
        F.zip_with(
            F.split(consonants, ""), F.split(vowels, ""), lambda a, b: F.concat(a, b)
        ),
        "",
    )
    return F.initcap(F.overlay(letters, F.lit(" "), 7, 0))

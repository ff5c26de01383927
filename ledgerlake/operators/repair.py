"""Data cleaning transformations. Each takes and returns a DataFrame and is idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    all_matching_labels,
    any_of,
    as_column,
    first_matching_label,
    is_true,
)
from ledgerlake.functions.parsing import (
    normalise_timestamp_text,
    parse_amount,
    parse_date,
)
from ledgerlake.functions.text import is_blank, full_match, strip
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.order_statistics import exact_median

INVALID_DATE = "INVALID_DATE"

# Thousands separators in groups of three, or of two as in lakhs and crores.
GROUPED_AMOUNT_PATTERN = r"-?[0-9]++(?:,[0-9]{2,3}+)++(?:\.[0-9]+)?"
SLASHED_DATE_PATTERN = r"[0-9]{4}/[0-9]{2}/[0-9]{2}"

TEXT_FORMATS = {
    "text": lambda text: text,
    "lower": F.lower,
    "upper": F.upper,
    "amount": lambda text: _translate_if_matches(text, GROUPED_AMOUNT_PATTERN, ",", ""),
    "date": lambda text: _translate_if_matches(text, SLASHED_DATE_PATTERN, "/", "-"),
}


def clean_text(
    df: DataFrame, formats: Mapping[str, str], changed: str | None = None
) -> DataFrame:
    """Trim whitespace from the given columns and normalize each to its format, preserving nulls.

    ``lower`` and ``upper`` convert case, ``amount`` removes thousands separators, ``date`` converts yyyy/mm/dd to
    yyyy-mm-dd, and ``text`` only trims. ``changed`` names an optional column that flags modified rows.
    """
    cleaned_cols = {
        name: TEXT_FORMATS[fmt](strip(name)) for name, fmt in formats.items()
    }
    if changed:
        cleaned_cols[changed] = any_of(
            ~value.eqNullSafe(as_column(name)) for name, value in cleaned_cols.items()
        )
    return df.withColumns(cleaned_cols)


def batch_medians(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Return each batch's interpolated ``median`` of the parseable amounts in a string column, including outliers."""
    amounts_df = df.select(*group_cols, parse_amount(strip(column)).alias("amount"))
    return exact_median(amounts_df, group_cols, "amount").select(*group_cols, "median")


def impute_median(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Parse string amounts as doubles, imputing blanks with the batch median. Unparseable values become null.

    ``source`` is an optional DataFrame with the same batches and amounts that is cheaper to read than ``df``.
    """
    medians_df = batch_medians(
        df if source is None else source, column, group_cols
    ).withColumnRenamed("median", "_median")
    amount = F.when(is_blank(column), F.col("_median")).otherwise(
        parse_amount(strip(column)).cast("double")
    )
    return (
        lookup_join(df, medians_df, group_cols, match_nulls=True)
        .withColumn(column, amount)
        .drop("_median")
    )


def is_invalid_date(column: str) -> Column:
    """Return true for non-null strings that are not a valid date in strict yyyy-mm-dd format."""
    return as_column(column).isNotNull() & parse_date(column).isNull()


def mark_invalid_dates(df: DataFrame, column: str) -> DataFrame:
    """Replace invalid dates with the ``INVALID_DATE`` sentinel rather than guessing the intended value."""
    return df.withColumn(
        column,
        F.when(is_invalid_date(column), INVALID_DATE).otherwise(as_column(column)),
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a per-column default, preserving each column's type."""
    filled_cols = {
        name: F.coalesce(as_column(name), F.lit(value).cast(df.schema[name].dataType))
        for name, value in defaults.items()
    }
    return df.withColumns(filled_cols)


def drop_bad_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. As with SQL's DELETE, a null condition keeps the row."""
    return df.filter(~is_true(condition))


def normalize_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Convert valid legacy-format timestamps to ISO strings."""
    return df.withColumn(column, normalise_timestamp_text(column))


def canonicalize_names(df: DataFrame, column: str, brands: Sequence[str]) -> DataFrame:
    """Trim names and replace any that start with a brand (case-insensitive) with that brand."""
    name = F.trim(as_column(column))
    matched_brand = first_matching_label(
        {brand: F.lower(name).startswith(brand.lower()) for brand in brands}
    )
    return df.withColumn(column, F.coalesce(matched_brand, name))


def spelling_variants(df: DataFrame, column: str, brands: Sequence[str]) -> DataFrame:
    """Return each distinct ``spelling`` that contains a ``brand`` (case-insensitive), with its ``row_count``."""
    spellings_df = df.groupBy(as_column(column).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    matched_brands = all_matching_labels(
        {brand: F.lower("spelling").contains(brand.lower()) for brand in brands}
    )
    return spellings_df.select(
        F.explode(matched_brands).alias("brand"), "spelling", "row_count"
    )


def _translate_if_matches(text: Column, pattern: str, old: str, new: str) -> Column:
    return F.when(
        text.contains(old) & full_match(text, pattern), F.translate(text, old, new)
    ).otherwise(text)

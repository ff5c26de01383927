"""Silver layer: the latest valid record for each transaction, and the source for most reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import dedup_first, dedup_latest
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.sources.tables import read_table

# Config key for the ``silver_incremental_load`` table path. Reading it skips deduplication and allows partition pruning.
STORED_SILVER_SETTING = "spark.ledgerlake.silverPath"

ARRIVAL_ORDER = ("ingestion_timestamp", "ingest_seq")
CORE_COLUMNS = (
    "transaction_id",
    "amount",
    "status",
    "merchant_id",
    "customer_id",
    "transaction_date",
    "payment_method",
)
MERCHANT_DETAILS = ("merchant_name", "category", "city")


def is_valid(allow_zero: bool = True) -> Column:
    """Return a predicate requiring a transaction ID and a positive amount (or zero, if ``allow_zero``)."""
    amount = F.col("amount")
    return F.col("transaction_id").isNotNull() & (
        amount >= 0 if allow_zero else amount > 0
    )


def with_run_date(raw_df: DataFrame) -> DataFrame:
    """Add ``run_date``, the ingestion date that identifies each row's batch."""
    return raw_df.withColumn("run_date", F.col("ingestion_timestamp").cast("date"))


def get_latest_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the last ingested valid record per transaction, so corrections supersede earlier versions."""
    return dedup_latest(raw_df.filter(is_valid()), ["transaction_id"], ARRIVAL_ORDER)


def get_earliest_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the first ingested valid record per transaction, for tables whose rows are immutable."""
    return dedup_first(raw_df.filter(is_valid()), ["transaction_id"], ARRIVAL_ORDER)


def get_silver_table(
    spark: SparkSession, path: str, tracked: Sequence[str] = ()
) -> KeyedTable:
    """Return the Silver table, keyed by ``transaction_id`` and partitioned by ``transaction_date``."""
    return KeyedTable(spark, path, ["transaction_id"], "transaction_date", tracked)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver table if its path is configured; otherwise apply ``get_latest_transactions`` to the raw feed."""
    if path := spark.conf.get(STORED_SILVER_SETTING, None):
        return get_silver_table(spark, path).read()
    return get_latest_transactions(read_table(spark, data_dir, "raw_transactions"))


def join_merchant_details(
    df: DataFrame,
    merchants: DataFrame,
    *columns: str | Column,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join the given merchant columns on ``merchant_id``. See ``lookup_join`` for ``how`` and ``keys_from``."""
    return lookup_join(
        df,
        merchants.select("merchant_id", *columns),
        ["merchant_id"],
        how,
        keys_from=keys_from,
    )


def enrich_merchants(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the merchant's name, category and city, and a ``quality_flag`` of CLEAN or UNMATCHED.

    A row is CLEAN whenever its join key matches a merchant, even if that merchant's attributes are null.
    """
    joined_df = join_merchant_details(
        transactions, merchants, *MERCHANT_DETAILS, F.lit("CLEAN").alias("quality_flag")
    )
    return joined_df.withColumn(
        "quality_flag", F.coalesce("quality_flag", F.lit("UNMATCHED"))
    )

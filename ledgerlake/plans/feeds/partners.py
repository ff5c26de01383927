"""Daily partner feeds, each limited to the transactions of that partner's merchants.

Customer IDs are hashed with a per-partner salt, so partners cannot link customers across their feeds.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.functions.columns import first_matching_label
from ledgerlake.functions.numeric import exceeds_percent
from ledgerlake.functions.text import sha256_hex
from ledgerlake.operators.expectations import flag_duplicates
from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.plans.silver import is_valid, join_merchant_details
from ledgerlake.sources.files import exists, list_names
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import (
    measured,
    build_date_filter,
    overwrite_partitions,
    read_parquet,
    replace_dates,
    overwrite_table,
)
from ledgerlake.sources.sizing import rebalance_for_write

log = logging.getLogger(__name__)

FEED_VALUE_COLUMNS = ("amount", "payment_method", "txn_timestamp", "merchant_rating")
FEED_PARTITION_COLUMNS = ("partner_id", "run_date")
AUDIT_SCHEMA = "run_date date, total_rows bigint, surplus_rows bigint, null_merchant_rows bigint, abort_reason string"


def check_runs(
    transactions: DataFrame,
    max_duplicate_pct: float = 2,
    max_null_merchant_pct: float = 1,
) -> DataFrame:
    """Count duplicates and null merchants per ``run_date``, setting ``abort_reason`` if either exceeds its threshold."""
    abort_conditions = {
        "duplicate_rate": exceeds_percent(
            "surplus_rows", "total_rows", max_duplicate_pct
        ),
        "null_merchant_rate": exceeds_percent(
            "null_merchant_rows", "total_rows", max_null_merchant_pct
        ),
    }
    return (
        transactions.groupBy("run_date")
        .agg(
            F.count("*").alias("total_rows"),
            (F.count("transaction_id") - F.count_distinct("transaction_id")).alias(
                "surplus_rows"
            ),
            F.count_if(F.col("merchant_id").isNull()).alias("null_merchant_rows"),
        )
        .withColumn("abort_reason", first_matching_label(abort_conditions))
    )


def assign_partners(
    df: DataFrame, merchants: DataFrame, partner_ids: Collection[str]
) -> DataFrame:
    """Add ``partner_id``, emitting each row once per partner in ``partner_ids`` that owns its merchant."""
    owners = F.array_intersect(
        "partner_ids", F.lit(sorted(partner_ids)).cast("array<string>")
    ).alias("owners")
    joined = join_merchant_details(df, merchants, owners, how="inner")
    return joined.withColumn("partner_id", F.explode("owners")).drop("owners")


def partner_feed(
    transactions: DataFrame, merchants: DataFrame, salts: Mapping[str, str]
) -> DataFrame:
    """Build feed rows for every partner with a salt, keeping the latest valid record per run date and transaction."""
    valid = transactions.filter(is_valid(allow_zero=False)).dropna(
        subset=["merchant_id", "customer_id"]
    )
    latest = dedup_latest(
        valid, ["run_date", "transaction_id"], ["txn_timestamp", "ingest_seq"]
    )
    projected = latest.select(
        "run_date", "transaction_id", "merchant_id", "customer_id", *FEED_VALUE_COLUMNS
    )
    # Use a scalar subquery instead of a literal to keep the salts out of query plans.
    salt_map = create_local_df(
        transactions.sparkSession, [[dict(salts)]], "salts map<string, string>"
    ).scalar()
    masked_id = sha256_hex(
        F.concat("customer_id", F.try_element_at(salt_map, "partner_id"))
    ).alias("masked_customer_id")
    partner_rows = assign_partners(projected, merchants, salts)
    return partner_rows.select(
        "run_date",
        "partner_id",
        "transaction_id",
        "merchant_id",
        masked_id,
        *FEED_VALUE_COLUMNS,
    )


def get_quarantine_rows(transactions: DataFrame) -> DataFrame:
    """Return rows with a null merchant or a duplicate ID within a run (all copies), with a ``quarantine_reason``."""
    quarantine_conditions = {
        "null_merchant": F.col("merchant_id").isNull(),
        "duplicate_id": F.col("repeated") & F.col("transaction_id").isNotNull(),
    }
    flagged = flag_duplicates(
        transactions, "transaction_id", "repeated", by=["run_date"]
    )
    labelled = flagged.withColumn(
        "quarantine_reason", first_matching_label(quarantine_conditions)
    ).drop("repeated")
    return labelled.filter(F.col("quarantine_reason").isNotNull())


def export_feeds(
    transactions: DataFrame,
    merchants: DataFrame,
    salts: Mapping[str, str],
    output_dir: str,
    run_date: date | None = None,
) -> DataFrame:
    """Write ``feeds/partner_id=<id>/run_date=<date>/`` for one or all run dates, and return the stored feeds.

    A date that fails ``check_runs`` is not exported; it is logged in ``audit/`` and its bad rows go to ``quarantine/``.
    Each processed date is overwritten in all three directories and for every partner, so a rerun leaves no stale rows
    for a partner whose merchant or salt has since been removed.
    """
    spark = transactions.sparkSession
    feeds_dir = f"{output_dir}/feeds"
    if run_date:
        transactions = transactions.filter(build_date_filter("run_date", [run_date]))
    mapped_partners_df = (
        assign_partners(merchants.select("merchant_id"), merchants, salts)
        .select("partner_id")
        .distinct()
    )
    runs, mapped_partners = run_in_parallel(
        spark, check_runs(transactions).collect, mapped_partners_df.collect
    )
    for partner_id in sorted(set(salts) - {row.partner_id for row in mapped_partners}):
        log.warning("partner %s has no merchants and gets no feed", partner_id)

    run_dates = [run_date] if run_date else [run.run_date for run in runs]
    aborted_runs = [run for run in runs if run.abort_reason]
    is_aborted = build_date_filter("run_date", [run.run_date for run in aborted_runs])
    feeds = partner_feed(transactions.filter(~is_aborted), merchants, salts)
    run_in_parallel(
        spark,
        lambda: _replace_feeds(feeds, feeds_dir, run_dates),
        lambda: _record_aborted_runs(
            aborted_runs, transactions.filter(is_aborted), output_dir, run_dates
        ),
    )
    return read_parquet(spark, feeds_dir, feeds.schema)


def _replace_feeds(feeds: DataFrame, folder: str, run_dates: Collection[date]) -> None:
    spark = feeds.sparkSession
    partition_path = F.format_string(
        "partner_id=%s/run_date=%s", "partner_id", F.col("run_date").cast("string")
    )
    rebalanced, get_written_paths = measured(
        rebalance_for_write(feeds, *FEED_PARTITION_COLUMNS),
        F.collect_set(partition_path),
    )
    overwrite_partitions(rebalanced, folder, *FEED_PARTITION_COLUMNS)

    target_date_dirs = {f"run_date={run_date}" for run_date in run_dates}
    written_paths = set(get_written_paths() or ())
    for partner_dir in list_names(spark, folder):
        for date_dir in target_date_dirs.intersection(
            list_names(spark, f"{folder}/{partner_dir}")
        ):
            if f"{unquote(partner_dir)}/{date_dir}" not in written_paths:
                overwrite_table(
                    feeds.drop(*FEED_PARTITION_COLUMNS).limit(0),
                    f"{folder}/{partner_dir}/{date_dir}",
                )


def _record_aborted_runs(
    runs: Sequence[Row],
    aborted_rows: DataFrame,
    output_dir: str,
    run_dates: Collection[date],
) -> None:
    spark = aborted_rows.sparkSession
    if runs:
        aborted_dates = ", ".join(sorted(str(run.run_date) for run in runs))
        log.error(
            "no feeds for %s: too many repeated ids or missing merchants", aborted_dates
        )
    if runs or exists(spark, f"{output_dir}/audit"):
        replace_dates(
            create_local_df(spark, runs, AUDIT_SCHEMA),
            f"{output_dir}/audit",
            "run_date",
            run_dates,
        )
        replace_dates(
            get_quarantine_rows(aborted_rows),
            f"{output_dir}/quarantine",
            "run_date",
            run_dates,
        )

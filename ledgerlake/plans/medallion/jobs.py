"""Entry points for the Bronze, Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.medallion import daily_run, gold
from ledgerlake.plans.medallion.bronze import LANDED_HEADER, as_bronze
from ledgerlake.plans.medallion.run_log import RunLog
from ledgerlake.plans.medallion.silver_load import (
    append_after_cutoff,
    cast_lines,
    load_days,
)
from ledgerlake.plans.periods import (
    AS_OF,
    MONTHLY_LOADS,
    date_range,
    iter_feed_snapshots,
)
from ledgerlake.plans.silver import (
    ARRIVAL_ORDER,
    CORE_COLUMNS,
    MERCHANT_DETAILS,
    enrich_merchants,
    get_earliest_transactions,
    is_valid,
    read_silver,
    get_silver_table,
)
from ledgerlake.sources.files import write_json
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import build_date_filter, read_parquet, overwrite_table
from ledgerlake.sources.scratch import (
    materialize,
    resolve_output_dir,
    publish_table,
    publish_daily,
    scratch_scope,
)
from ledgerlake.sources.tables import read_table, read_tables


def daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    run_date: date,
    run_id: str,
    until: date | None = None,
    header: Sequence[str] = LANDED_HEADER,
    resume: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Load the CSV files for ``run_date``, or the date range ending at ``until``, into Bronze, Silver and Gold.

    ``header`` lists the CSV columns; if empty, they are read from each file. ``single_line`` assumes there are
    no multiline fields, which lets Spark split large files across tasks.
    """
    run_dates = date_range(run_date, until or run_date)
    daily_run.run_days(
        spark,
        data_dir,
        output_dir,
        run_dates,
        run_id,
        header,
        resume=resume,
        single_line=single_line,
    )
    return (
        RunLog(spark, output_dir)
        .latest_attempts()
        .filter(build_date_filter("run_date", run_dates))
    )


def silver_transactions_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cast, filter, deduplicate and enrich landing records into Silver by date, halting dates with too many invalid rows."""
    bronze = as_bronze(read_table(spark, data_dir, "csv_transactions"))
    merchants = read_table(spark, data_dir, "merchants")
    silver = get_silver_table(spark, f"{resolve_output_dir(spark, output_dir)}/silver")
    run_dates = sorted(
        row.run_date for row in bronze.select("run_date").distinct().collect()
    )
    for day in run_dates:
        with scratch_scope(spark):
            load_days(silver, bronze, merchants, [day])
    transactions = (
        silver.read()
        if silver.exists()
        else enrich_merchants(cast_lines(bronze.limit(0)), merchants)
    )
    return transactions.select(
        *CORE_COLUMNS, *MERCHANT_DETAILS, "quality_flag", "ingestion_timestamp"
    )


def silver_append_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 15),
    load_dates: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Append the transactions after a cutoff to an insert-only Silver table, and report each load's counts."""
    raw, merchants = read_tables(spark, data_dir, "raw_transactions", "merchants")
    base_dir = resolve_output_dir(spark, output_dir)
    path = f"{base_dir}/silver_transactions"
    snapshots = iter_feed_snapshots(raw, "ingestion_timestamp", load_dates)
    counts = [
        append_after_cutoff(snapshot, merchants, path, cutoff) for snapshot in snapshots
    ]
    write_json(spark, f"{base_dir}/silver_append_counts.json", *counts)
    return read_parquet(
        spark,
        path,
        enrich_merchants(raw.select(*CORE_COLUMNS).limit(0), merchants).schema,
    )


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_dates: Sequence[date] = MONTHLY_LOADS,
) -> DataFrame:
    """Incrementally upsert the typed feed into ``silver_current``, so that reports do not have to recompute Silver.

    Each load merges rows ingested at or after the high-water mark. The bound is inclusive because more rows with the
    same timestamp may have arrived since. A snapshot is loaded for each load date, followed by the current feed.
    """
    silver = get_silver_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/silver_current"
    )
    valid_transactions = read_table(spark, data_dir, "raw_transactions").filter(
        is_valid()
    )
    for snapshot in iter_feed_snapshots(
        valid_transactions, "ingestion_timestamp", load_dates
    ):
        batch = snapshot.filter(
            silver.newer_than_stored("ingestion_timestamp", or_equal=True)
        )
        silver.upsert(batch, ARRIVAL_ORDER, replace_ties=False)
    return silver.read()


def gold_merchant_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build revenue, volume and failure rate per merchant and day. If ``run_date`` is set, overwrite only that date."""
    performance = gold.merchant_daily_performance(
        read_silver(spark, data_dir), read_table(spark, data_dir, "merchants")
    )
    return publish_daily(
        performance, output_dir, "merchant_performance", "transaction_date", run_date
    )


def gold_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build daily revenue, volume, distinct accounts and failure rate. If ``run_date`` is set, overwrite only that date."""
    summary = gold.daily_summary(read_silver(spark, data_dir))
    return publish_daily(
        summary, output_dir, "daily_summary", "transaction_date", run_date
    )


def gold_customer_ltv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild lifetime value per customer, with the exact median amount and the preferred payment method."""
    silver = materialize(read_silver(spark, data_dir).select(*gold.LTV_INPUTS))
    return publish_table(gold.customer_ltv(silver), output_dir, "customer_ltv")


def gold_merchant_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fully refresh all layers from the typed feed's earliest record per ID, and return all-time merchant performance."""
    base_dir = f"{resolve_output_dir(spark, output_dir)}/full_refresh"
    raw, merchants = read_tables(spark, data_dir, "raw_transactions", "merchants")
    enriched = enrich_merchants(
        get_earliest_transactions(raw).select(*CORE_COLUMNS, "ingestion_timestamp"),
        merchants,
    )
    _, silver = run_in_parallel(
        spark,
        lambda: overwrite_table(raw, f"{base_dir}/bronze"),
        lambda: overwrite_table(enriched, f"{base_dir}/silver"),
    )
    performance, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(
            gold.merchant_performance(silver, merchants, as_of),
            f"{base_dir}/gold/merchant_performance",
        ),
        lambda: overwrite_table(
            gold.daily_summary(silver), f"{base_dir}/gold/daily_summary"
        ),
    )
    return performance

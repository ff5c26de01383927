"""Silver loads: upsert from raw Bronze records, or append-only from the typed feed."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import count_sum, exceeds_percent
from ledgerlake.functions.parsing import parse_amount, parse_date
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.upsert import KeyedTable, append_new_keys
from ledgerlake.plans.silver import (
    CORE_COLUMNS,
    enrich_merchants,
    get_earliest_transactions,
    is_valid,
    join_merchant_details,
)
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import build_date_filter
from ledgerlake.sources.scratch import materialize

log = logging.getLogger(__name__)

LINE_ORDER = ("run_date", "ingestion_timestamp", "line_id")
HALT_THRESHOLD_PCT = 5


@dataclass
class DayLoad:
    """Load status and row counts for one run date. ``silver_rows`` is the cumulative count of IDs loaded by that date."""

    run_date: date
    run_status: str = "SKIPPED"
    input_rows: int = 0
    after_filter: int = 0
    after_dedup: int = 0
    unmatched_rows: int = 0
    output_rows: int = 0
    silver_rows: int = 0


def cast_lines(bronze: DataFrame) -> DataFrame:
    """Select and cast the Silver columns. Unparseable amounts and dates become null."""
    parsed_columns = {
        "amount": parse_amount("amount"),
        "transaction_date": parse_date(F.trim("transaction_date")),
    }
    return bronze.select(*CORE_COLUMNS, *LINE_ORDER).withColumns(parsed_columns)


def load_days(
    silver: KeyedTable,
    bronze: DataFrame,
    merchants: DataFrame,
    run_dates: Collection[date],
    is_rerun: bool = False,
    halt_above_pct: float = HALT_THRESHOLD_PCT,
    skipped_dates: Collection[date] = (),
) -> list[DayLoad]:
    """Upsert the given run dates from Bronze into Silver, excluding dates with too many invalid records.

    Each date is validated and counted separately, but all share one merge. This is equivalent to loading them
    sequentially but scans Silver's keys only once. Dates with no records or in ``skipped_dates`` are not loaded.

    If ``is_rerun`` is set, rows previously loaded for the accepted dates are deleted. A transaction that is missing
    from a corrected file falls back to its version from another run date.
    """
    records = cast_lines(bronze)
    dates_to_load = set(run_dates) - set(skipped_dates)
    staged = (
        materialize(records.filter(build_date_filter("run_date", dates_to_load)))
        if dates_to_load
        else None
    )
    loads_by_date = (
        _compute_daily_stage_counts(staged, merchants, halt_above_pct)
        if dates_to_load
        else {}
    )
    loads = [loads_by_date.get(day) or DayLoad(day) for day in sorted(run_dates)]
    if accepted_dates := [
        load.run_date for load in loads if load.run_status == "SUCCESS"
    ]:
        date_filter = build_date_filter("run_date", accepted_dates)
        batch = staged.filter(date_filter & is_valid())
        if is_rerun and silver.exists():
            ids_to_replace = silver.read().filter(date_filter).select("transaction_id")
            batch = batch.unionByName(
                _loadable_versions(
                    records.filter(~date_filter), ids_to_replace, halt_above_pct
                )
            )
        silver.upsert(
            enrich_merchants(batch, merchants),
            LINE_ORDER,
            withdraw=date_filter if is_rerun else None,
        )

    first_load_counts = (
        _count_ids_by_first_load_date(
            silver, records, loads[0].run_date, halt_above_pct
        )
        if loads
        else {}
    )
    for load in loads:
        load.silver_rows = sum(
            count for day, count in first_load_counts.items() if day <= load.run_date
        )
        log.log(
            logging.ERROR if load.run_status == "HALTED" else logging.INFO, "%s", load
        )
    return loads


def append_after_cutoff(
    raw: DataFrame, merchants: DataFrame, path: str, cutoff: date
) -> dict[str, int]:
    """Append transactions dated strictly after the cutoff, skipping existing IDs, and return row counts per stage."""
    after_cutoff = F.col("transaction_date") > cutoff
    batch = enrich_merchants(
        get_earliest_transactions(raw.filter(after_cutoff)).select(*CORE_COLUMNS),
        merchants,
    )
    stage_counts = raw.agg(
        F.count("*").alias("fetched"),
        F.count_if(after_cutoff).alias("after_cutoff"),
        F.count_distinct(
            F.when(after_cutoff & is_valid(), F.col("transaction_id"))
        ).alias("silver"),
    )
    counts_row, inserted_count = run_in_parallel(
        raw.sparkSession,
        stage_counts.first,
        lambda: append_new_keys(batch, path, ["transaction_id"], "transaction_date"),
    )
    metrics = {**counts_row.asDict(), "inserted": inserted_count}
    log.info("appended to %s: %s", path, metrics)
    return metrics


def _exceeds_halt_threshold(halt_above_pct: float) -> Column:
    return exceeds_percent(
        F.col("input_rows") - F.col("after_filter"), "input_rows", halt_above_pct
    )


def _compute_daily_stage_counts(
    records: DataFrame, merchants: DataFrame, halt_above_pct: float
) -> dict[date, DayLoad]:
    """Compute stage counts per date in one pass. Invalid records are grouped under a null ID and pre-aggregated per task."""
    counts_by_id = records.groupBy(
        "run_date", F.when(is_valid(), F.col("transaction_id")).alias("valid_id")
    ).agg(
        F.count("*").alias("lines"),
        F.max_by("merchant_id", F.struct(*LINE_ORDER)).alias("merchant_id"),
    )
    has_valid_id = F.col("valid_id").isNotNull()
    is_halted = _exceeds_halt_threshold(halt_above_pct)
    daily_counts = (
        join_merchant_details(counts_by_id, merchants, F.lit(True).alias("known"))
        .groupBy("run_date")
        .agg(
            F.sum("lines").alias("input_rows"),
            count_sum(F.when(has_valid_id, F.col("lines"))).alias("after_filter"),
            F.count("valid_id").alias("after_dedup"),
            F.count_if(has_valid_id & F.col("known").isNull()).alias("unmatched_rows"),
        )
        .withColumn("run_status", F.when(is_halted, "HALTED").otherwise("SUCCESS"))
        .withColumn("output_rows", F.when(is_halted, 0).otherwise(F.col("after_dedup")))
    )
    return {row.run_date: DayLoad(**row.asDict()) for row in daily_counts.collect()}


def _count_ids_by_first_load_date(
    silver: KeyedTable, records: DataFrame, start_date: date, halt_above_pct: float
) -> dict[date, int]:
    """Count Silver transactions by first load date. For dates through ``start_date``, only the combined total is accurate.

    Bronze is scanned only for transactions whose stored version has a later run date, so a daily run never reads it.
    """
    if not silver.exists():
        return {}
    existing = silver.read().select("transaction_id", "run_date")
    counts = dict(existing.groupBy("run_date").count().collect())
    if max(counts, default=start_date) <= start_date:
        return counts
    later_records = existing.filter(F.col("run_date") > start_date)
    versions = _loadable_versions(
        records, later_records.select("transaction_id"), halt_above_pct
    ).select(*later_records.columns)
    first_load_dates = (
        versions.unionByName(later_records)
        .groupBy("transaction_id")
        .agg(F.min("run_date").alias("run_date"))
    )
    earlier_counts = Counter(
        {day: count for day, count in counts.items() if day <= start_date}
    )
    return earlier_counts + Counter(
        dict(first_load_dates.groupBy("run_date").count().collect())
    )


def _loadable_versions(
    records: DataFrame, transaction_ids: DataFrame, halt_above_pct: float
) -> DataFrame:
    """Return the valid records for the given transactions from run dates within the halt threshold."""
    daily_counts = records.groupBy("run_date").agg(
        F.count("*").alias("input_rows"), F.count_if(is_valid()).alias("after_filter")
    )
    accepted_dates = [
        row.run_date
        for row in daily_counts.filter(
            ~_exceeds_halt_threshold(halt_above_pct)
        ).collect()
    ]
    return lookup_join(
        records.filter(build_date_filter("run_date", accepted_dates) & is_valid()),
        transaction_ids,
        ["transaction_id"],
        "left_semi",
    )

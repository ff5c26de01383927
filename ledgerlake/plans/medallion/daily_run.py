"""Daily pipeline that loads CSV files into Bronze, Silver and Gold and logs every attempt.

The input directory contains CSV files with headers in ``transactions/run_date=<date>/`` and ``merchants/``. Output
is written to ``bronze/``, ``silver/``, ``gold/`` and ``runs/``. Every stage is idempotent, so recover from any
failure by rerunning the same dates, with ``resume`` to reuse the work that the failed run completed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.plans.medallion.bronze import LANDED_HEADER, ingest_bronze, read_bronze
from ledgerlake.plans.medallion.gold import refresh_gold
from ledgerlake.plans.medallion.run_log import RunLog
from ledgerlake.plans.medallion.silver_load import (
    HALT_THRESHOLD_PCT,
    DayLoad,
    load_days,
)
from ledgerlake.plans.silver import MERCHANT_DETAILS, get_silver_table
from ledgerlake.sources import files
from ledgerlake.sources.scratch import materialize, scratch_scope
from ledgerlake.sources.text_files import read_raw_csv, nullify_malformed_values

MERCHANT_HEADER = ("merchant_id", *MERCHANT_DETAILS)


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    run_id: str,
    **options: Any,
) -> DayLoad:
    """Load one run date and clean up its scratch tables. Options are passed to ``run_days``."""
    with scratch_scope(spark):
        return run_days(spark, input_dir, output_dir, [run_date], run_id, **options)[0]


def run_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_dates: Sequence[date],
    run_id: str,
    header: Sequence[str] = LANDED_HEADER,
    halt_above_pct: float = HALT_THRESHOLD_PCT,
    resume: bool = False,
    single_line: bool = False,
    after_stage: Callable[[str], None] = lambda stage: None,
) -> list[DayLoad]:
    """Load several dates in one batch, producing the same tables and run log records as one run per date.

    Use this for backfills and catch-up runs: Silver is merged and Gold refreshed once, regardless of the date count.
    A date without files is SKIPPED, and one with too many invalid records is HALTED before Silver. On error,
    all dates are logged as FAILED and the error is re-raised. ``after_stage`` is called after each layer completes.

    With ``resume``, only Gold is refreshed if the previous run stopped after merging the same dates into Silver.
    ``single_line`` assumes there are no multiline fields, which lets Spark split large files across tasks.
    """
    run_log = RunLog(spark, output_dir)
    started_at = datetime.now(UTC)
    bronze_dir = f"{output_dir}/bronze"
    silver = get_silver_table(spark, f"{output_dir}/silver", tracked=["customer_id"])
    try:
        merchants = _read_merchants(spark, input_dir)
        loads = run_log.awaiting_gold() if resume else []
        if [load.run_date for load in loads] != sorted(run_dates):
            run_log.note_awaiting_gold([])
            is_rerun = not {f"run_date={day}" for day in run_dates}.isdisjoint(
                files.list_names(spark, bronze_dir)
            )
            landing_dir = f"{input_dir}/transactions"
            ingested_dates = ingest_bronze(
                spark,
                landing_dir,
                bronze_dir,
                run_dates,
                run_id,
                header,
                single_line=single_line,
            )
            after_stage("bronze")

            # Skip dates with no source files, even if Bronze still has data for them from an earlier load.
            skipped_dates = set(run_dates) - set(ingested_dates)
            bronze = read_bronze(spark, bronze_dir)
            loads = load_days(
                silver,
                bronze,
                merchants,
                run_dates,
                is_rerun,
                halt_above_pct,
                skipped_dates,
            )
            run_log.note_awaiting_gold(loads)
            after_stage("silver")

        refresh_gold(silver, merchants, f"{output_dir}/gold")
        run_log.note_awaiting_gold([])
        after_stage("gold")
    except BaseException as error:
        failed_loads = [DayLoad(day, "FAILED") for day in run_dates]
        run_log.record(
            run_id, started_at, failed_loads, f"{type(error).__name__}: {error}"
        )
        raise
    run_log.record(run_id, started_at, loads)
    return loads


def _read_merchants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read merchant master data, deduplicated by ID because a duplicate join key would double-count revenue."""
    raw = read_raw_csv(
        spark, files.require_path(spark, f"{input_dir}/merchants"), MERCHANT_HEADER
    )
    cleaned = nullify_malformed_values(raw, MERCHANT_DETAILS)
    return materialize(dedup_latest(cleaned, ["merchant_id"], MERCHANT_DETAILS))

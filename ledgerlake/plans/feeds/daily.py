"""Incremental refresh of the six daily finance, risk and data quality feeds.

Each daily batch is upserted into a Silver table, which tracks its changed date partitions. Only those partitions are
recomputed for the four feeds derived from Silver. The two quality feeds report on each day's raw batch as ingested.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import load_checks, load_config
from ledgerlake.functions.numeric import MONEY_TOTAL
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.operators.table_checks import run_checks
from ledgerlake.plans.feeds import finance, risk
from ledgerlake.plans.quality.rules import quality_scorecard
from ledgerlake.plans.silver import (
    ARRIVAL_ORDER,
    CORE_COLUMNS,
    is_valid,
    get_silver_table,
    with_run_date,
)
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import build_date_filter, read_parquet, replace_dates
from ledgerlake.sources.scratch import scratch_scope


class Feed(NamedTuple):
    """A feed's DataFrame, its date partition column, and an aggregate that counts a partition's transactions."""

    rows: DataFrame
    by: str
    transactions: Column


@dataclass(frozen=True)
class DailyFeeds:
    """Maintains each feed in its own subdirectory of ``output_dir``, alongside the upstream ``silver`` table."""

    raw: DataFrame
    settlements: DataFrame
    output_dir: str
    run_at: datetime
    rates: str = "fee_rates"
    contract: str = "transactions_contract"

    def run(self, run_date: date, backfill: bool = False) -> None:
        """Load rows ingested on ``run_date`` (on or before it with ``backfill``) and overwrite the affected partitions.

        Other partitions are not modified. To recover from an interrupted run, rerun it.
        """
        spark = self.raw.sparkSession
        ingest_date = F.col("run_date")
        batch = with_run_date(self.raw).filter(
            ingest_date <= run_date if backfill else ingest_date == run_date
        )
        run_dates = (
            [day for (day,) in batch.select(ingest_date).distinct().collect()]
            if backfill
            else [run_date]
        )
        silver = get_silver_table(spark, f"{self.output_dir}/silver")
        valid_df = batch.filter(is_valid()).select(
            *CORE_COLUMNS, "payment_gateway", *ARRIVAL_ORDER
        )
        with scratch_scope(spark):
            silver.upsert(valid_df, ARRIVAL_ORDER, replace_ties=False)
            changed_dates = silver.changed_dates()
            feeds = self._feeds(
                silver.read().filter(
                    build_date_filter("transaction_date", changed_dates)
                ),
                batch,
            )

            def refresh_feed(name: str, feed: Feed) -> None:
                partition_dates = run_dates if feed.by == "run_date" else changed_dates
                replace_dates(
                    feed.rows, f"{self.output_dir}/{name}", feed.by, partition_dates
                )

            run_in_parallel(
                spark, *[partial(refresh_feed, *item) for item in feeds.items()]
            )
        silver.acknowledge_changes()

    def inventory(self) -> DataFrame:
        """Return the ``row_count`` and underlying ``txn_count`` for each stored ``feed`` and ``feed_date``."""
        counts = {}
        for name, feed in self._feeds(self.raw, with_run_date(self.raw)).items():
            feed_df = read_parquet(
                self.raw.sparkSession, f"{self.output_dir}/{name}", feed.rows.schema
            )
            per_date = feed_df.groupBy(F.col(feed.by).alias("feed_date"))
            counts[name] = per_date.agg(
                F.count("*").alias("rows"),
                feed.transactions.cast("long").alias("txn_count"),
            )
        return union_labelled(counts, "feed").withColumnRenamed("rows", "row_count")

    def _feeds(self, silver: DataFrame, batch: DataFrame) -> dict[str, Feed]:
        silver_feeds = {
            "fee_analysis": finance.fee_analysis(silver, load_config(self.rates)),
            "compliance_daily_summary": risk.compliance_summary(
                risk.flag_for_review(silver), self.run_at
            ),
            "merchant_risk_scores": risk.merchant_risk_scores(silver),
        }
        reconciled = finance.reconciliation_summary(
            finance.reconcile(silver, self.settlements)
        )
        completed_count = F.sum(
            sum(F.col(f"{status}_count") for status in finance.MATCH_STATUSES)
        )
        scorecard = quality_scorecard(
            batch, CORE_COLUMNS, key="transaction_id", by="run_date"
        )
        checks = load_checks(self.contract)
        is_row_count_check = F.col("check_name").isin(
            [check.name for check in checks if check.metric == "row_count"]
        )
        check_results = run_checks(batch, checks, ["run_date"], MONEY_TOTAL)
        return {
            **{
                name: Feed(df, "transaction_date", F.sum("txn_count"))
                for name, df in silver_feeds.items()
            },
            "settlement_reconciliation": Feed(
                reconciled, "reconciliation_date", completed_count
            ),
            "quality_scorecard": Feed(scorecard, "run_date", F.max("row_count")),
            "contract_scan": Feed(
                check_results,
                "run_date",
                F.max(F.when(is_row_count_check, F.col("measured"))),
            ),
        }

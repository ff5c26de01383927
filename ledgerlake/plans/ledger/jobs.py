"""Entry points for the signed ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import repair
from ledgerlake.plans.ledger import diagnosis, treatment
from ledgerlake.sources.scratch import resolve_output_dir
from ledgerlake.sources.tables import read_table


def ledger_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, invalid timestamps and inconsistent merchant names in the raw ledger."""
    return diagnosis.anomaly_counts(read_table(spark, data_dir, "ledger_entries"))


def ledger_treatment_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    decisions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Record any new decisions, then rebuild the ledger's Silver table with the approved cleaning steps.

    A trial run with neither ``output_dir`` nor ``decisions`` approves every step, to preview the fully cleaned ledger.
    """
    if output_dir is None and decisions is None:
        decisions = dict.fromkeys(treatment.TREATMENTS, "APPLY")
    ledger_dir = f"{resolve_output_dir(spark, output_dir)}/ledger"
    treatment.record_decisions(spark, ledger_dir, decisions or {})
    return treatment.rebuild_silver(
        read_table(spark, data_dir, "ledger_entries"), ledger_dir
    )


def ledger_treatment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw ledger's revenue and refunds with those after naive and safe repairs of negative amounts."""
    return treatment.treatment_impact(read_table(spark, data_dir, "ledger_entries"))


def top_net_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five merchant names by net revenue in the raw ledger."""
    return diagnosis.top_net_merchants(read_table(spark, data_dir, "ledger_entries"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants of each brand in the ledger."""
    return repair.spelling_variants(
        read_table(spark, data_dir, "ledger_entries"), "merchant_name", diagnosis.BRANDS
    )

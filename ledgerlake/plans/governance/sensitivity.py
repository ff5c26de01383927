"""Sensitivity report that determines whether tables can be loaded without masking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerlake.operators.pii import classify_tables, masking_plan, pii_scan, tier_rank
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.text_files import write_json_report


def write_sensitivity_report(
    tables: Mapping[str, DataFrame], report_dir: str
) -> DataFrame:
    """Scan for PII, write ``findings/``, ``masking_plan/`` and ``tables/`` as JSON, and return the table report."""
    sorted_findings = pii_scan(tables).orderBy(
        tier_rank("sensitivity").desc(), "table_name", "column_name"
    )
    findings = write_json_report(sorted_findings, f"{report_dir}/findings")
    classifications, _ = run_in_parallel(
        findings.sparkSession,
        lambda: write_json_report(
            classify_tables(findings, list(tables)), f"{report_dir}/tables"
        ),
        lambda: write_json_report(masking_plan(findings), f"{report_dir}/masking_plan"),
    )
    return classifications

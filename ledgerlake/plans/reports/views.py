"""Temporary SQL views for ad hoc queries that the reports do not cover."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.medallion import gold
from ledgerlake.plans.reports.audit import RequestRejectedError
from ledgerlake.plans.silver import enrich_merchants, read_silver
from ledgerlake.sources.files import list_names
from ledgerlake.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register temporary views for the raw tables in ``data_dir``, Silver and the two daily Gold tables."""
    file_names = list_names(spark, data_dir)
    silver_df = read_silver(spark, data_dir)
    merchants_df = read_table(spark, data_dir, "merchants")
    views = {
        **{
            name: read_table(spark, data_dir, name)
            for name in SCHEMAS
            if f"{name}.parquet" in file_names
        },
        "silver_transactions": enrich_merchants(silver_df, merchants_df),
        "gold_merchant_daily": gold.merchant_daily_performance(silver_df, merchants_df),
        "gold_daily_summary": gold.daily_summary(silver_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_read_only_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run a single SQL query, wrapped in a subquery so that Spark rejects DDL and DML statements.

    This prevents accidental writes but is not a sandbox for untrusted users: a query can read anything the session can.
    """
    try:
        return spark.sql(f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)")
    except AnalysisException as error:
        raise RequestRejectedError(
            f"not a valid query: {error.getMessage()}"
        ) from error

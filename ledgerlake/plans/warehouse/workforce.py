"""Staging, fact and dimension models for the workforce warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName
from ledgerlake.functions.dates import elapsed_units
from ledgerlake.functions.history import entry_as_of
from ledgerlake.functions.text import sha256_hex
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import overwrite_table

EMPLOYEE_DIMENSIONS = ("department_id", "work_location", "employment_type")


def grade_as_of(as_of: ColumnOrName) -> Column:
    """Return the ``grade_band`` of the compensation entry effective on ``as_of``."""
    return entry_as_of("compensation", "effective_date", as_of)["grade_band"].alias(
        "grade_band"
    )


def stage_workforce(workforce: DataFrame, payroll: DataFrame) -> dict[str, DataFrame]:
    """Build the five flat staging views, exploding nested employee history into one row per entry."""
    employees = workforce.filter(F.col("emp_id").isNotNull())
    return {
        "stg_workforce": employees.drop("compensation", "reviews", "separation"),
        "stg_compensation": employees.select(
            "emp_id", F.inline(F.array_compact("compensation"))
        ),
        "stg_performance": employees.select(
            "emp_id", F.inline(F.array_compact("reviews"))
        ),
        "stg_separations": employees.filter(F.col("separation").isNotNull()).select(
            "emp_id", "separation.*"
        ),
        "stg_monthly_payroll": payroll,
    }


def headcount(workforce: DataFrame, as_of: date) -> DataFrame:
    """Aggregate total, active and contractor counts and mean tenure by department, location, type and grade.

    Former employees are included.
    """
    return (
        workforce.select(
            *EMPLOYEE_DIMENSIONS, "is_active", "joining_date", grade_as_of(F.lit(as_of))
        )
        .groupBy(*EMPLOYEE_DIMENSIONS, "grade_band")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if("is_active").alias("active_count"),
            F.count_if(F.col("employment_type") == "CONTRACT").alias(
                "contractor_count"
            ),
            F.avg(elapsed_units("day", "joining_date", F.lit(as_of))).alias(
                "avg_tenure_days"
            ),
        )
    )


def dim_people(workforce: DataFrame, as_of: date) -> DataFrame:
    """Build the employee dimension with PII hashed.

    Each employee has one row per review in their latest review cycle, or a single row if they have no reviews.
    """
    latest_reviews = F.filter(
        "reviews", lambda review: review["review_cycle"] == F.col("latest_cycle")
    )
    return (
        workforce.withColumn("latest_cycle", F.array_max("reviews.review_cycle"))
        .withColumn("review", F.explode_outer(latest_reviews))
        .select(
            "emp_id",
            "department_id",
            grade_as_of(F.lit(as_of)),
            "employment_type",
            "work_location",
            "joining_date",
            "is_active",
            elapsed_units("year", "date_of_birth", F.lit(as_of)).alias("age_years"),
            elapsed_units("day", "joining_date", F.lit(as_of)).alias("tenure_days"),
            F.coalesce(
                F.col("review.final_rating").cast("string"), F.lit("NOT_REVIEWED")
            ).alias("latest_rating"),
            F.coalesce("review.promotion_recommended", F.lit(False)).alias(
                "promotion_flag"
            ),
            sha256_hex("personal_email").alias("email_hash"),
            sha256_hex("pan_number").alias("pan_hash"),
        )
    )


def fct_payroll_ledger(payroll: DataFrame, workforce: DataFrame) -> DataFrame:
    """Enrich payroll records with employee dimensions and that month's grade, excluding unknown employees."""
    employees = workforce.select("emp_id", *EMPLOYEE_DIMENSIONS, "compensation")
    return lookup_join(payroll, employees, ["emp_id"], "inner").select(
        "payroll_id",
        "payroll_month",
        "emp_id",
        *EMPLOYEE_DIMENSIONS,
        grade_as_of("payroll_month"),
        "gross_earnings",
        "net_take_home",
        "tds_deducted",
        "pf_deducted",
        "performance_bonus",
        "payment_status",
        "payment_date",
        "loaded_at",
    )


def get_payroll_ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``KeyedTable`` for ``fct_payroll_ledger``."""
    return KeyedTable(
        spark, f"{output_dir}/fct_payroll_ledger", ["payroll_id"], "payroll_month"
    )


def load_payroll_ledger(
    ledger: KeyedTable, payroll: DataFrame, workforce: DataFrame
) -> None:
    """Upsert payroll records newer than the ledger's high-water mark."""
    new_payroll = payroll.filter(ledger.newer_than_stored("loaded_at"))
    ledger.upsert(fct_payroll_ledger(new_payroll, workforce), ["loaded_at"])


def build(
    workforce: DataFrame, payroll: DataFrame, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Write the three warehouse tables and read them back.

    Employee history is read directly from the nested columns. Rejoining the flat staging views would
    give the same result at the cost of two extra shuffles.
    """
    spark = workforce.sparkSession
    employees = workforce.filter(F.col("emp_id").isNotNull())
    ledger = get_payroll_ledger_table(spark, output_dir)
    headcounts, people, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(
            headcount(employees, as_of), f"{output_dir}/int_headcount"
        ),
        lambda: overwrite_table(
            dim_people(employees, as_of), f"{output_dir}/dim_people"
        ),
        lambda: load_payroll_ledger(ledger, payroll, employees),
    )
    return {
        "int_headcount": headcounts,
        "dim_people": people,
        "fct_payroll_ledger": ledger.read(),
    }

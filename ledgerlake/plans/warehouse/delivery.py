"""Staging views and tables for the food-delivery warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import elapsed_units
from ledgerlake.functions.history import latest_entry
from ledgerlake.functions.numeric import MONEY_TOTAL, commonest, money_per
from ledgerlake.functions.text import sha256_hex
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.operators.upsert import KeyedTable
from ledgerlake.plans.measures import has_status
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import overwrite_table

EXPORT_ORDER = ("loaded_at", "change_no")


def current_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the latest exported version of each."""
    return dedup_latest(orders, ["order_id"], EXPORT_ORDER)


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage all order versions, replacing the ratings array with the latest food and rider ratings.

    Selecting the rating here keeps comment text out of downstream shuffles and avoids join fan-out.
    """
    rated_df = orders.filter(F.col("order_id").isNotNull()).withColumn(
        "ratings", latest_entry("ratings", "rated_at")
    )
    return rated_df.select("*", "ratings.food_rating", "ratings.rider_rating").drop(
        "ratings"
    )


def stage_ratings(orders: DataFrame) -> DataFrame:
    """Explode each order's latest version into one row per rating; ``rating_no`` is the 1-based array position."""
    exploded_df = current_orders(orders).select(
        "order_id", "loaded_at", F.posexplode("ratings").alias("index", "rating")
    )
    rating_no = (F.col("index") + 1).alias("rating_no")
    return exploded_df.filter(F.col("rating").isNotNull()).select(
        "order_id", rating_no, "rating.*", "loaded_at"
    )


def stage_users(customers: DataFrame) -> DataFrame:
    """Map customers to the delivery user schema, dropping addresses and bank details."""
    return customers.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("user_id"),
        F.col("registration_date").alias("signup_date"),
        "is_premium",
        "preferred_payment",
        "date_of_birth",
        "email",
        "phone",
    )


def stage_outlets(merchants: DataFrame) -> DataFrame:
    """Map merchants to the outlet schema."""
    renamed_df = merchants.withColumnsRenamed(
        {"merchant_id": "outlet_id", "merchant_name": "outlet_name"}
    )
    return renamed_df.select(
        "outlet_id", "outlet_name", "cuisine_type", "city", "is_active"
    )


def stage_delivery(
    orders: DataFrame, merchants: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Return the four flattened staging views. ``stg_orders`` keeps all versions; downstream tables deduplicate it."""
    return {
        "stg_orders": stage_orders(orders),
        "stg_ratings": stage_ratings(orders),
        "stg_users": stage_users(customers),
        "stg_outlets": stage_outlets(merchants),
    }


def fct_deliveries(orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Inner-join staged orders to outlets, adding cuisine and durations in minutes. Missing ratings default to 0."""
    return lookup_join(
        orders, outlets.select("outlet_id", "cuisine_type"), ["outlet_id"], "inner"
    ).select(
        "order_id",
        F.col("order_placed_at").cast("date").alias("order_date"),
        "user_id",
        "outlet_id",
        "cuisine_type",
        "rider_id",
        "item_total",
        "delivery_fee",
        "platform_discount",
        "final_amount_paid",
        "surge_multiplier",
        elapsed_units("minute", "picked_up_at", "delivered_at").alias(
            "actual_delivery_mins"
        ),
        elapsed_units("minute", "order_placed_at", "delivered_at").alias(
            "total_fulfilment_mins"
        ),
        "order_status",
        F.coalesce("food_rating", F.lit(0)).alias("food_rating"),
        F.coalesce("rider_rating", F.lit(0)).alias("rider_rating"),
        *EXPORT_ORDER,
    )


def get_delivery_fact_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``fct_deliveries`` table, keyed by ``order_id`` and partitioned by ``order_date``."""
    return KeyedTable(spark, f"{output_dir}/fct_deliveries", ["order_id"], "order_date")


def load_delivery_fact(
    fact_table: KeyedTable, orders: DataFrame, outlets: DataFrame
) -> None:
    """Upsert the staged order versions newer than the table's ``loaded_at`` high-water mark."""
    fact_table.upsert(
        fct_deliveries(
            orders.filter(fact_table.newer_than_stored("loaded_at")), outlets
        ),
        EXPORT_ORDER,
    )


def compute_user_behaviour(orders: DataFrame) -> DataFrame:
    """Compute per-user behaviour metrics from the latest version of each staged order.

    Grouping sets pre-aggregate each user by payment method and, separately, by outlet in one pass. The method rows
    provide the totals and the preferred method; the outlet rows provide the distinct outlet count. This limits
    skew by reducing a high-volume user to a few rows before the final per-user aggregation.
    """
    latest_orders = current_orders(orders).withColumn(
        "order_hour", F.hour("order_placed_at")
    )
    avg_columns = ("final_amount_paid", "order_hour", "food_rating")
    subtotal = F.struct(
        F.count("*").alias("orders"),
        F.max("order_placed_at").alias("last_order_at"),
        F.count_if(has_status("CANCELLED", column="order_status")).alias("cancelled"),
        F.sum("platform_discount").alias("discount"),
        *[F.sum(name).alias(f"{name}_sum") for name in avg_columns],
        *[F.count(name).alias(f"{name}_count") for name in avg_columns],
    )
    subtotals_df = latest_orders.groupingSets(
        [["user_id", "payment_method"], ["user_id", "outlet_id"]],
        "user_id",
        "payment_method",
        "outlet_id",
    ).agg(F.when(F.grouping("outlet_id") == 1, subtotal).alias("method"))
    amount_aggs, hour_aggs, rating_aggs = (
        (F.sum(f"method.{name}_sum"), F.sum(f"method.{name}_count"))
        for name in avg_columns
    )
    return subtotals_df.groupBy("user_id").agg(
        F.sum("method.orders").alias("total_orders"),
        money_per(*amount_aggs).alias("avg_order_value"),
        F.max("method.last_order_at").alias("last_order_at"),
        F.count("outlet_id").alias("unique_outlets"),
        commonest("payment_method", F.col("method.orders")).alias("preferred_payment"),
        F.try_divide(*hour_aggs).alias("avg_order_hour"),
        F.sum("method.cancelled").alias("cancelled_orders"),
        F.sum("method.discount").cast(MONEY_TOTAL).alias("total_discount_availed"),
        F.try_divide(*rating_aggs).alias("avg_food_rating_given"),
    )


def dim_users(users: DataFrame, behaviour_df: DataFrame, as_of: date) -> DataFrame:
    """Build the user dimension with hashed contact details and behaviour metrics (null for users with no orders)."""
    metrics_df = behaviour_df.withColumnRenamed(
        "preferred_payment", "most_used_payment"
    )
    return users.join(metrics_df, "user_id", "left").select(
        "user_id",
        "signup_date",
        "is_premium",
        "preferred_payment",
        elapsed_units("day", "signup_date", F.lit(as_of)).alias("account_age_days"),
        elapsed_units("year", "date_of_birth", F.lit(as_of)).alias("age_approx"),
        "total_orders",
        "avg_order_value",
        "avg_order_hour",
        "most_used_payment",
        "cancelled_orders",
        "total_discount_availed",
        sha256_hex("email").alias("email_hash"),
        sha256_hex("phone").alias("phone_hash"),
    )


def build(
    staging_views: Mapping[str, DataFrame], as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Write the three warehouse tables in dependency order and return their stored contents."""
    orders = staging_views["stg_orders"]
    fact_table = get_delivery_fact_table(orders.sparkSession, output_dir)

    def write_user_tables() -> dict[str, DataFrame]:
        behaviour_df = overwrite_table(
            compute_user_behaviour(orders), f"{output_dir}/int_user_behaviour"
        )
        users = overwrite_table(
            dim_users(staging_views["stg_users"], behaviour_df, as_of),
            f"{output_dir}/dim_users",
        )
        return {"int_user_behaviour": behaviour_df, "dim_users": users}

    tables, _ = run_in_parallel(
        fact_table.spark,
        write_user_tables,
        lambda: load_delivery_fact(fact_table, orders, staging_views["stg_outlets"]),
    )
    return {**tables, "fct_deliveries": fact_table.read()}

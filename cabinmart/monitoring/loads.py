"""Nightly load monitors for freshness, completeness, referential integrity and ingestion lag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.clock import timestamp_ntz_literal, hours_between, month_of
from cabinmart.functions.measures import sum_money, zero_if_null, ratio, totals
from cabinmart.models.demand import Demand
from cabinmart.operators.joins import join_aggregate, union_all, find_unmatched_keys
from cabinmart.quality.rules import ERROR, PASS, WARN
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.schemas import RAW_TABLES, SOURCES, Field

# Freshness thresholds, in hours since a source's latest load.
WARN_AFTER_HOURS = 24.0
ERROR_AFTER_HOURS = 48.0


def freshness_status(
    age_hours: Column, warn_after_hours: float, error_after_hours: float
) -> Column:
    """Map the hours since a source's latest load to a status. A source that has never loaded gets ERROR."""
    is_error = age_hours.isNull() | (age_hours > error_after_hours)
    return (
        F.when(is_error, ERROR).when(age_hours > warn_after_hours, WARN).otherwise(PASS)
    )


def check_freshness(
    inputs: Inputs,
    checked_at: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and freshness status of each raw table's latest load as of `checked_at` (UTC)."""
    latest_loads_df = union_all(
        inputs[name].agg(
            F.lit(name).alias("table_name"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for name in RAW_TABLES
    )
    ages_df = latest_loads_df.withColumn(
        "age_hours",
        hours_between(F.col("last_ingested_at"), timestamp_ntz_literal(checked_at)),
    )
    return ages_df.withColumn(
        "status",
        freshness_status(F.col("age_hours"), warn_after_hours, error_after_hours),
    )


def check_completeness(inputs: Inputs) -> DataFrame:
    """Count null and blank values per raw column and ingestion date, scanning each table once."""
    profile_dfs = []
    for source in SOURCES:
        counts_df = (
            inputs[source.table]
            .groupBy(_ingestion_date())
            .agg(
                F.count("*").alias("row_count"),
                F.array(*map(_missing_counts, source.expected)).alias("columns"),
            )
        )
        profile_dfs.append(
            counts_df.withColumn("table_name", F.lit(source.table)).select(
                "*", F.inline("columns")
            )
        )
    missing_rate = ratio(F.col("null_count") + F.col("blank_count"), "row_count").alias(
        "missing_rate"
    )
    return union_all(profile_dfs).select(
        "table_name",
        "column_name",
        "ingestion_date",
        "row_count",
        "null_count",
        "blank_count",
        missing_rate,
    )


def check_referential_integrity(
    orders_df: DataFrame, trips_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return ingestion dates with orphaned orders, whose referenced trip or customer is still missing."""
    flagged_df = orders_df
    for key, parent_df, flag_col in (
        ("trip_id", trips_df, "unknown_trip"),
        ("customer_id", customers_df, "unknown_customer"),
    ):
        # Unlike the full set of parent keys, the unmatched keys are usually few enough to broadcast.
        unmatched_df = find_unmatched_keys(orders_df, parent_df, key).withColumn(
            flag_col, F.lit(True)
        )
        flagged_df = join_aggregate(flagged_df, unmatched_df, key).fillna(
            False, flag_col
        )
    counts_df = flagged_df.groupBy(_ingestion_date()).agg(
        F.count("*").alias("orders"),
        F.count_if("unknown_trip").alias("unknown_trip_orders"),
        F.count_if("unknown_customer").alias("unknown_customer_orders"),
        F.count_if(F.col("unknown_trip") | F.col("unknown_customer")).alias(
            "affected_orders"
        ),
    )
    return counts_df.where(F.col("affected_orders") > 0).withColumn(
        "affected_share", ratio("affected_orders", "orders")
    )


def measure_ingestion_lag(
    orders_df: DataFrame, trips_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Summarize trip-to-ingestion lag per service month, including orders missed by the lookback window.

    Expects staged orders with `ingested_at`. The exact p99 is computed from a histogram of lag in days.
    """
    demand = Demand.from_staging(
        orders_df.select("*", _ingestion_date()), trips_df
    ).dated()
    lag_days = F.datediff("ingestion_date", "order_service_date").alias("lag")
    lag_histogram_df = (
        demand.totals("order_service_date", "ingestion_date")
        .groupBy(month_of("order_service_date").alias("service_month"), lag_days)
        .agg(*totals("orders", "gross_booking_value_eur"))
    )
    month_window = Window.partitionBy("service_month")
    covers_99_percent = (
        F.sum("orders").over(month_window.orderBy("lag")) * 100
        >= F.sum("orders").over(month_window) * 99
    )
    exceeds_lookback = F.col("lag") > lookback_days
    return (
        lag_histogram_df.withColumn("covers_99_percent", covers_99_percent)
        .groupBy("service_month")
        .agg(
            F.sum("orders").alias("orders"),
            zero_if_null(F.sum(F.when(exceeds_lookback, F.col("orders")))).alias(
                "missed_orders"
            ),
            sum_money(F.when(exceeds_lookback, F.col("gross_booking_value_eur"))).alias(
                "missed_gbv_eur"
            ),
            F.min(F.when(F.col("covers_99_percent"), F.col("lag"))).alias(
                "p99_lag_days"
            ),
            F.max("lag").alias("max_lag_days"),
        )
    )


def _ingestion_date() -> Column:
    return F.col("ingested_at").cast("date").alias("ingestion_date")


def _missing_counts(field: Field) -> Column:
    is_blank = (
        F.trim(field.column) == "" if field.raw_type == "string" else F.lit(False)
    )
    return F.struct(
        F.lit(field.column).alias("column_name"),
        F.count_if(F.col(field.column).isNull()).alias("null_count"),
        F.count_if(is_blank).alias("blank_count"),
    )

"""Streaming job entry points. Each reads tables in `data_dir` as file streams and returns its persisted output.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.models.star import Star
from cabinmart.monitoring.loads import ERROR_AFTER_HOURS, WARN_AFTER_HOURS
from cabinmart.sources.lake import Lake
from cabinmart.streaming import loads, orders, trips
from cabinmart.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob


def stream_stage_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stage orders continuously, dropping duplicates and quarantining invalid rows with the test they failed."""
    job = StreamJob("stage_orders", data_dir, Lake(spark, output_dir), pace)
    valid_df, quarantined_df = orders.stage_orders(job, job.read("raw_orders"))
    return valid_df.unionByName(quarantined_df).drop("delivered")


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest state of each changed order, handling out-of-order updates."""
    job = StreamJob("order_upsert", data_dir, Lake(spark, output_dir), pace)
    return orders.maintain_latest_orders(job, job.read("order_updates"))


def stream_daily_order_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exact daily active customers, order counts, booking value and revenue as orders arrive.

    Service dates are looked up in a static snapshot of trips taken when the stream starts.
    """
    job = StreamJob("daily_order_metrics", data_dir, Lake(spark, output_dir), pace)
    return orders.maintain_daily_metrics(
        job, job.read("raw_orders"), Star.from_raw(spark, data_dir)["stg_trips"]
    )


def stream_trip_occupancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track seats sold and overbooking per trip as orders are booked, cancelled or moved.

    An order's latest update supersedes its raw rows, regardless of arrival order.
    """
    job = StreamJob("trip_occupancy", data_dir, Lake(spark, output_dir), pace)
    trips_df = Star.from_raw(spark, data_dir)["fct_trips"]
    return trips.maintain_occupancy(
        job, job.read("order_updates"), job.read("raw_orders"), trips_df
    )


def stream_orders_awaiting_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_wait_hours: float = 24.0,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the order and trip streams, and record the orders whose trip is late or missing."""
    job = StreamJob("orders_awaiting_trip", data_dir, Lake(spark, output_dir), pace)
    return trips.monitor_waiting_orders(
        job, job.read("raw_orders"), job.read("raw_trips"), max_wait_hours
    )


def stream_freshness_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "raw_orders",
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record the gaps between a raw table's loads that breach the freshness thresholds."""
    job = StreamJob(
        f"freshness_of_{table_name}", data_dir, Lake(spark, output_dir), pace
    )
    loads_df = job.read(table_name).withColumn("table_name", F.lit(table_name))
    return loads.monitor_load_gaps(
        job, loads_df, warn_after_hours, error_after_hours
    ).drop("table_name")


def stream_order_volume_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = 7,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order volume, booking value and cancellation rate over sliding windows of ingestion time."""
    job = StreamJob("order_volume_windows", data_dir, Lake(spark, output_dir), pace)
    return loads.maintain_volume_windows(job, job.read("raw_orders"), window_days)

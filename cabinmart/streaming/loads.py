"""Streaming monitors for ingestion gaps and volume.

Both jobs keep one small row per day in Spark's state store and derive their output table from those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.clock import hours_between
from cabinmart.functions.measures import cancellation_rate, order_measures, totals
from cabinmart.models.staging import STG_ORDERS
from cabinmart.monitoring.loads import freshness_status
from cabinmart.quality.rules import PASS
from cabinmart.streaming.runner import StreamStep, StreamJob

_VOLUME_MEASURES = ("orders", "cancelled_orders", "gross_booking_value_eur")


def monitor_load_gaps(
    job: StreamJob,
    loads_df: DataFrame,
    warn_after_hours: float,
    error_after_hours: float,
) -> DataFrame:
    """Maintain a table of gaps between consecutive loads of each `table_name` that breach a freshness threshold.

    Loads are grouped into tumbling windows no longer than either threshold. A breach cannot fit inside one
    window, so only each window's first and last load times are needed, regardless of arrival order.
    """
    gaps_table = job.table("gaps")
    window_seconds = math.floor(min(warn_after_hours, error_after_hours) * 3600)
    windows_df = loads_df.groupBy(
        "table_name", F.window("ingested_at", f"{window_seconds} seconds")
    ).agg(
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
    )

    def write_gaps(all_windows_df: DataFrame, batch_id: int) -> None:
        previous_load = F.lag("last_load").over(
            Window.partitionBy("table_name").orderBy("first_load")
        )
        gaps_df = (
            all_windows_df.select(
                "table_name",
                previous_load.alias("gap_start"),
                F.col("first_load").alias("gap_end"),
            )
            .dropna(subset="gap_start")
            .withColumn(
                "gap_hours", hours_between(F.col("gap_start"), F.col("gap_end"))
            )
            .withColumn(
                "status",
                freshness_status(
                    F.col("gap_hours"), warn_after_hours, error_after_hours
                ),
            )
        )
        gaps_table.replace(gaps_df.where(F.col("status") != PASS))

    job.run(StreamStep(windows_df, write_gaps, "complete"))
    return gaps_table.read()


def maintain_volume_windows(
    job: StreamJob, raw_orders_df: DataFrame, window_days: int
) -> DataFrame:
    """Maintain order volume, booking value and cancellation rate over sliding windows starting each UTC midnight.

    Orders are pre-aggregated by day, so overlapping windows replicate daily totals rather than individual orders.
    """
    windows_table = job.table("windows")
    orders_by_day = STG_ORDERS.apply(raw_orders_df, "ingested_at").groupBy(
        F.window("ingested_at", "1 day").alias("day")
    )

    def write_windows(daily_totals_df: DataFrame, batch_id: int) -> None:
        window = F.window("day.start", f"{window_days} days", "1 day")
        window_totals_df = daily_totals_df.groupBy(window).agg(
            *totals(*_VOLUME_MEASURES)
        )
        bounds = (
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
        windows_table.replace(
            window_totals_df.select(*bounds, *_VOLUME_MEASURES, cancellation_rate())
        )

    job.run(
        StreamStep(
            orders_by_day.agg(*order_measures(*_VOLUME_MEASURES)),
            write_windows,
            "complete",
        )
    )
    return windows_table.read()

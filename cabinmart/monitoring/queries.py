"""Entry points that run the monitors over the tables in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabinmart.models.star import Star
from cabinmart.monitoring import loads, metrics
from cabinmart.monitoring.feed import detect_alerts, upsert_alerts
from cabinmart.runtime import materialize_if_large
from cabinmart.schedule import CLOSING_CHECK_TIME, LOOKBACK_DAYS
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.lake import Lake


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    checked_at: datetime = CLOSING_CHECK_TIME,
    warn_after_hours: float = loads.WARN_AFTER_HOURS,
    error_after_hours: float = loads.ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and freshness status of each raw table's latest load."""
    return loads.check_freshness(
        Inputs.open(spark, data_dir), checked_at, warn_after_hours, error_after_hours
    )


def null_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of null and blank values per raw column and ingestion date."""
    return loads.check_completeness(Inputs.open(spark, data_dir))


def referential_integrity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion dates with orders that reference a missing trip or customer."""
    inputs = Inputs.open(spark, data_dir)
    return materialize_if_large(
        loads.check_referential_integrity(
            inputs["raw_orders"], inputs["raw_trips"], inputs["raw_customers"]
        )
    )


def late_order_profile(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize order ingestion lag and the booking value missed by the nightly lookback window."""
    star = Star.open(spark, data_dir)
    return loads.measure_ingestion_lag(
        star.staged("stg_orders", "ingested_at"), star["stg_trips"], lookback_days
    )


def order_volume_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_drop_percent: int = metrics.MAX_DROP_PERCENT,
) -> DataFrame:
    """Return service dates whose day-over-day drop in orders exceeds `max_drop_percent`."""
    return metrics.detect_volume_drops(
        Star.open(spark, data_dir).demand(), max_drop_percent
    )


def metric_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates whose revenue or cancellation rate has an absolute z-score above 3 against the prior 28 dates."""
    return metrics.detect_anomalies(Star.open(spark, data_dir)["growth_metrics_daily"])


def high_cancellation_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_cancelled_percent: int = metrics.MAX_CANCELLED_PERCENT,
) -> DataFrame:
    """Return routes whose cancellation rate exceeds `max_cancelled_percent`."""
    return metrics.detect_high_cancellation_routes(
        Star.open(spark, data_dir).demand(), max_cancelled_percent
    )


def daily_alert_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checked_at: datetime = CLOSING_CHECK_TIME,
) -> DataFrame:
    """Run the freshness, volume, schema, integrity and anomaly monitors and upsert their alerts into one table."""
    alerts_df = detect_alerts(Star.open(spark, data_dir), checked_at)
    return upsert_alerts(Lake(spark, output_dir).report("alerts"), alerts_df).read()

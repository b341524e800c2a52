"""Business metric monitors for volume drops, daily anomalies and routes with high cancellation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.measures import cancellation_rate, ratio
from cabinmart.models.demand import Demand
from cabinmart.operators.periods import with_previous_count

# Alert thresholds for the day-over-day drop in orders and a route's cancellation rate.
MAX_DROP_PERCENT = 30
MAX_CANCELLED_PERCENT = 20

_MONITORED_METRICS = ("realized_revenue_eur", "cancellation_rate")


def detect_volume_drops(
    demand: Demand, max_drop_percent: int = MAX_DROP_PERCENT
) -> DataFrame:
    """Return service dates whose day-over-day order drop exceeds the threshold, including dates with no orders."""
    daily_df = (
        demand.dated()
        .totals("order_service_date")
        .selectExpr("order_service_date AS metric_date", "orders")
    )
    order_drop = F.col("previous_orders") - F.col("orders")
    return (
        with_previous_count(daily_df, "metric_date", 1, "orders")
        .where(order_drop * 100 > F.col("previous_orders") * max_drop_percent)
        .withColumn("drop_rate", ratio(order_drop, "previous_orders"))
    )


def detect_anomalies(
    growth_df: DataFrame, history_days: int = 28, max_z_score: float = 3.0
) -> DataFrame:
    """Return dates on which revenue or the cancellation rate is a z-score outlier against the trailing window."""
    metrics_df = growth_df.where(F.col("metric_date").isNotNull()).select(
        "metric_date", *(F.col(name).cast("double") for name in _MONITORED_METRICS)
    )
    value = F.col("metric_value")
    window = (
        Window.partitionBy("metric_name")
        .orderBy("metric_date")
        .rowsBetween(-history_days, -1)
    )
    # Floating-point error can shift the mean of a constant series, which would trigger a false alert.
    is_constant = F.min(value).over(window) == F.max(value).over(window)
    stats_df = metrics_df.unpivot(
        "metric_date", None, "metric_name", "metric_value"
    ).select(
        "*",
        F.when(is_constant, F.min(value).over(window))
        .otherwise(F.avg(value).over(window))
        .alias("history_mean"),
        F.when(is_constant, 0.0)
        .otherwise(F.stddev_samp(value).over(window))
        .alias("history_stddev"),
        F.count("*").over(window).alias("history_days"),
    )
    deviation = value - F.col("history_mean")
    is_anomaly = (F.col("history_days") == history_days) & (
        F.abs(deviation) > max_z_score * F.col("history_stddev")
    )
    direction = F.when(deviation > 0, "high").otherwise("low")
    return (
        stats_df.where(is_anomaly)
        .drop("history_days")
        .withColumn("direction", direction)
    )


def detect_high_cancellation_routes(
    demand: Demand, max_cancelled_percent: int = MAX_CANCELLED_PERCENT
) -> DataFrame:
    """Return routes whose cancellation rate exceeds the threshold. Orders with a null route form their own group."""
    routes_df = demand.totals("route_name").select(
        "route_name", "orders", "cancelled_orders"
    )
    exceeds_threshold = (
        F.col("cancelled_orders") * 100 > F.col("orders") * max_cancelled_percent
    )
    return routes_df.where(exceeds_threshold).select("*", cancellation_rate())

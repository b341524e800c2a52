"""The daily growth mart, combining demand metrics from the order fact with supply metrics from the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import (
    MONEY_MEASURES,
    STATUS_COUNTS,
    cancellation_rate,
)
from cabinmart.models.demand import Demand


def growth_mart(demand: Demand, trips: DataFrame) -> DataFrame:
    """Build one row per date that appears in the orders or the trip fact.

    Any order, even a cancelled one, makes a customer active on that date. Occupancy is the unweighted mean
    over trips with a known capacity. Orders and trips with null dates are unrelated, so each side gets its
    own null-date row.
    """
    daily_demand = demand.summary("order_service_date").selectExpr(
        "order_service_date AS metric_date",
        "active_customers AS dau",
        "orders",
        *STATUS_COUNTS,
        *MONEY_MEASURES,
    )
    daily_supply = trips.groupBy(F.col("trip_start_date").alias("metric_date")).agg(
        F.count("*").alias("completed_or_scheduled_trips"),
        F.count_distinct("route_name").alias("active_routes"),
        F.count_distinct("aircraft_id").alias("active_aircraft"),
        F.avg("booked_occupancy_rate").alias("avg_booked_occupancy_rate"),
    )
    daily_metrics = daily_demand.join(daily_supply, "metric_date", "full")
    zero_fill_columns = [
        name
        for name in daily_metrics.columns
        if name not in ("metric_date", "avg_booked_occupancy_rate")
    ]
    return daily_metrics.fillna(0, zero_fill_columns).select("*", cancellation_rate())

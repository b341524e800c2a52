"""The order and trip fact tables. Orders have no timestamp, so their service date is the trip's start date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import (
    CANCELLED,
    MONEY_MEASURES,
    STATUS_COUNTS,
    booking_value,
    has_status,
    zero_if_null,
    order_measures,
    ratio,
    revenue,
    seats_sold,
)
from cabinmart.operators.joins import join_aggregate, skew_aware_left_join

_TRIP_COLUMNS = (
    "trip_id",
    "trip_start_date",
    "origin_city",
    "destination_city",
    "route_name",
)
_AIRCRAFT_COLUMNS = ("aircraft_id", "manufacturer", "aircraft_model", "max_seats")


def order_fact(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Build the order fact: each order with its trip's date, route and aircraft, plus its monetary measures.

    Orders with no matching trip are kept with a null service date.
    """
    trip_attributes = trips.select(
        "trip_id", "trip_start_date", "route_name", "aircraft_id"
    )
    return skew_aware_left_join(orders, trip_attributes, "trip_id").select(
        "order_id",
        "customer_id",
        "trip_id",
        F.col("trip_start_date").alias("order_service_date"),
        "route_name",
        "aircraft_id",
        "price_eur",
        "seat_no",
        "order_status",
        booking_value().alias("gross_booking_value_eur"),
        revenue().alias("realized_revenue_eur"),
        zero_if_null(has_status(CANCELLED).cast("int")).alias("is_cancelled"),
    )


def trip_fact(
    trips: DataFrame,
    orders: DataFrame,
    aeroplanes: DataFrame,
    aeroplane_models: DataFrame,
) -> DataFrame:
    """Build the trip fact: each trip with its aircraft, order totals and occupancy rate (seats sold / `max_seats`)."""
    # Join the two lookup tables one at a time so Spark knows their sizes and can broadcast them if they are small.
    trips_with_aircraft = skew_aware_left_join(
        trips.select(*_TRIP_COLUMNS, "aircraft_id"), aeroplanes, "aircraft_id"
    )
    seats = aeroplane_models.select("aircraft_model_key", "max_seats")
    supply = skew_aware_left_join(
        trips_with_aircraft, seats, "aircraft_model_key"
    ).select(*_TRIP_COLUMNS, *_AIRCRAFT_COLUMNS)
    measures = ("total_orders", "unique_customers", *STATUS_COUNTS, *MONEY_MEASURES)
    return (
        join_aggregate(supply, _aggregate_trip_sales(orders), "trip_id")
        .select(*supply.columns, *measures)
        .fillna(0, measures)
        .withColumn("booked_occupancy_rate", ratio(seats_sold(), "max_seats"))
    )


def dated(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null service date."""
    return orders.where(F.col("order_service_date").isNotNull())


def _aggregate_trip_sales(orders: DataFrame) -> DataFrame:
    # Compute the distinct count separately; otherwise the sums would be shuffled per customer instead of per trip.
    by_trip = orders.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
    trip_totals = by_trip.agg(
        *order_measures(*STATUS_COUNTS, *MONEY_MEASURES, total_orders="orders")
    )
    return trip_totals.join(
        by_trip.agg(*order_measures(unique_customers="active_customers")),
        "trip_id",
        "left",
    )

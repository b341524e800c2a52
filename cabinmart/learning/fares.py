"""Estimate a base fare and a price per kilometre for each aircraft size segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.analytics.places import with_distance
from cabinmart.analytics.routes import filter_paid_seats
from cabinmart.functions.segments import known_aircraft_size
from cabinmart.operators.joins import join_aggregate

_MIN_DISTANCE_SPAN_KM = 1


def fit_fare_regressions(
    orders: DataFrame, trips: DataFrame, aircraft: DataFrame, cities: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of seat price on distance per size segment, using all paid seats.

    Spark's regression aggregates merge running moments, so all segments are fitted in one pass. Coefficients
    are null for a segment with only one distance, and R-squared is also null if the price has no variance.
    """
    aircraft_sizes = aircraft.groupBy("aircraft_id").agg(
        known_aircraft_size(F.max("max_seats")).alias("aircraft_size_segment")
    )
    enriched_trips = with_distance(
        join_aggregate(trips, aircraft_sizes, "aircraft_id"), cities
    )
    paid_seats = filter_paid_seats(orders).join(
        enriched_trips.dropna(subset=["aircraft_size_segment", "distance_km"]),
        "trip_id",
    )

    price = F.col("price_eur").cast("double")
    distance = F.col("distance_km")
    distance_varies = F.max(distance) - F.min(distance) >= _MIN_DISTANCE_SPAN_KM
    return paid_seats.groupBy("aircraft_size_segment").agg(
        F.count("*").alias("orders"),
        F.when(distance_varies, F.regr_intercept(price, distance)).alias(
            "base_fare_eur"
        ),
        F.when(distance_varies, F.regr_slope(price, distance)).alias("eur_per_km"),
        F.when(
            distance_varies & (F.min(price) < F.max(price)), F.regr_r2(price, distance)
        ).alias("r_squared"),
    )

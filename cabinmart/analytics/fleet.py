"""Fleet analytics: utilisation, availability, schedule conflicts and performance by aircraft size and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.analytics.places import with_distance, with_utc_times
from cabinmart.functions.clock import hours_between, seconds_between
from cabinmart.functions.measures import seats_sold, totals
from cabinmart.functions.segments import known_aircraft_size
from cabinmart.operators import intervals
from cabinmart.operators.joins import join_aggregate

_DISTANCE_BAND_KM = 1000


def build_flight_intervals(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the UTC interval (`start`, `end`) of each trip with an aircraft and a positive duration."""
    utc_trips = with_utc_times(trips.where(F.col("aircraft_id").isNotNull()), cities)
    flights = utc_trips.selectExpr(
        "aircraft_id", "trip_id", "start_at_utc AS start", "end_at_utc AS `end`"
    )
    return flights.where(F.col("start") < F.col("end"))


def compute_monthly_utilisation(flights: DataFrame) -> DataFrame:
    """Compute busy hours and utilisation per aircraft and UTC month. Overlapping time is counted once."""
    busy_intervals = intervals.split_by_month(
        intervals.to_disjoint_intervals(flights, "aircraft_id")
    )
    busy_hours = (
        F.sum(seconds_between(F.col("start"), F.col("end"))).cast("double") / 3600
    )
    monthly_hours = busy_intervals.groupBy("aircraft_id", "month_start").agg(
        busy_hours.alias("busy_hours")
    )
    return monthly_hours.withColumn(
        "utilisation",
        F.col("busy_hours") / (F.dayofmonth(F.last_day("month_start")) * 24),
    )


def find_availability_windows(flights: DataFrame, min_free_hours: float) -> DataFrame:
    """Find gaps of at least `min_free_hours` between each aircraft's flights."""
    gaps = intervals.find_gaps(flights, "aircraft_id").withColumn(
        "free_hours", hours_between(F.col("start"), F.col("end"))
    )
    return gaps.where(F.col("free_hours") >= min_free_hours).withColumnsRenamed(
        {"start": "free_from_utc", "end": "free_until_utc"}
    )


def find_schedule_conflicts(flights: DataFrame) -> DataFrame:
    """Find pairs of distinct trips that overlap in time on the same aircraft."""
    distinct_flights = flights.where(F.col("trip_id").isNotNull()).distinct()
    return intervals.find_overlaps(distinct_flights, "aircraft_id", "trip_id")


def aggregate_by_size_and_distance(
    trips: DataFrame, aircraft: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate occupancy, booking value and trips exceeding aircraft range per size segment and distance band."""
    aircraft_ranges = aircraft.groupBy("aircraft_id").agg(
        F.max("max_distance_km").alias("range_km")
    )
    distance = F.col("distance_km")
    return (
        with_distance(join_aggregate(trips, aircraft_ranges, "aircraft_id"), cities)
        .groupBy(
            known_aircraft_size(F.col("max_seats")).alias("aircraft_size_segment"),
            (F.floor(distance / _DISTANCE_BAND_KM) * _DISTANCE_BAND_KM)
            .cast("int")
            .alias("distance_band_km"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum(seats_sold()).alias("seats_sold"),
            *totals("gross_booking_value_eur"),
            F.avg("booked_occupancy_rate").alias("avg_booked_occupancy_rate"),
            F.count_if(distance > F.col("range_km")).alias("beyond_range_trips"),
        )
    )

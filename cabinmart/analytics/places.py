"""Enrich trips with UTC times, elapsed durations and distances using the city lookup table.

City names must match exactly. Trips with an unmatched city are kept, with nulls in the derived columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.clock import iana_zone, minutes_between, to_utc
from cabinmart.functions.geo import great_circle_km
from cabinmart.functions.measures import zero_if_null


def with_utc_times(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `start_at_utc`, `end_at_utc` and `duration_minutes` using the origin and destination time zones."""
    trips_with_zones = _join_city_attribute(
        trips, cities, iana_zone(cities.sparkSession, F.col("time_zone"))
    )
    return (
        trips_with_zones.withColumn(
            "start_at_utc", to_utc(F.col("start_at_local"), F.col("origin"))
        )
        .withColumn("end_at_utc", to_utc(F.col("end_at_local"), F.col("destination")))
        .withColumn(
            "duration_minutes",
            minutes_between(F.col("start_at_utc"), F.col("end_at_utc")),
        )
        .drop("origin", "destination")
    )


def with_distance(routes: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `distance_km`, the great-circle distance between each row's origin and destination cities."""
    routes_with_coordinates = _join_city_attribute(
        routes, cities, F.struct("latitude", "longitude")
    )
    distance = great_circle_km(F.col("origin"), F.col("destination"))
    return routes_with_coordinates.withColumn("distance_km", distance).drop(
        "origin", "destination"
    )


def summarize_city_coverage(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Summarize traffic and reference data completeness for every city in `trips` or `cities`."""
    endpoints = trips.unpivot(
        "trip_start_date", ["origin_city", "destination_city"], "end", "city_name"
    )
    traffic = (
        endpoints.dropna(subset="city_name")
        .groupBy("city_name")
        .agg(
            F.count_if(F.col("end") == "origin_city").alias("departures"),
            F.count_if(F.col("end") == "destination_city").alias("arrivals"),
            F.max("trip_start_date").alias("latest_trip_date"),
        )
    )
    return (
        cities.withColumn("listed", F.lit(True))
        .join(traffic, "city_name", "full")
        .select(
            "city_name",
            "region_name",
            F.col("listed").isNotNull().alias("is_listed"),
            iana_zone(cities.sparkSession, F.col("time_zone"))
            .isNotNull()
            .alias("has_time_zone"),
            (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias(
                "has_coordinates"
            ),
            *(zero_if_null(name).alias(name) for name in ("departures", "arrivals")),
            "latest_trip_date",
        )
    )


def _join_city_attribute(
    df: DataFrame, cities: DataFrame, attribute: Column
) -> DataFrame:
    """Look up `attribute` for both cities of each row and add it as the columns `origin` and `destination`."""
    joined = df
    for endpoint in ("origin", "destination"):
        lookup = cities.select(
            F.col("city_name").alias(f"{endpoint}_city"), attribute.alias(endpoint)
        )
        joined = joined.join(lookup, f"{endpoint}_city", "left")
    return joined.select(*df.columns, "origin", "destination")

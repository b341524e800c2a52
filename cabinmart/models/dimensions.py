"""The customer, aircraft and route dimensions.

The sources don't enforce key constraints and these models don't deduplicate them. Duplicate keys fan out in
joins and are reported by the data tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import order_measures
from cabinmart.functions.segments import INDIVIDUAL, UNKNOWN_GROUP, aircraft_size
from cabinmart.operators.joins import join_aggregate, skew_aware_left_join

LIFETIME_MEASURES = {
    "lifetime_orders": "orders",
    "lifetime_gbv_eur": "gross_booking_value_eur",
    "lifetime_realized_revenue_eur": "realized_revenue_eur",
}

_GROUP_COLUMNS = ("customer_group_id", "customer_group_type", "customer_group_name")
_IDENTITY_COLUMNS = ("customer_id", "customer_name", *_GROUP_COLUMNS)
_CONTACT_COLUMNS = ("email", "phone_number")


def with_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add lifetime order count, booking value and revenue, defaulting to 0 for customers with no orders."""
    lifetime_totals = orders.groupBy("customer_id").agg(
        *order_measures(**LIFETIME_MEASURES)
    )
    return join_aggregate(customers, lifetime_totals, "customer_id").fillna(
        0, list(LIFETIME_MEASURES)
    )


def enriched_customers(
    customers: DataFrame, groups: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich customers with their group, segment and lifetime value. Customers with no matching group are kept."""
    group_lookup = groups.select(*_GROUP_COLUMNS, F.lit(True).alias("group_found"))
    joined = skew_aware_left_join(customers, group_lookup, "customer_group_id")
    segment = (
        F.when(F.col("group_found"), F.col("customer_group_type"))
        .when(F.col("customer_group_id").isNull(), INDIVIDUAL)
        .otherwise(UNKNOWN_GROUP)
    )
    return with_lifetime_value(
        joined.select(
            *_IDENTITY_COLUMNS, *_CONTACT_COLUMNS, segment.alias("customer_segment")
        ),
        orders,
    )


def customer_dimension(enriched: DataFrame) -> DataFrame:
    """Select the stable customer schema for downstream consumers, with the segment after the group columns."""
    return enriched.select(
        *_IDENTITY_COLUMNS, "customer_segment", *_CONTACT_COLUMNS, *LIFETIME_MEASURES
    )


def aircraft_dimension(aeroplanes: DataFrame, aeroplane_models: DataFrame) -> DataFrame:
    """Enrich aircraft with model specifications and a size segment. Aircraft with no matching model are kept."""
    spec_columns = ["max_seats", "max_weight_kg", "max_distance_km", "engine_type"]
    specs = aeroplane_models.select("aircraft_model_key", *spec_columns)
    size = aircraft_size(F.col("max_seats")).alias("aircraft_size_segment")
    return skew_aware_left_join(aeroplanes, specs, "aircraft_model_key").select(
        *aeroplanes.columns, *spec_columns, size
    )


def route_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per origin and destination pair. `route_id` hashes the route name, so it is stable across builds."""
    routes = trips.groupBy("origin_city", "destination_city", "route_name").agg(
        F.count("*").alias("trip_count"),
        F.min("trip_start_date").alias("first_trip_date"),
        F.max("trip_start_date").alias("latest_trip_date"),
    )
    return routes.select(F.md5("route_name").alias("route_id"), "*")


def deduplicate_dimension(dimension: DataFrame, key: str, attribute: str) -> DataFrame:
    """Keep the minimum `attribute` per `key`, for reports where duplicate keys must not fan out orders."""
    return dimension.groupBy(key).agg(F.min(attribute).alias(attribute))

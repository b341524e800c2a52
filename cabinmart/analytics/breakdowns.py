"""Governed metrics by date, route, trip, customer segment, region, price, aircraft and occupancy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.clock import month_of
from cabinmart.functions.measures import (
    MONEY_MEASURES,
    cancellation_rate,
    growth_rate,
    order_measures,
    ratio,
    seats_sold,
    totals,
)
from cabinmart.functions.segments import known_aircraft_size, occupancy_band, price_band
from cabinmart.models.demand import Demand, with_active_customers
from cabinmart.models.dimensions import deduplicate_dimension
from cabinmart.models.facts import dated
from cabinmart.operators.joins import union_all
from cabinmart.operators.periods import previous_month_value

GRAINS = {
    "date": "order_service_date",
    "route": "route_name",
    "trip": "trip_id",
    "order": "order_id",
}


def aggregate_by_grain(demand: Demand, grains: Sequence[str]) -> DataFrame:
    """Aggregate order metrics at each of the requested `GRAINS`, keyed by `grain` and `grain_key`."""
    return union_all(
        demand.summary(GRAINS[grain]).select(
            F.lit(grain).alias("grain"),
            F.col(GRAINS[grain]).cast("string").alias("grain_key"),
            "orders",
            "active_customers",
            "cancelled_orders",
            *MONEY_MEASURES,
            cancellation_rate(),
        )
        for grain in grains
    )


def aggregate_by_customer_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly orders, active and new customers, booking value and growth per customer segment."""
    customer_months = (
        dated(orders)
        .groupBy("customer_id", _service_month("order_service_date"))
        .agg(*order_measures("orders", *MONEY_MEASURES))
    )
    first_month = F.min("service_month").over(Window.partitionBy("customer_id"))
    monthly_totals = (
        customer_months.join(
            deduplicate_dimension(customers, "customer_id", "customer_segment"),
            "customer_id",
            "left",
        )
        .withColumn("is_new", F.col("service_month") == first_month)
        .groupBy("service_month", "customer_segment")
        .agg(
            *totals("orders"),
            F.count("customer_id").alias("active_customers"),
            F.count(F.when(F.col("is_new"), F.col("customer_id"))).alias(
                "new_customers"
            ),
            *totals(*MONEY_MEASURES),
        )
    )
    return monthly_totals.withColumn(
        "gbv_growth", _monthly_growth("gross_booking_value_eur", "customer_segment")
    )


def aggregate_by_region(
    orders: DataFrame, trips: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate monthly demand, booking value and growth per origin region from staged orders and trips."""
    regions = cities.select(F.col("city_name").alias("origin_city"), "region_name")
    demand = Demand.from_staging(
        orders, trips.join(regions, "origin_city", "left")
    ).dated()
    keys = ("service_month", "region_name")
    monthly_totals = (
        demand.totals(*keys, "route_name")
        .groupBy(*keys)
        .agg(
            F.count("route_name").alias("routes_with_orders"),
            *totals("orders", "cancelled_orders", *MONEY_MEASURES),
        )
    )
    return with_active_customers(monthly_totals, demand.visits(*keys), keys).select(
        *keys,
        "orders",
        "active_customers",
        "routes_with_orders",
        *MONEY_MEASURES,
        cancellation_rate(),
        _monthly_growth("orders", "region_name").alias("orders_growth"),
    )


def aggregate_by_price_band(demand: Demand, bounds: Sequence[float]) -> DataFrame:
    """Aggregate monthly demand, booking value, cancellation rate and share of orders per price band."""
    banded_demand = demand.dated().with_order_column(
        "price_band", price_band(F.col("price_eur"), bounds)
    )
    keys = ("service_month", "price_band")
    order_share = _share_of_month("orders").alias("order_share")
    measures = ("orders", "active_customers", *MONEY_MEASURES)
    return banded_demand.summary(*keys).select(
        *keys, *measures, cancellation_rate(), order_share
    )


def aggregate_by_aircraft_type(trips: DataFrame) -> DataFrame:
    """Aggregate monthly supply, demand and booking value per aircraft model from the trip fact table."""
    size_segment = known_aircraft_size(F.col("max_seats")).alias(
        "aircraft_size_segment"
    )
    return _aggregate_monthly_supply(
        trips, "manufacturer", "aircraft_model", size_segment
    )


def aggregate_by_occupancy(trips: DataFrame) -> DataFrame:
    """Aggregate monthly supply, demand, booking value and share of trips per occupancy band."""
    band = occupancy_band(F.col("booked_occupancy_rate")).alias("occupancy_band")
    return _aggregate_monthly_supply(trips, band).withColumn(
        "trip_share", _share_of_month("trips")
    )


def _aggregate_monthly_supply(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        trips.where(F.col("trip_start_date").isNotNull())
        .groupBy(_service_month("trip_start_date"), *keys)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("aircraft_id").alias("active_aircraft"),
            F.sum(seats_sold()).alias("seats_sold"),
            *totals("cancelled_orders", *MONEY_MEASURES),
            F.avg("booked_occupancy_rate").alias("avg_booked_occupancy_rate"),
        )
    )


def _service_month(date_col: str) -> Column:
    return month_of(date_col).alias("service_month")


def _monthly_growth(measure: str, key: str) -> Column:
    return growth_rate(
        F.col(measure), previous_month_value(measure, "service_month", [key])
    )


def _share_of_month(measure: str) -> Column:
    return ratio(measure, F.sum(measure).over(Window.partitionBy("service_month")))

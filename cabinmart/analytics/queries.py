"""Report entry points. Marts are read from `data_dir` if published there, and derived otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.analytics import (
    activity,
    breakdowns,
    customers,
    fleet,
    network,
    places,
    routes,
)
from cabinmart.analytics.cube import build_order_cube
from cabinmart.functions.clock import in_date_range
from cabinmart.models.demand import Demand
from cabinmart.models.star import Star
from cabinmart.runtime import materialize_if_large
from cabinmart.sources.lake import Lake

_SKETCH_TABLE = "daily_customer_sketches"


def active_customers_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact weekly and monthly active customers, using the same definition as the daily metric."""
    return materialize_if_large(
        activity.count_weekly_monthly_active(Star.open(spark, data_dir).demand())
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active customers per date and over the trailing 7 and 30 days, with the stickiness ratio."""
    return activity.count_rolling_active(Star.open(spark, data_dir).demand())


def estimate_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `active_customers_approx` estimates from sketches stored in `data_dir`, without scanning orders."""
    return activity.active_estimates(Lake(spark, data_dir).report(_SKETCH_TABLE).read())


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first active month."""
    return materialize_if_large(
        activity.compute_cohort_retention(Star.open(spark, data_dir).demand())
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lost customers per week."""
    return materialize_if_large(
        activity.compute_weekly_growth_accounting(Star.open(spark, data_dir).demand())
    )


def metrics_by_grain(
    spark: SparkSession,
    data_dir: str,
    *,
    grains: Sequence[str] = ("date", "route", "trip"),
) -> DataFrame:
    """Report the governed order metrics at the requested grains: date, route, trip or order."""
    return materialize_if_large(
        breakdowns.aggregate_by_grain(Star.open(spark, data_dir).demand(), grains)
    )


def growth_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly adoption and growth per customer segment."""
    star = Star.open(spark, data_dir)
    return materialize_if_large(
        breakdowns.aggregate_by_customer_segment(
            star["fct_orders"], star["dim_customer"]
        )
    )


def growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customers, routes, orders, booking value and cancellation rate per origin region."""
    star = Star.open(spark, data_dir)
    return materialize_if_large(
        breakdowns.aggregate_by_region(
            star["stg_orders"], star["stg_trips"], star.inputs["cities"]
        )
    )


def growth_by_price_band(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds_eur: Sequence[int] = (250, 500, 1000, 2500),
) -> DataFrame:
    """Report monthly orders, booking value and cancellation rate per price band. Each bound starts a new band."""
    return materialize_if_large(
        breakdowns.aggregate_by_price_band(
            Star.open(spark, data_dir).demand(), bounds_eur
        )
    )


def growth_by_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly supply, demand and booking value per aircraft model and size segment."""
    return breakdowns.aggregate_by_aircraft_type(
        Star.open(spark, data_dir)["fct_trips"]
    )


def growth_by_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly supply, demand and booking value per occupancy band."""
    return breakdowns.aggregate_by_occupancy(Star.open(spark, data_dir)["fct_trips"])


def growth_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, customers and booking value by month, customer segment, aircraft size and status."""
    star = Star.open(spark, data_dir)
    return materialize_if_large(
        build_order_cube(star["fct_orders"], star["dim_customer"], star["dim_aircraft"])
    )


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of lifetime booking value by customer decile."""
    star = Star.open(spark, data_dir)
    return customers.compute_value_deciles(star["stg_customers"], star["stg_orders"])


def customer_group_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each company's or group's members who have ordered, and their lifetime value."""
    star = Star.open(spark, data_dir)
    return customers.compute_group_adoption(
        star["stg_customers"], star["stg_customer_groups"], star["stg_orders"]
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable entity ID to accounts linked, directly or transitively, by an email address or phone number."""
    return customers.link_accounts(Star.open(spark, data_dir)["stg_customers"])


def top_routes_monthly(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each month's top routes by booking value, with their share and growth."""
    return routes.get_top_routes_by_month(Star.open(spark, data_dir).demand(), top)


def route_price_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance, median flight time and price per kilometre for each route."""
    star = Star.open(spark, data_dir)
    return routes.compute_price_per_km(
        star["stg_trips"], star["stg_orders"], star.inputs["cities"]
    )


def route_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load factor and full and empty trip counts per route for capacity planning."""
    return routes.aggregate_supply_and_demand(Star.open(spark, data_dir)["fct_trips"])


def route_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 seat prices per route."""
    return routes.estimate_price_quantiles(Star.open(spark, data_dir)["fct_orders"])


def route_network_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs for each reachable pair of cities in the lookup table."""
    star = Star.open(spark, data_dir)
    return network.compute_shortest_paths(star["stg_trips"], star.inputs["cities"])


def city_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by PageRank on the route network, weighted by seats sold."""
    star = Star.open(spark, data_dir)
    return network.compute_city_pagerank(
        Demand.from_staging(star["stg_orders"], star["stg_trips"])
    )


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cities lack a lookup entry, time zone or coordinates, and how many trips are affected."""
    star = Star.open(spark, data_dir)
    return places.summarize_city_coverage(star["stg_trips"], star.inputs["cities"])


def trips_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with their local times, UTC times and elapsed duration."""
    star = Star.open(spark, data_dir)
    time_cols = (
        "start_at_local",
        "end_at_local",
        "start_at_utc",
        "end_at_utc",
        "duration_minutes",
    )
    utc_trips = places.with_utc_times(star["stg_trips"], star.inputs["cities"])
    return utc_trips.select("trip_id", "aircraft_id", "route_name", *time_cols)


def aircraft_utilisation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month that each aircraft spends on trips."""
    return fleet.compute_monthly_utilisation(_load_flights(spark, data_dir))


def aircraft_availability_windows(
    spark: SparkSession, data_dir: str, *, min_free_hours: float = 24.0
) -> DataFrame:
    """Find idle periods of at least `min_free_hours` between each aircraft's trips."""
    return fleet.find_availability_windows(
        _load_flights(spark, data_dir), min_free_hours
    )


def aircraft_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips that overlap in time on the same aircraft."""
    return fleet.find_schedule_conflicts(_load_flights(spark, data_dir))


def aircraft_fit_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupancy, booking value and trips exceeding aircraft range per size segment and distance band."""
    star = Star.open(spark, data_dir)
    return fleet.aggregate_by_size_and_distance(
        star["fct_trips"], star["dim_aircraft"], star.inputs["cities"]
    )


def _load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    star = Star.open(spark, data_dir)
    return fleet.build_flight_intervals(star["stg_trips"], star.inputs["cities"])

"""Route performance metrics: booking value, pricing, and seat supply and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.analytics.places import with_distance, with_utc_times
from cabinmart.functions.measures import (
    MONEY_MEASURES,
    growth_rate,
    holds_seat,
    ratio,
    seats_sold,
    totals,
)
from cabinmart.models.demand import Demand
from cabinmart.operators.joins import join_aggregate
from cabinmart.operators.periods import previous_month_value
from cabinmart.operators.running import exact_median
from cabinmart.runtime import materialize

_CITY_PAIR_COLUMNS = ["origin_city", "destination_city"]
_PRICE_QUANTILES = {"p10_price_eur": 0.1, "p50_price_eur": 0.5, "p90_price_eur": 0.9}

# A KLL sketch of this size takes about 24 kB, with a rank error within 0.3 percent at 99 percent confidence.
_SKETCH_SIZE = 1000


def get_top_routes_by_month(demand: Demand, top_n: int) -> DataFrame:
    """Return each month's `top_n` routes by gross booking value, with their share and month-over-month growth."""
    gbv_col = "gross_booking_value_eur"
    keys = ("service_month", "route_name")
    route_months = materialize(
        _drop_null_routes(demand.dated().totals(*keys)).select(
            *keys, "orders", *MONEY_MEASURES
        )
    )
    monthly_totals = route_months.groupBy("service_month").agg(
        F.sum(gbv_col).alias("month_value")
    )

    # Filtering on the rank lets each task emit only its local top N routes per month before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("service_month").orderBy(F.desc(gbv_col), "route_name")
    )
    top_routes = (
        route_months.withColumn(
            "previous_value",
            previous_month_value(gbv_col, "service_month", ["route_name"]),
        )
        .withColumn("route_rank", rank)
        .where(F.col("route_rank") <= top_n)
    )
    return top_routes.join(monthly_totals, "service_month").select(
        "service_month",
        "route_name",
        "route_rank",
        "orders",
        *MONEY_MEASURES,
        ratio(gbv_col, "month_value").alias("gbv_share"),
        growth_rate(F.col(gbv_col), F.col("previous_value")).alias("gbv_growth"),
    )


def compute_price_per_km(
    trips: DataFrame, orders: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute distance, median flight time, average paid seat price and price per kilometre for each city pair."""
    trips = trips.dropna(subset=_CITY_PAIR_COLUMNS)
    trip_sales = (
        filter_paid_seats(orders)
        .groupBy("trip_id")
        .agg(F.count("*").alias("priced_seats"), F.sum("price_eur").alias("paid_eur"))
    )
    route_totals = (
        join_aggregate(trips, trip_sales, "trip_id")
        .groupBy(*_CITY_PAIR_COLUMNS)
        .agg(F.count("*").alias("trips"), *totals("priced_seats", "paid_eur"))
    )
    flights = with_utc_times(trips, cities).where(F.col("duration_minutes") > 0)
    median_durations = exact_median(
        flights, _CITY_PAIR_COLUMNS, "duration_minutes", block_width=600
    )

    mean_price = ratio("paid_eur", "priced_seats")
    return with_distance(
        route_totals.join(median_durations, _CITY_PAIR_COLUMNS, "left"), cities
    ).select(
        *_CITY_PAIR_COLUMNS,
        "distance_km",
        "trips",
        F.col("median").alias("median_duration_minutes"),
        "priced_seats",
        mean_price.alias("avg_price_eur"),
        ratio(mean_price, "distance_km").alias("price_per_km"),
    )


def aggregate_supply_and_demand(trips: DataFrame) -> DataFrame:
    """Aggregate seats offered and sold per route from trip fact rows with a known, positive capacity."""
    occupancy = F.col("booked_occupancy_rate")
    # Pre-aggregate by route and occupancy rate so the median and all totals can be derived from one result.
    occupancy_totals = materialize(
        _drop_null_routes(trips)
        .where(F.col("max_seats") > 0)
        .groupBy("route_name", occupancy)
        .agg(
            F.count("*").alias("trips"),
            F.sum("max_seats").alias("seats_offered"),
            F.sum(seats_sold()).alias("seats_sold"),
            F.count_if(occupancy >= 1).alias("full_trips"),
            F.count_if(occupancy == 0).alias("empty_trips"),
            *totals("gross_booking_value_eur"),
        )
    )
    route_totals = occupancy_totals.groupBy("route_name").agg(
        *totals(*occupancy_totals.columns[2:])
    )
    medians = exact_median(
        occupancy_totals,
        ["route_name"],
        "booked_occupancy_rate",
        block_width=0.125,
        weight=F.col("trips"),
    )
    return route_totals.join(medians, "route_name").select(
        "route_name",
        "trips",
        "seats_offered",
        "seats_sold",
        ratio("seats_sold", "seats_offered").alias("load_factor"),
        F.col("median").alias("median_occupancy"),
        "full_trips",
        "empty_trips",
        ratio("gross_booking_value_eur", "seats_offered").alias("gbv_per_seat_offered"),
    )


def estimate_price_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 seat prices per route, using a mergeable KLL sketch to avoid a sort.

    The sketch stores integer cents, so each estimate is an observed price.
    """
    priced_orders = _drop_null_routes(orders).where(
        holds_seat() & F.col("price_eur").isNotNull()
    )
    sketch = F.kll_sketch_agg_bigint(
        (F.col("price_eur") * 100).cast("bigint"), _SKETCH_SIZE
    )
    route_quantiles = priced_orders.groupBy("route_name").agg(
        F.count("*").alias("priced_orders"),
        F.kll_sketch_get_quantile_bigint(
            sketch, F.lit(list(_PRICE_QUANTILES.values()))
        ).alias("cents"),
    )
    price_cols = (
        (F.col("cents")[index].cast("decimal(18,0)") / 100)
        .cast("decimal(18,2)")
        .alias(name)
        for index, name in enumerate(_PRICE_QUANTILES)
    )
    return route_quantiles.select("route_name", "priced_orders", *price_cols)


def filter_paid_seats(orders: DataFrame) -> DataFrame:
    """Return orders that hold a seat and have a positive price."""
    return orders.where(holds_seat() & (F.col("price_eur") > 0))


def _drop_null_routes(df: DataFrame) -> DataFrame:
    return df.where(F.col("route_name").isNotNull())

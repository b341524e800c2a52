"""Entry points that build and publish one model from the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabinmart.models import staging
from cabinmart.models.star import Star
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.lake import Lake


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers with trimmed names and phone numbers and lowercase email addresses."""
    return _publish_view(staging.STG_CUSTOMERS, spark, data_dir)


def stg_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage companies and other customer groups with trimmed string columns."""
    return _publish_view(staging.STG_CUSTOMER_GROUPS, spark, data_dir)


def stg_aeroplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage aircraft with the join key to their aircraft model."""
    return _publish_view(staging.STG_AEROPLANES, spark, data_dir)


def stg_aeroplane_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage aircraft models with seats, weight and range parsed as integers."""
    return _publish_view(staging.STG_AEROPLANE_MODELS, spark, data_dir)


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage trips with a route name, parsed local timestamps and a service date."""
    return _publish_view(staging.STG_TRIPS, spark, data_dir)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage seat orders with a decimal price and uppercase seat number and status."""
    return _publish_view(staging.STG_ORDERS, spark, data_dir)


def int_trip_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the intermediate table of orders aggregated per trip, which feeds the trip fact table."""
    return _publish_table("int_trip_bookings", spark, data_dir, output_dir)


def int_customers_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the intermediate table of customers with their group and lifetime purchases."""
    return _publish_table("int_customers_enriched", spark, data_dir, output_dir)


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension: profile, group, segment and lifetime value."""
    return _publish_table("dim_customer", spark, data_dir, output_dir)


def dim_aircraft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the aircraft dimension: model capabilities and size segment."""
    return _publish_table("dim_aircraft", spark, data_dir, output_dir)


def dim_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the route dimension: a stable ID, the trip count and the first and latest trip dates."""
    return _publish_table("dim_route", spark, data_dir, output_dir)


def fct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order fact table, partitioned by service date."""
    return _publish_table("fct_orders", spark, data_dir, output_dir)


def fct_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the trip fact table, partitioned by service date."""
    return _publish_table("fct_trips", spark, data_dir, output_dir)


def growth_metrics_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily growth mart: active customers, orders, value, supply, occupancy and cancellations."""
    return _publish_table("growth_metrics_daily", spark, data_dir, output_dir)


def _publish_view(
    model: staging.StagingModel, spark: SparkSession, data_dir: str
) -> DataFrame:
    return model.publish_view(Inputs.open(spark, data_dir)[model.raw_table]).drop(
        "transformed_at"
    )


def _publish_table(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return (
        Lake(spark, output_dir)
        .model(name)
        .replace(Star.from_raw(spark, data_dir)[name])
        .read()
    )

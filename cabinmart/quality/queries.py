"""Entry points that run data quality checks on the models in `data_dir` and return the failures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.models.star import Star
from cabinmart.operators.joins import find_orphans
from cabinmart.quality import failures
from cabinmart.quality.reconciliation import reconcile_layer_totals
from cabinmart.quality.suites import MART_TESTS, STAGING_TESTS, TRIP_TIME_ORDER
from cabinmart.sources.lake import Lake

log = logging.getLogger(__name__)


def raw_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw prices, timestamps and numbers that staging can't parse, so none silently becomes null."""
    return failures.find_unparseable_values(Star.open(spark, data_dir))


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null in a required column."""
    return failures.find_missing_values(Star.open(spark, data_dir))


def unique_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the staging models, with the number of distinct row versions for each."""
    return failures.find_duplicate_keys(Star.open(spark, data_dir))


def accepted_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses and group types that aren't among the accepted values."""
    return failures.find_unaccepted_values(Star.open(spark, data_dir))


def relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that reference a nonexistent customer, trip, aircraft or aircraft model."""
    return failures.find_broken_references(Star.open(spark, data_dir))


def negative_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a negative price, seat count or range."""
    return failures.find_negative_values(Star.open(spark, data_dir))


def ratio_range_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and dates whose occupancy or cancellation rate is outside [0, 1]."""
    return failures.find_out_of_range_ratios(Star.open(spark, data_dir))


def trips_ending_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose local end time precedes their local start time, logging a warning if there are any."""
    trips = TRIP_TIME_ORDER.violations(Star.open(spark, data_dir))
    if not trips.isEmpty():
        log.warning(
            "Some trips end before they start by the local clocks; trips_utc has their true durations."
        )
    return trips


def orders_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an unknown or null customer id."""
    star = Star.open(spark, data_dir)
    return find_orphans(star["stg_orders"], star["stg_customers"], "customer_id")


def overbooked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that sold more seats than their aircraft model has."""
    return Star.open(spark, data_dir)["fct_trips"].where(
        F.col("booked_occupancy_rate") > 1
    )


def double_sold_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seats held by multiple active orders on the same trip."""
    return failures.double_sold_seats(Star.open(spark, data_dir)["stg_orders"])


def reconciliation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's order count, booking value and revenue against staging."""
    return reconcile_layer_totals(Star.open(spark, data_dir))

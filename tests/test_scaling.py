"""Tests for the query plan properties needed to scale to large and skewed data."""

import inspect
import re

import pytest

from cabinmart.analytics import queries as analytics
from cabinmart.cli import JOBS
from cabinmart.models.star import Star
from cabinmart.operators.joins import skew_aware_left_join, filter_by_id_ranges
from cabinmart.quality.queries import orders_missing_customer
from cabinmart.sources.lake import MARTS
from tests.compare import assert_same_rows, collect_by_key, fetch_sql_rows
from tests.market import (
    add_file,
    parse_timestamp,
    make_customer,
    order,
    make_trip,
    write_tables,
)

UNPERSISTED_REPORTS = [
    name
    for name, job in JOBS.items()
    if ".plans." not in job.__module__
    and "output_dir" not in inspect.signature(job).parameters
    if job is not analytics.estimate_active_customers
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(set_sql):
    """Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes."""
    set_sql(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed tables where a third of the rows reference customer 0, trip 0, aircraft 0 or group 0."""
    groups = [
        (group_id, "Company", "Acme", None, parse_timestamp("2025-01-01"))
        for group_id in range(100)
    ]
    aircraft = [
        (aircraft_id, "Avia", "Duo", parse_timestamp("2025-01-01"))
        for aircraft_id in range(100)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"),
        raw_customer_groups=groups,
        raw_aeroplanes=aircraft,
    )
    for part in range(4):
        id_pairs = [(i, i if i % 3 else 0) for i in range(part, 16_000, 4)]
        add_file(data_dir, "raw_orders", [order(i, key, key) for i, key in id_pairs])
        add_file(
            data_dir,
            "raw_trips",
            [make_trip(i, "2025-07-01 08:00:00", aircraft=key) for i, key in id_pairs],
        )
        add_file(
            data_dir,
            "raw_customers",
            [make_customer(i, group=key) for i, key in id_pairs],
        )
    return data_dir


@pytest.mark.parametrize(
    "name", ["fct_orders", "fct_trips", "dim_customer", "orders_missing_customer"]
)
def test_skewed_join_key_is_split_across_tasks(
    spark, skewed_dir, nothing_is_small, plan_of, name
):
    result_df = (
        Star.from_raw(spark, skewed_dir)[name]
        if name in MARTS
        else orders_missing_customer(spark, skewed_dir)
    )

    assert_same_rows(result_df, fetch_sql_rows(name, skewed_dir))
    assert "skew=true" in plan_of(result_df)


@pytest.fixture(scope="module")
def repeated_dir(tmp_path_factory):
    """Write tables where a third of the trips, aircraft and groups share ID 0, which few rows reference."""
    loaded_at = parse_timestamp("2025-01-01")
    orders = [order(1, 1, 0), order(2, 2, 1), order(3, 3, -1)]
    customers = [make_customer(1, group=0), make_customer(2, group=1)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("repeated"), raw_orders=orders, raw_customers=customers
    )
    for part in range(4):
        id_pairs = [(i, i if i % 3 else 0) for i in range(part, 36_000, 4)]
        add_file(
            data_dir,
            "raw_trips",
            [make_trip(key, "2025-07-01 08:00:00", aircraft=i) for i, key in id_pairs],
        )
        add_file(
            data_dir,
            "raw_aeroplanes",
            [(key, "Avia", f"Duo {i}", loaded_at) for i, key in id_pairs],
        )
        add_file(
            data_dir,
            "raw_customer_groups",
            [(key, "Company", str(i), None, loaded_at) for i, key in id_pairs],
        )
    return data_dir


@pytest.mark.parametrize("name", ["fct_orders", "fct_trips", "dim_customer"])
def test_right_side_skewed_join_key_is_split_across_tasks(
    spark, repeated_dir, nothing_is_small, plan_of, name
):
    result_df = Star.from_raw(spark, repeated_dir)[name]

    assert_same_rows(result_df, fetch_sql_rows(name, repeated_dir))
    assert "(skew=true) Inner" in plan_of(result_df)


def test_skew_aware_left_join_preserves_null_unmatched_and_duplicate_rows(
    spark, nothing_is_small
):
    left_df = spark.createDataFrame(
        [("hot", 1), ("hot", 1), ("usual", 2), ("alone", 3), (None, 4)],
        "k string, a int",
    )
    right_df = spark.createDataFrame(
        [("hot", 5), (None, 6), ("unused", 7)] * 3 + [("usual", 8)], "k string, b int"
    )

    assert_same_rows(
        skew_aware_left_join(left_df, right_df, "k", hot_rows=2),
        left_df.join(right_df, "k", "left"),
    )


def test_trip_key_skewed_on_both_sides_avoids_join_explosion(spark, tmp_path):
    copies = 200_000
    trips = [make_trip(1, "2025-07-01 08:00:00")] * copies
    orders = [order(1, 1, 1, "0.01"), order(2, 2, 1, "0")] * copies
    data_dir = write_tables(tmp_path, raw_trips=trips, raw_orders=orders)

    mart_df = Star.from_raw(spark, data_dir)["growth_metrics_daily"]
    grain_metrics_df = analytics.metrics_by_grain(spark, data_dir)

    assert collect_by_key(mart_df, "dau", "orders", "realized_revenue_eur") == {
        2: (2 * copies**2, copies**2 // 100)
    }
    assert set(collect_by_key(grain_metrics_df, "grain", "orders").values()) == {
        2 * copies**2
    }


@pytest.mark.parametrize("name", [*MARTS, *UNPERSISTED_REPORTS])
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, awkward_dir, set_sql, plan_of, name
):
    result_df = (
        Star.from_raw(spark, awkward_dir)[name]
        if name in MARTS
        else JOBS[name](spark, awkward_dir)
    )
    set_sql({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan_of(result_df))


def test_growth_mart_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(Star.from_raw(spark, awkward_dir)["growth_metrics_daily"])

    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas.count("price_eur") == read_schemas.count("customer_id") == 1
    assert not re.search("order_id|seat_no|end_timestamp|ingested_at", read_schemas)


def test_outlier_trip_id_adds_only_itself_to_range_filter(spark):
    trips_df = spark.range(900_000, 901_000).union(spark.range(7, 8)).toDF("trip_id")

    assert (
        filter_by_id_ranges(
            spark.range(10**6).toDF("trip_id"), trips_df, "trip_id"
        ).count()
        == 1001
    )

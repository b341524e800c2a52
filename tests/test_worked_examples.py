"""Check reports on two small datasets against hand-calculated values and explicit column types."""

import hashlib
import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from cabinmart.cli import JOBS
from tests.compare import assert_same_rows
from tests.market import (
    parse_timestamp,
    make_customer,
    model,
    order,
    make_trip,
    write_tables,
)

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
JAN_20, JAN_27, FEB_3, FEB_10, FEB_11 = (
    date(2025, 1, 20) + timedelta(days) for days in (0, 7, 14, 21, 22)
)
LOADED_AT = parse_timestamp("2025-06-01 02:00")

# Great-circle distance between adjacent test cities, which are ten degrees apart on the equator.
TEN_DEGREE_ARC_KM = 6371 * math.pi / 18

TYPE_ALIASES = {
    "n": "bigint",
    "s": "string",
    "x": "double",
    "eur": "decimal(28,2)",
    "time": "timestamp_ntz",
    "b": "boolean",
}


def build_route(origin, destination):
    name = f"{origin} -> {destination}"
    return hashlib.md5(name.encode()).hexdigest(), origin, destination, name


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    order_values = [
        (1, 1, "100", "Finished", "1A"),
        (2, 1, "100", "Finished", " 1a"),
        (2, 1, "130", "Booked", "1B"),
        (1, 2, "210", "Finished", "1A"),
        (3, 2, "50", "Cancelled", "1A"),
        (2, 3, "165", "Booked", "1A"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("sound"),
        cities=[
            ("A", "X", "West", "UTC", 0, 0),
            ("B", "X", "East", "UTC", 0, 10),
            ("C", "X", "East", None, 0, 20),
        ],
        raw_aeroplane_models=[model("Duo", "2", distance="2000"), model("Jet", "50")],
        raw_aeroplanes=[(1, "Avia", "Duo", LOADED_AT), (2, "Avia", "Jet", LOADED_AT)],
        raw_customer_groups=[
            (1, "Company", "Acme", None, LOADED_AT),
            (2, "Organisation", "Choir", None, LOADED_AT),
        ],
        raw_customers=[
            make_customer(1, group=1),
            make_customer(2),
            make_customer(3, group=9),
            make_customer(4, group=1),
        ]
        * 2,
        raw_trips=[
            make_trip(1, f"{JAN_20} 08:00:00", f"{JAN_20} 10:00:00", "AB", aircraft=1),
            make_trip(2, f"{JAN_27} 08:00:00", f"{JAN_27} 12:00:00", "AC", aircraft=1),
            make_trip(3, f"{FEB_10} 08:00:00", f"{FEB_10} 11:00:00", "AB", aircraft=2),
            make_trip(4, f"{FEB_11} 08:00:00", f"{FEB_11} 09:00:00", "BA", aircraft=2),
        ],
        raw_orders=[
            order(i, *values, loaded="2025-02-01")
            for i, values in enumerate(order_values, 1)
        ],
    )


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        raw_customers=[make_customer(1, email=" ", loaded=str(LOADED_AT))],
        raw_trips=[make_trip(1, "TBD", aircraft=7, loaded=str(LOADED_AT))],
        raw_orders=[
            order(1, 1, 1, "-5", "Canceled"),
            order(1, 1, 9, "n/a"),
            order(None, 8, 1, "10"),
        ],
    )


EXPECTED_VALID_DATA_RESULTS = {
    "dim_route": (
        "s s s s n date date",
        (*build_route("A", "B"), 2, JAN_20, FEB_10),
        (*build_route("A", "C"), 1, JAN_27, JAN_27),
        (*build_route("B", "A"), 1, FEB_11, FEB_11),
    ),
    "late_order_profile": (
        "date n n eur int int",
        (JAN, 5, 3, 330, 12, 12),
        (FEB, 1, 0, 0, -9, -9),
    ),
    "overbooked_trips": (
        "n date s s s n s s int n n n n n eur eur x",
        (
            1,
            JAN_20,
            "A",
            "B",
            "A -> B",
            1,
            "Avia",
            "Duo",
            2,
            3,
            2,
            2,
            1,
            0,
            330,
            200,
            1.5,
        ),
    ),
    "ratio_range_failures": (
        "s s s x",
        ("fct_trips", "booked_occupancy_rate", "1", 1.5),
    ),
    "double_sold_seats": ("n s n n n n", (1, "1A", 2, 2, 1, 2)),
    "active_customers_weekly_monthly": (
        "s date n n",
        ("week", JAN_20, 2, 3),
        ("week", JAN_27, 2, 2),
        ("week", FEB_10, 1, 1),
        ("month", JAN, 3, 5),
        ("month", FEB, 1, 1),
    ),
    "rolling_active_customers": (
        "date n n n x",
        (JAN_20, 2, 2, 2, 1.0),
        *((JAN_20 + timedelta(days), 0, 2, 2, 0.0) for days in range(1, 7)),
        (JAN_27, 2, 2, 3, 2 / 3),
        *((JAN_27 + timedelta(days), 0, 2, 3, 0.0) for days in range(1, 7)),
        *((FEB_3 + timedelta(days), 0, 0, 3, 0.0) for days in range(7)),
        (FEB_10, 1, 1, 3, 1 / 3),
    ),
    "cohort_retention_monthly": (
        "date int n n x",
        (JAN, 0, 3, 3, 1.0),
        (JAN, 1, 3, 1, 1 / 3),
    ),
    "weekly_retention": (
        "date n n n n n x",
        (JAN_20, 2, 2, 0, 0, 0, None),
        (JAN_27, 2, 1, 1, 0, 1, 0.5),
        (FEB_3, 0, 0, 0, 0, 2, 0.0),
        (FEB_10, 1, 0, 0, 1, 0, None),
    ),
    "growth_by_customer_segment": (
        "date s n n n eur eur x",
        (JAN, "Company", 2, 1, 1, 310, 310, None),
        (JAN, "Individual", 2, 1, 1, 230, 100, None),
        (JAN, "Unknown group", 1, 1, 1, 0, 0, None),
        (FEB, "Individual", 1, 1, 0, 165, 0, -65 / 230),
    ),
    "growth_by_region": (
        "date s n n n eur eur x x",
        (JAN, "West", 5, 3, 2, 540, 410, 0.2, None),
        (FEB, "West", 1, 1, 1, 165, 0, 0.0, -0.8),
    ),
    "growth_by_aircraft_type": (
        "date s s s n n n n eur eur x",
        (JAN, "Avia", "Duo", "Private jet", 2, 1, 4, 1, 540, 410, 1.0),
        (FEB, "Avia", "Jet", "Regional", 2, 1, 1, 0, 165, 0, 0.01),
    ),
    "growth_by_occupancy": (
        "date s n n n n eur eur x x",
        (JAN, "overbooked", 1, 1, 3, 0, 330, 200, 1.5, 0.5),
        (JAN, "half or more", 1, 1, 1, 1, 210, 210, 0.5, 0.5),
        (FEB, "under half", 1, 1, 1, 0, 165, 0, 0.02, 0.5),
        (FEB, "empty", 1, 1, 0, 0, 0, 0, 0.0, 0.5),
    ),
    "customer_value_deciles": (
        "int n n eur eur eur x",
        (1, 1, 3, 395, 395, 395, 395 / 705),
        (3, 1, 2, 310, 310, 310, 310 / 705),
        (6, 1, 1, 0, 0, 0, 0.0),
        (8, 1, 0, 0, 0, 0, 0.0),
    ),
    "customer_group_adoption": (
        "n s n n n eur eur x",
        (1, "Company", 2, 1, 2, 310, 310, 0.5),
        (2, "Organisation", 0, 0, 0, 0, 0, None),
        (9, "Unknown group", 1, 1, 1, 0, 0, 1.0),
    ),
    "top_routes_monthly": (
        "date s int n eur eur x x",
        (JAN, "A -> B", 1, 3, 330, 200, 330 / 540, None),
        (JAN, "A -> C", 2, 2, 210, 210, 210 / 540, None),
        (FEB, "A -> B", 1, 1, 165, 0, 1.0, -0.5),
    ),
    "route_price_per_km": (
        "s s x n x n x x",
        ("A", "B", TEN_DEGREE_ARC_KM, 2, 150.0, 4, 123.75, 123.75 / TEN_DEGREE_ARC_KM),
        ("A", "C", 2 * TEN_DEGREE_ARC_KM, 1, None, 1, 210.0, 105 / TEN_DEGREE_ARC_KM),
        ("B", "A", TEN_DEGREE_ARC_KM, 1, 60.0, 0, None, None),
    ),
    "route_supply_and_demand": (
        "s n n n x x n n x",
        ("A -> B", 2, 52, 4, 4 / 52, 0.76, 1, 0, 495 / 52),
        ("A -> C", 1, 2, 1, 0.5, 0.5, 0, 0, 105.0),
        ("B -> A", 1, 50, 0, 0.0, 0.0, 0, 1, 0.0),
    ),
    "city_coverage": (
        "s s b b b n n date",
        ("A", "West", True, True, True, 3, 1, FEB_11),
        ("B", "East", True, True, True, 1, 2, FEB_11),
        ("C", "East", True, False, True, 0, 1, JAN_27),
    ),
    "aircraft_fit_by_distance": (
        "s int n n eur x n",
        ("Private jet", 1000, 1, 3, 330, 1.5, 0),
        ("Private jet", 2000, 1, 1, 210, 0.5, 1),
        ("Regional", 1000, 2, 1, 165, 0.01, 0),
    ),
    "fare_distance_model": (
        "s n x x x",
        ("Private jet", 4, 10.0, 100 / TEN_DEGREE_ARC_KM, 1 - 600 / 8100),
        ("Regional", 1, None, None, None),
    ),
}

EXPECTED_DIRTY_DATA_RESULTS = {
    "not_null_failures": (
        "s s s time",
        ("stg_orders", "price_eur", "1", LOADED_AT),
        ("stg_orders", "order_id", None, LOADED_AT),
    ),
    "unique_key_failures": ("s s n n", ("stg_orders", "1", 2, 2)),
    "accepted_value_failures": (
        "s s s n time",
        ("stg_orders", "order_status", "CANCELED", 1, LOADED_AT),
    ),
    "relationship_failures": (
        "s s n s",
        ("stg_orders", "trip_id", 1, "9"),
        ("stg_orders", "customer_id", None, "8"),
        ("stg_trips", "aircraft_id", 1, "7"),
    ),
    "negative_value_failures": (
        "s s s decimal(18,2)",
        ("stg_orders", "price_eur", "1", -5),
    ),
    "raw_type_violations": (
        "s s s n time time",
        ("raw_orders", "price_eur", "n/a", 1, LOADED_AT, LOADED_AT),
        ("raw_trips", "start_timestamp", "TBD", 1, LOADED_AT, LOADED_AT),
    ),
    "referential_integrity_alerts": (
        "date n n n n x",
        (LOADED_AT.date(), 3, 1, 1, 2, 2 / 3),
    ),
}


def assert_result(result, expected_types, *expected_rows):
    assert [dtype for _, dtype in result.dtypes] == [
        TYPE_ALIASES.get(dtype, dtype) for dtype in expected_types.split()
    ]
    assert_same_rows(result, list(expected_rows))


@pytest.mark.parametrize("name", EXPECTED_VALID_DATA_RESULTS)
def test_report_matches_expected_result(spark, sound_dir, name):
    assert_result(JOBS[name](spark, sound_dir), *EXPECTED_VALID_DATA_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_DIRTY_DATA_RESULTS)
def test_quality_check_reports_expected_failures(spark, faulty_dir, name):
    assert_result(JOBS[name](spark, faulty_dir), *EXPECTED_DIRTY_DATA_RESULTS[name])


def test_null_rates(spark, faulty_dir):
    rates_df = JOBS["null_rate_monitor"](spark, faulty_dir)
    load_date = LOADED_AT.date()

    assert rates_df.count() == 5 + 6 + 6
    assert_result(
        rates_df.where("missing_rate > 0"),
        "s s date n n n x",
        ("raw_orders", "order_id", load_date, 3, 1, 0, 1 / 3),
        ("raw_trips", "end_timestamp", load_date, 1, 1, 0, 1.0),
        ("raw_customers", "customer_group_id", load_date, 1, 1, 0, 1.0),
        ("raw_customers", "email", load_date, 1, 0, 1, 1.0),
        ("raw_customers", "phone_number", load_date, 1, 1, 0, 1.0),
    )


def test_growth_cube_aggregates_all_grouping_sets(spark, sound_dir):
    orders = [
        ((JAN, "Company", "Private jet", "FINISHED"), 1, 100, 100),
        ((JAN, "Individual", "Private jet", "FINISHED"), 2, 100, 100),
        ((JAN, "Individual", "Private jet", "BOOKED"), 2, 130, 0),
        ((JAN, "Company", "Private jet", "FINISHED"), 1, 210, 210),
        ((JAN, "Unknown group", "Private jet", "CANCELLED"), 3, 0, 0),
        ((FEB, "Individual", "Regional", "BOOKED"), 2, 165, 0),
    ]
    cells = defaultdict(list)
    for grouping_id in range(16):
        for dimensions, *measures in orders:
            group_values = (
                None if grouping_id & bit else value
                for bit, value in zip((8, 4, 2, 1), dimensions)
            )
            cells[(grouping_id, *group_values)].append(measures)
    columns = {cell: list(zip(*rows)) for cell, rows in cells.items()}
    expected = [
        (*cell, len(ids), len(set(ids)), sum(gbv), sum(revenue))
        for cell, (ids, gbv, revenue) in columns.items()
    ]

    assert (15, None, None, None, None, 6, 3, 705, 410) in expected
    assert_result(
        JOBS["growth_cube"](spark, sound_dir), "int date s s s n n eur eur", *expected
    )

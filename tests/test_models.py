"""Tests for the business rules of the dimensions, facts and growth mart against hand-calculated values."""

from datetime import date
from pathlib import Path

import pytest

from cabinmart.models import queries
from cabinmart.models.demand import Demand
from cabinmart.models.star import Star
from tests.compare import assert_same_rows, collect_by_key, to_sorted_tuples
from tests.market import (
    parse_timestamp,
    make_customer,
    model,
    order,
    make_trip,
    write_tables,
)

LOADED_AT = parse_timestamp("2025-01-01")


def build_fleet(*seat_counts):
    """Build raw tables with one aircraft and one model per seat count, with IDs starting at 1."""
    fleet = list(enumerate(seat_counts, start=1))
    return {
        "raw_aeroplane_models": [
            model(f"M{aircraft_id}", seats) for aircraft_id, seats in fleet
        ],
        "raw_aeroplanes": [
            (aircraft_id, "Avia", f"M{aircraft_id}", LOADED_AT)
            for aircraft_id, _ in fleet
        ],
    }


def test_aircraft_size_segment_boundaries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **build_fleet("0", "20", "21", "100", "101", "220", "221", None)
    )

    segments = collect_by_key(
        queries.dim_aircraft(spark, data_dir), "max_seats", "aircraft_size_segment"
    )

    assert segments == {
        **dict.fromkeys([0, 20], "Private jet"),
        **dict.fromkeys([21, 100], "Regional"),
        **dict.fromkeys([101, 220], "Narrow-body"),
        **dict.fromkeys([221, None], "Wide-body"),
    }


def test_customer_segments_and_lifetime_value(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_customer_groups=[
            (1, "Company", "Acme", None, LOADED_AT),
            (2, None, "Untyped", None, LOADED_AT),
        ],
        raw_customers=[
            make_customer(1),
            make_customer(2, group=99),
            make_customer(3, group=1),
            make_customer(4, group=2),
            make_customer(None),
        ],
        raw_orders=[
            order(1, 1, 1, "100"),
            order(2, 1, 1, "30", "Booked"),
            order(3, 1, 1, "7", "Cancelled"),
            order(4, 2, 1, "n/a"),
            order(5, None, 1, "9"),
        ],
    )

    measures = ("lifetime_orders", "lifetime_gbv_eur", "lifetime_realized_revenue_eur")
    assert collect_by_key(
        queries.dim_customer(spark, data_dir),
        "customer_id",
        "customer_segment",
        *measures,
    ) == {
        1: ("Individual", 3, 130, 100),
        2: ("Unknown group", 1, 0, 0),
        3: ("Company", 0, 0, 0),
        4: (None, 0, 0, 0),
        None: ("Individual", 0, 0, 0),
    }


def test_occupancy_counts_booked_and_finished_orders(spark, tmp_path):
    statuses = ["Booked", "Booked", "Finished", "Cancelled"]
    data_dir = write_tables(
        tmp_path,
        **build_fleet("2", "0"),
        raw_trips=[
            make_trip(1, None),
            make_trip(2, None),
            make_trip(3, None, aircraft=2),
            make_trip(4, None, aircraft=404),
        ],
        raw_orders=[
            order(i, i // 2, 1, status=status) for i, status in enumerate(statuses)
        ],
    )

    trips = collect_by_key(
        queries.fct_trips(spark, data_dir),
        "trip_id",
        "unique_customers",
        "booked_occupancy_rate",
    )

    assert trips == {1: (2, 1.5), 2: (0, 0.0), 3: (0, None), 4: (0, None)}


def test_growth_mart(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **build_fleet("2", "10"),
        raw_trips=[
            make_trip(1, "2025-07-01 08:00:00"),
            make_trip(
                2, "2025-07-01 20:00:00", cities=("London", "Tallinn"), aircraft=2
            ),
            make_trip(3, "2025-07-02 08:00:00"),
            make_trip(4, "TBD"),
        ],
        raw_orders=[
            order(1, 1, 1, "100"),
            order(2, 1, 2, "40", "Booked"),
            order(3, 2, 2, "60", "Cancelled"),
            order(4, None, 2, "5", "Refunded"),
            order(5, 3, 404, "70"),
        ],
    )

    assert_same_rows(
        queries.growth_metrics_daily(spark, data_dir),
        [
            (
                date(2025, 7, 1),
                2,
                4,
                1,
                1,
                1,
                140,
                100,
                2,
                2,
                2,
                (1 / 2 + 1 / 10) / 2,
                0.25,
            ),
            (date(2025, 7, 2), 0, 0, 0, 0, 0, 0, 0, 1, 1, 1, 0.0, 0.0),
            (None, 1, 1, 1, 0, 0, 70, 70, 0, 0, 0, None, 0.0),
            (None, 0, 0, 0, 0, 0, 0, 0, 1, 1, 1, 0.0, 0.0),
        ],
    )


def test_duplicate_trip_id_fans_out_orders(spark, tmp_path, output_dir):
    trips = [
        make_trip(1, "2025-07-01 08:00:00"),
        make_trip(1, "2025-07-02 08:00:00"),
        make_trip(None, "2025-07-03 08:00:00"),
    ]
    data_dir = write_tables(
        tmp_path, raw_trips=trips, raw_orders=[order(1, 1, 1), order(2, 1, None)]
    )

    fact_df = queries.fct_orders(spark, data_dir, output_dir)

    assert to_sorted_tuples(fact_df["order_id", "order_service_date"]) == [
        (1, date(2025, 7, 1)),
        (1, date(2025, 7, 2)),
        (2, None),
    ]
    assert (
        len(
            list(
                Path(output_dir).glob(
                    "marts/fct_orders/_versions/*/order_service_date=*/*.parquet"
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "keys",
    [
        ["order_service_date"],
        ["trip_id"],
        ["service_week", "route_name", "order_status"],
    ],
)
def test_demand_from_staging_matches_demand_from_fact(spark, awkward_dir, keys):
    star = Star.from_raw(spark, awkward_dir)
    from_staging = star.demand()
    from_fact = Demand.from_fact(star["fct_orders"])

    assert from_staging.summary(*keys).dtypes == from_fact.summary(*keys).dtypes
    assert_same_rows(from_staging.summary(*keys), from_fact.summary(*keys))
    assert_same_rows(
        from_staging.dated().summary(*keys), from_fact.dated().summary(*keys)
    )

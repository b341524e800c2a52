"""Tests for incremental refresh of marts and facts: lookback, backfill, repair, catch-up and upserts."""

from dataclasses import replace
from datetime import date

import pytest

from cabinmart.plans import queries
from cabinmart.sources.lake import Lake
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    to_sorted_tuples,
)
from tests.market import add_file, build_dirty_tables, order, make_trip, write_tables

RUN_DATE = date(2025, 7, 31)
TRIP_DATES = TOO_OLD, OLDEST_RECENT, FUTURE = (
    date(2025, 7, 23),
    date(2025, 7, 24),
    date(2025, 8, 5),
)


@pytest.fixture
def data_dir(tmp_path):
    """Write three trips with one order each, plus one order with no matching trip."""
    trips = [
        make_trip(trip_id, f"{day} 08:00:00") for trip_id, day in enumerate(TRIP_DATES)
    ]
    return write_tables(
        tmp_path / "in", raw_trips=trips, raw_orders=[order(i, 1, i) for i in range(4)]
    )


def add_late_orders(data_dir):
    add_file(
        data_dir,
        "raw_orders",
        [order(10 + i, 2, i, loaded="2025-07-31") for i in range(4)],
    )


def get_order_counts_by_date(mart_df):
    return collect_by_key(mart_df, "metric_date", "orders")


@pytest.mark.parametrize("fact", ["fct_orders", "fct_trips"])
def test_daily_upsert_recovers_from_interrupted_run(
    spark, tmp_path, output_dir, stop_before_publishing, fact
):
    upsert = getattr(queries, f"{fact}_upsert")
    second_day = date(2025, 8, 3)
    tables, later_updates = build_dirty_tables(), {}
    for name in ("order_updates", "trip_updates"):
        later_updates[name] = [
            row for row in tables[name] if row[-1].date() >= second_day
        ]
        tables[name] = [row for row in tables[name] if row[-1].date() < second_day]
    # Reassign this order a second time, away from a trip referenced only by its first update.
    later_updates["order_updates"].append(
        (8, *order(4, 4, 100, "310", "Booked", loaded="2025-08-06"))
    )
    data_dir = write_tables(tmp_path / "in", **tables)
    upsert(spark, data_dir, output_dir)
    table = Lake(spark, output_dir).model(fact)
    initial_version = table.current()
    for name, rows in later_updates.items():
        add_file(data_dir, name, rows)

    with stop_before_publishing(fact):
        upsert(spark, data_dir, output_dir)
    merged_df = upsert(spark, data_dir, output_dir)

    assert_matches_sql(merged_df, f"{fact}_upsert", data_dir)
    assert {
        date(2025, 4, day) for day in range(2, 31)
    } <= get_unchanged_partition_dates(table, initial_version)
    folders = table.current().folders
    assert_same_rows(upsert(spark, data_dir, output_dir), merged_df)
    assert table.current().folders == folders


def get_unchanged_partition_dates(table, base_version):
    """Return the service dates whose partitions have not been rewritten since `base_version`."""
    current_version = table.current()
    unchanged_subset = replace(
        current_version,
        folders=[
            folder
            for folder in current_version.folders
            if folder in base_version.folders
        ],
    )
    return {
        day
        for (day,) in to_sorted_tuples(
            table.read(unchanged_subset).select(table.partition_by)
        )
    }

"""Tests for the failure conditions of data quality rules and the outcomes of the quality report."""

from collections import Counter

import pytest

from cabinmart.models.star import Star
from cabinmart.quality import queries
from cabinmart.quality.rules import WARN
from cabinmart.quality.suites import MART_TESTS, STAGING_TESTS
from tests.compare import collect_by_key
from tests.market import add_file, build_valid_tables, order, make_trip, write_tables


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    noon = "2025-07-01 12:00:00"
    data_dir = write_tables(
        tmp_path_factory.mktemp("rules"),
        raw_trips=[
            make_trip(1, noon, "2025-07-01 11:59:59"),
            make_trip(1, noon, noon),
            make_trip(None, noon, None),
        ],
        raw_orders=[
            *[order(1, 1, 404, "-0.01", "Refunded")] * 3,
            *[order(None, 1, None, None, None)] * 2,
            order(2, 1, 1, "0", ""),
            order(3, 1, 1, "1", " booked "),
            order(4, 1, 1, "1.01"),
        ],
    )
    return Star.from_raw(spark, data_dir)


def test_suites_declare_expected_rules():
    rules = (*STAGING_TESTS, *MART_TESTS)

    assert (len(STAGING_TESTS), len(MART_TESTS), len(set(rules))) == (28, 18, 46)
    assert Counter(rule.name for rule in rules) == {
        "not_null": 20,
        "unique": 12,
        "non_negative": 5,
        "relationships": 4,
        "accepted_values": 2,
        "percentage_between_zero_and_one": 2,
        "valid_time_order": 1,
    }
    assert {rule.column for rule in rules if rule.severity == WARN} == {
        "end_at_local",
        "booked_occupancy_rate",
    }


def test_reconciliation_detects_dropped_and_duplicated_orders(spark, clean_dir):
    assert all(
        collect_by_key(
            queries.reconciliation_totals(spark, clean_dir), "model_name", "reconciled"
        ).values()
    )

    add_file(clean_dir, "raw_orders", [order(6, 404, 404, "7")])
    add_file(clean_dir, "raw_trips", build_valid_tables()["raw_trips"][:1])

    assert collect_by_key(
        queries.reconciliation_totals(spark, clean_dir),
        "model_name",
        "orders_gap",
        "gbv_gap_eur",
    ) == {
        "stg_orders": (0, 0),
        "fct_orders": (2, 100),
        "growth_metrics_daily": (2, 100),
        "fct_trips": (1, 93),
        "dim_customer": (-1, -7),
    }

"""Test time zone handling and reports that cannot be expressed in plain SQL."""

import math
from collections import Counter, defaultdict

import pytest

from cabinmart.analytics import queries
from tests import brute_force
from tests.compare import assert_same_rows, collect_by_key, fetch_sql_rows
from tests.market import CITIES, parse_timestamp, order, make_trip, write_tables


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_account_linking_is_transitive_and_ignores_blank_values(spark, awkward_dir):
    entities = collect_by_key(
        queries.linked_customer_accounts(spark, awkward_dir),
        "customer_id",
        "entity_id",
        "entity_size",
    )

    assert entities == {
        1: (1, 3),
        2: (1, 3),
        3: (1, 3),
        4: (4, 1),
        5: (5, 1),
        6: (6, 2),
        7: (6, 2),
    }


def test_linked_accounts_match_brute_force(spark, small_dir):
    customers_by_identifier = defaultdict(set)
    for customer_id, _, _, email, phone in fetch_sql_rows("stg_customers", small_dir):
        for identifier_type, value in (
            ("id", str(customer_id)),
            ("email", email),
            ("phone", phone),
        ):
            if value and customer_id is not None:
                customers_by_identifier[identifier_type, value].add(customer_id)
    components = brute_force.connected_components(customers_by_identifier.values())

    expected = [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]
    assert_same_rows(queries.linked_customer_accounts(spark, small_dir), expected)


def test_hub_scores_match_reference_page_rank(spark, data_dir):
    sold_seats_sql = """
        SELECT origin_city, destination_city FROM result
        WHERE order_status IN ('FINISHED', 'BOOKED') AND origin_city <> destination_city
    """
    edges = fetch_sql_rows("orders_with_trips", data_dir, sold_seats_sql)
    outbound_counts, inbound_counts = (Counter(cities) for cities in zip(*edges))
    scores = brute_force.page_rank(Counter(edges))

    expected = [
        (city, outbound_counts[city], inbound_counts[city], score)
        for city, score in scores.items()
    ]
    assert_same_rows(queries.city_hub_rank(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_price_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    route_prices_sql = """
        SELECT route_name, list(price_eur ORDER BY price_eur) FROM result
        WHERE order_status IN ('FINISHED', 'BOOKED') AND route_name NOTNULL AND price_eur NOTNULL GROUP BY ALL
    """
    prices_by_route = dict(fetch_sql_rows("fct_orders", data_dir, route_prices_sql))

    routes = queries.route_price_quantiles_approx(spark, data_dir).collect()

    assert {row.route_name: row.priced_orders for row in routes} == {
        name: len(prices) for name, prices in prices_by_route.items()
    }
    for name, count, *estimates in routes:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in prices_by_route[name][min_rank - 1 : max_rank]


def test_quantiles_preserve_decimal_precision_for_large_prices(spark, tmp_path):
    prices = ["-9999999999999999.99", "1234567890123456.78", "9999999999999999.99"]
    orders = [
        order(order_id, 1, 1, price) for order_id, price in enumerate(prices * 10)
    ]
    data_dir = write_tables(tmp_path, raw_trips=[make_trip(1, None)], raw_orders=orders)

    (route,) = queries.route_price_quantiles_approx(spark, data_dir).collect()

    assert list(map(str, route[2:])) == prices


def test_dst_gaps_and_overlaps_use_earlier_offset(spark, tmp_path):
    trips = [
        make_trip(
            1, "2025-03-30 01:30:00", "2025-03-30 06:00:00", ("London", "Tallinn")
        ),
        make_trip(
            2, "2025-10-26 01:30:00", "2025-10-26 01:00:00", ("London", "New York")
        ),
        make_trip(
            3, "2025-07-01 12:00:00", "2025-07-01 14:00:00", ("Typo Town", "London")
        ),
        make_trip(
            4, "2025-07-01 12:00:00", "2025-07-01 14:00:00", ("Zoneless", "Atlantis")
        ),
    ]

    utc_trips_df = queries.trips_utc(
        spark, write_tables(tmp_path, raw_trips=trips, cities=CITIES)
    )

    assert collect_by_key(
        utc_trips_df, "trip_id", "start_at_utc", "end_at_utc", "duration_minutes"
    ) == {
        1: (
            parse_timestamp("2025-03-30 01:30"),
            parse_timestamp("2025-03-30 03:00"),
            90.0,
        ),
        2: (
            parse_timestamp("2025-10-26 00:30"),
            parse_timestamp("2025-10-26 05:00"),
            270.0,
        ),
        3: (None, parse_timestamp("2025-07-01 13:00"), None),
        4: (None, None, None),
    }

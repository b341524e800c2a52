"""Staging models clean and cast values without dropping rows or raising on invalid input."""

from datetime import date
from decimal import Decimal

from cabinmart.models import queries
from cabinmart.monitoring.queries import source_freshness
from cabinmart.plans.queries import publish_catalog_views
from cabinmart.sources.schemas import SOURCES
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    to_sorted_tuples,
)
from tests.market import (
    parse_timestamp,
    build_valid_tables,
    make_customer,
    model,
    order,
    make_trip,
    write_tables,
)


def test_prices_are_rounded_to_cents_or_null(spark, tmp_path):
    valid_prices = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +120\t": "120.00",
        ".5": "0.50",
        "0": "0.00",
    }
    invalid_prices = [
        "",
        "n/a",
        "120,50",
        "EUR 120",
        "1e3",
        "1.2.3",
        "NaN",
        "10000000000000000",
        None,
    ]
    prices = [*valid_prices, *invalid_prices]
    data_dir = write_tables(
        tmp_path, raw_orders=[order(i, 1, 1, price) for i, price in enumerate(prices)]
    )

    staged = collect_by_key(
        queries.stg_orders(spark, data_dir), "order_id", "price_eur"
    )

    assert staged == dict(
        enumerate([*map(Decimal, valid_prices.values()), *[None] * len(invalid_prices)])
    )


def test_only_spaces_are_trimmed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            order(1, 1, 1, seat=" 12a ", status=" Finished "),
            order(2, 1, 1, seat="  ", status="\tbooked "),
        ],
        raw_customers=[
            make_customer(1, email=" ÕIE@Example.COM ", phone="", name="\tÕie ")
        ],
    )

    assert collect_by_key(
        queries.stg_orders(spark, data_dir), "order_id", "seat_no", "order_status"
    ) == {
        1: ("12A", "FINISHED"),
        2: ("", "\tBOOKED"),
    }
    assert to_sorted_tuples(queries.stg_customers(spark, data_dir)) == [
        (1, "\tÕie", None, "õie@example.com", "")
    ]


def test_seat_counts_must_be_integers(spark, tmp_path):
    expected_seats = {
        " +19\t": 19,
        "-3": -3,
        "0": 0,
        "19.0": None,
        "9000 kg": None,
        "3000000000": None,
        "": None,
    }
    data_dir = write_tables(
        tmp_path,
        raw_aeroplane_models=[model(f"[{raw}]", raw) for raw in expected_seats],
    )

    staged = collect_by_key(
        queries.stg_aeroplane_models(spark, data_dir), "aircraft_model_key", "max_seats"
    )

    assert staged == {
        f"Avia||[{raw}]": parsed for raw, parsed in expected_seats.items()
    }


def test_local_timestamps_are_parsed_without_timezone_conversion(spark, tmp_path):
    # The first timestamp falls in a DST gap in the test session's time zone.
    start_times = [
        "2025-03-09 02:30:00",
        " 2025-12-31T23:59:59 ",
        "2025-02-30 10:00:00",
        "TBD",
        "2025",
        None,
    ]
    data_dir = write_tables(
        tmp_path, raw_trips=[make_trip(i, start) for i, start in enumerate(start_times)]
    )

    assert collect_by_key(
        queries.stg_trips(spark, data_dir),
        "trip_id",
        "start_at_local",
        "trip_start_date",
    ) == {
        0: (parse_timestamp("2025-03-09 02:30"), date(2025, 3, 9)),
        1: (parse_timestamp("2025-12-31 23:59:59"), date(2025, 12, 31)),
        **dict.fromkeys([2, 3, 4, 5], (None, None)),
    }


def test_route_name_requires_non_null_cities(spark, tmp_path):
    city_pairs = [(" Tallinn ", "London "), (None, "London"), ("", "London")]
    data_dir = write_tables(
        tmp_path,
        raw_trips=[
            make_trip(i, None, cities=pair) for i, pair in enumerate(city_pairs)
        ],
    )

    routes = collect_by_key(queries.stg_trips(spark, data_dir), "trip_id", "route_name")

    assert routes == {0: "Tallinn -> London", 1: None, 2: " -> London"}


def test_view_evaluates_transformed_at_on_each_query(spark, clean_dir):
    staged_df = queries.stg_orders(spark, clean_dir)

    first, second = (
        spark.sql("SELECT max(transformed_at) FROM stg_orders").first()[0]
        for _ in range(2)
    )

    assert spark.table("stg_orders").columns == [*staged_df.columns, "transformed_at"]
    assert first < second


def test_reads_catalog_tables_with_source_system_names(spark, clean_dir, output_dir):
    spark.sql("CREATE SCHEMA delivered")
    for source in SOURCES:
        schema = ", ".join(f"`{field.header}` string" for field in source.expected)
        rows = [
            [None if value is None else str(value) for value in row[:-1]]
            for row in build_valid_tables()[source.table]
        ]
        ingested_at_expr = "TIMESTAMP '2025-07-31 03:00:00Z' AS _ingested_at"
        source_df = spark.createDataFrame(rows, schema).selectExpr(
            "*", ingested_at_expr
        )
        source_df.coalesce(1).write.saveAsTable(f"delivered.`{source.name}`")

    for build_model in (queries.dim_customer, queries.growth_metrics_daily):
        assert_same_rows(
            build_model(spark, "catalog:delivered"), build_model(spark, clean_dir)
        )
    assert set(
        collect_by_key(
            source_freshness(spark, "catalog:delivered"), "table_name", "age_hours"
        ).values()
    ) == {21.0}
    publish_catalog_views(
        spark, "catalog:delivered", output_dir, schema_prefix="cleaned"
    )
    assert_matches_sql(
        spark.table("cleaned_staging.stg_trips").drop("transformed_at"),
        "stg_trips",
        clean_dir,
    )

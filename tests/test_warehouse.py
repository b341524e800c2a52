"""Tests for full builds, the release gate, SQL views, trial builds on sampled data, and clustering."""

import json
import random
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cabinmart.analytics.queries import metrics_by_grain
from cabinmart.models.queries import fct_orders
from cabinmart.models.star import Star
from cabinmart.plans import queries
from cabinmart.plans.clustering import CLUSTER_COLUMNS
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.lake import Lake
from cabinmart.sources.schemas import RAW_TABLES
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    to_sorted_tuples,
    fetch_sql_rows,
)
from tests.market import (
    add_file,
    parse_timestamp,
    build_dirty_tables,
    order,
    make_trip,
    write_tables,
)


def get_order_counts(lake):
    """Return the total order count from each of three published marts."""
    count_exprs = {
        "fct_orders": "count(*)",
        "dim_customer": "sum(lifetime_orders)",
        "growth_metrics_daily": "sum(orders)",
    }
    return {
        name: lake.model(name).read().selectExpr(expr).first()[0]
        for name, expr in count_exprs.items()
    }


def test_reports_use_published_marts(spark, clean_dir):
    fct_orders(spark, clean_dir, clean_dir)
    expected = fetch_sql_rows("metrics_by_grain", clean_dir)

    add_file(clean_dir, "raw_orders", [order(6, 1, 1)])

    assert_same_rows(metrics_by_grain(spark, clean_dir), expected)


def test_diff_builds_compares_trial_with_published_build(spark, clean_dir, tmp_path):
    published_dir = str(tmp_path / "published")
    trial_dir = str(tmp_path / "trial")
    fct_orders(spark, clean_dir, published_dir)
    changed_data_dir = write_tables(
        tmp_path / "changed",
        raw_trips=[make_trip(1, "2025-07-10 08:00:00")],
        raw_orders=[
            order(1, 1, 1, "100"),
            order(2, 2, 1, "55", "Cancelled", "2B"),
            order(9, 1, 1, "1"),
        ],
    )
    fct_orders(spark, changed_data_dir, trial_dir)

    diff_df = queries.diff_builds(
        spark,
        published_dir,
        trial_dir,
        model="fct_orders",
        keys=["order_id"],
        measures=["price_eur"],
    )

    assert collect_by_key(
        diff_df, "order_id", "change_type", "changed_columns", "price_eur_change"
    ) == {
        2: ("changed", "price_eur,seat_no", 5),
        **dict.fromkeys([3, 4, 5], ("removed", None, -10)),
        9: ("added", None, 1),
    }
    assert to_sorted_tuples(
        Lake(spark, trial_dir).report("fct_orders_diff_summary").read()
    ) == [
        ("added keys", None, None, 1),
        ("changed keys", None, None, 1),
        ("price_eur", 180, 156, -24),
        ("removed keys", None, None, 3),
        ("rows", 5, 3, -2),
    ]


def test_sample_includes_complete_trips_and_referenced_rows(
    spark, small_dir, output_dir
):
    summary_df = queries.sampled_test_dataset(spark, small_dir, output_dir, share=0.25)

    folders = (small_dir, output_dir)
    source, sample = (
        {
            name: to_sorted_tuples(Inputs.open(spark, folder)[name])
            for name in RAW_TABLES
        }
        for folder in folders
    )

    def get_distinct_ids(tables, name, column_index):
        return {row[column_index] for row in tables[name]} - {None}

    def filter_source(name, column_index, ids):
        return [row for row in source[name] if row[column_index] in ids]

    sampled_trip_ids = get_distinct_ids(sample, "raw_trips", 0)
    trip_count = len(get_distinct_ids(source, "raw_trips", 0))
    assert abs(len(sampled_trip_ids) - trip_count / 4) < 1.5 * trip_count**0.5
    assert sample == {
        "raw_trips": filter_source("raw_trips", 0, sampled_trip_ids),
        "raw_orders": filter_source("raw_orders", 2, sampled_trip_ids),
        "raw_customers": filter_source(
            "raw_customers", 0, get_distinct_ids(sample, "raw_orders", 1)
        ),
        "raw_customer_groups": filter_source(
            "raw_customer_groups", 0, get_distinct_ids(sample, "raw_customers", 2)
        ),
        "raw_aeroplanes": filter_source(
            "raw_aeroplanes", 0, get_distinct_ids(sample, "raw_trips", 3)
        ),
        "raw_aeroplane_models": source["raw_aeroplane_models"],
    }
    counts_df = summary_df.groupBy("table_name").sum("row_count", "sampled_rows")
    assert to_sorted_tuples(counts_df) == sorted(
        (name, len(source[name]), len(sample[name]))
        for name in RAW_TABLES
        if name != "raw_aeroplane_models"
    )
    expected_trips = [
        row
        for row in fetch_sql_rows("fct_trips", small_dir)
        if row[0] in sampled_trip_ids
    ]
    assert_same_rows(Star.from_raw(spark, output_dir)["fct_trips"], expected_trips)


def test_sampling_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in build_dirty_tables().items()}
    )

    assert_same_rows(
        *(
            queries.sampled_test_dataset(spark, folder, share=0.5)
            for folder in (awkward_dir, reversed_dir)
        )
    )


def test_sampling_does_not_overwrite_real_raw_tables(spark, clean_dir, output_dir):
    Lake(spark, output_dir).table("raw", "raw_orders").replace(
        Inputs.open(spark, clean_dir)["raw_orders"]
    )

    with pytest.raises(FileExistsError):
        queries.sampled_test_dataset(spark, clean_dir, output_dir)


def test_clustering_preserves_rows_and_improves_data_skipping(
    spark, tmp_path, output_dir
):
    rng = random.Random(2)
    trips = [
        make_trip(
            i, "2025-07-01 08:00:00", None, (f"City {rng.randrange(40)}", "Hub"), i % 37
        )
        for i in range(1500)
    ]
    orders = [order(i, rng.randrange(900), rng.randrange(1500)) for i in range(9000)]
    data_dir = write_tables(
        tmp_path / "in",
        raw_trips=trips,
        raw_orders=[*orders, *[order(None, None, None)] * 3],
    )
    lake = Lake(spark, output_dir)
    star = Star.from_raw(spark, data_dir)
    for name in CLUSTER_COLUMNS:
        lake.model(name).publish(
            lake.model(name).draft(star[name].repartition(80), arranged=True)
        )

    report_df = queries.cluster_fact_tables(
        spark, data_dir, output_dir, file_bytes=7000
    )

    for name in CLUSTER_COLUMNS:
        assert_matches_sql(lake.model(name).read(), name, data_dir)
    for row in report_df.collect():
        clustered_df = lake.model(row.table_name).read()
        footers = [
            pq.read_metadata(urlparse(file).path) for file in clustered_df.inputFiles()
        ]
        column_index = footers[0].schema.names.index(row.column_name)
        column_stats = [
            footer.row_group(0).column(column_index).statistics for footer in footers
        ]
        values = [
            value
            for (value,) in clustered_df.select(row.column_name)
            .dropna()
            .distinct()
            .collect()
        ]
        files_scanned = sum(
            stats.has_min_max and stats.min <= value <= stats.max
            for stats in column_stats
            for value in values
        )
        assert files_scanned / len(column_stats) / len(values) == pytest.approx(
            row.share_in_range_after, abs=0.05
        )
        assert row.share_in_range_after < 0.5 < row.share_in_range_before
        assert len(footers) == row.files_after < row.files_before


def test_small_date_partitions_have_one_file_and_support_data_skipping(
    spark, tmp_path, output_dir
):
    trips = [make_trip(day, f"2025-07-{day} 08:00:00") for day in range(10, 30)]
    orders = [order(i, i, 10 + i % 20) for i in range(2000)]
    data_dir = write_tables(tmp_path / "in", raw_trips=trips, raw_orders=orders)

    report_df = queries.cluster_fact_tables(spark, data_dir, output_dir)

    assert {row.files_after for row in report_df.collect()} == {20}
    lookup_df = (
        Lake(spark, output_dir).model("fct_orders").read().where("customer_id = 1000")
    )
    assert len(lookup_df.collect()) == 1
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200


def test_clustering_handles_empty_fact_tables(spark, empty_dir):
    assert {
        row.rows_after
        for row in queries.cluster_fact_tables(spark, empty_dir).collect()
    } == {0}

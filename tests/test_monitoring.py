"""Tests for the alert thresholds of each monitor."""

from datetime import date, timedelta

import pytest

from cabinmart.monitoring import metrics, queries
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    to_sorted_tuples,
    fetch_sql_rows,
)
from tests.market import parse_timestamp, order, make_trip, write_tables


@pytest.mark.parametrize(
    ("checked_at", "status"),
    [
        ("2025-05-31 00:00", "pass"),
        ("2025-06-02 00:00", "pass"),
        ("2025-06-02 03:00+03:00", "pass"),
        ("2025-06-02 00:00:00.000001", "warn"),
        ("2025-06-03 00:00", "warn"),
        ("2025-06-03 00:00:01", "error"),
    ],
)
def test_freshness_thresholds(spark, tmp_path, checked_at, status):
    data_dir = write_tables(tmp_path, raw_orders=[order(1, 1, 1, loaded="2025-06-01")])

    statuses = collect_by_key(
        queries.source_freshness(
            spark, data_dir, checked_at=parse_timestamp(checked_at)
        ),
        "table_name",
        "status",
    )

    assert statuses.pop("raw_orders") == status
    assert list(statuses.values()) == ["error"] * 5


def test_volume_drop_alerts_above_thirty_percent_including_missing_days(
    spark, tmp_path
):
    orders_by_day = {1: 10, 2: 7, 3: 4, 6: 1}
    data_dir = write_tables(
        tmp_path,
        raw_trips=[make_trip(day, f"2025-07-0{day} 08:00:00") for day in orders_by_day],
        raw_orders=[
            order(None, 1, day)
            for day, count in orders_by_day.items()
            for _ in range(count)
        ],
    )

    alerts_df = queries.order_volume_drop_alerts(spark, data_dir)

    assert_same_rows(
        alerts_df, [(date(2025, 7, 3), 4, 7, 3 / 7), (date(2025, 7, 4), 0, 4, 1.0)]
    )


def test_cancellation_rate_alerts_only_above_twenty_percent(spark, tmp_path):
    non_cancelled_orders = [*[order(None, 1, 1)] * 4, *[order(None, 1, 404)] * 3]
    cancelled_orders = [
        order(None, 1, trip_id, status="Cancelled") for trip_id in (1, 404)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_trips=[make_trip(1, None)],
        raw_orders=non_cancelled_orders + cancelled_orders,
    )

    assert to_sorted_tuples(queries.high_cancellation_routes(spark, data_dir)) == [
        (None, 4, 1, 0.25)
    ]


def test_any_deviation_from_zero_variance_baseline_is_an_anomaly(spark):
    rates = [0.9, *[0.1] * 30, 0.1000001]
    rows = [
        (date(2025, 1, 1) + timedelta(2 * i), 500.0, rate)
        for i, rate in enumerate(rates)
    ]
    growth_df = spark.createDataFrame(
        rows, ["metric_date", "realized_revenue_eur", "cancellation_rate"]
    )

    assert to_sorted_tuples(metrics.detect_anomalies(growth_df)) == [
        (rows[-1][0], "cancellation_rate", 0.1000001, 0.1, 0.0, "high")
    ]


def test_alert_feed_retains_history_without_duplicates(spark, awkward_dir, output_dir):
    queries.daily_alert_feed(spark, awkward_dir, output_dir)

    feed_df = queries.daily_alert_feed(
        spark, awkward_dir, output_dir, checked_at=parse_timestamp("2025-09-01")
    )

    assert_same_rows(
        feed_df.where("alert_date <> '2025-09-01'"),
        fetch_sql_rows("daily_alert_feed", awkward_dir),
    )
    assert (
        to_sorted_tuples(feed_df.where("alert_date = '2025-09-01'").select("area"))
        == [("freshness",)] * 6
    )

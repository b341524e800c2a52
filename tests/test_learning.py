"""Tests for the machine learning models, evaluated on holdout data."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cabinmart.learning import queries
from cabinmart.learning.store import load_model
from cabinmart.sources.lake import Lake
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    to_sorted_tuples,
    fetch_sql_rows,
)
from tests.market import build_dirty_tables, order, make_trip, write_tables


def to_pandas(df):
    return pd.DataFrame(to_sorted_tuples(df), columns=df.columns)


def test_cancellation_risk_auc_and_calibration_on_holdout_orders(
    spark, medium_dir, output_dir
):
    scores_pdf = to_pandas(
        queries.cancellation_risk_model(spark, medium_dir, output_dir)
    )

    has_final_status = scores_pdf.order_status.isin(["FINISHED", "CANCELLED"])
    holdout_pdf = scores_pdf[
        has_final_status & (scores_pdf.order_service_date < date(2025, 7, 31))
    ]
    is_cancelled = holdout_pdf.order_status == "CANCELLED"
    ranks = holdout_pdf.cancel_probability.rank()
    area_under_roc = (ranks[is_cancelled].mean() - (is_cancelled.sum() + 1) / 2) / (
        ~is_cancelled
    ).sum()
    assert area_under_roc >= 0.60
    assert holdout_pdf.cancel_probability.mean() == pytest.approx(
        is_cancelled.mean(), abs=0.03
    )
    report = Lake(spark, output_dir).report("cancellation_risk_quality").read().first()
    assert (report.orders, report.area_under_roc) == (
        len(holdout_pdf),
        pytest.approx(area_under_roc, abs=0.002),
    )


def test_all_orders_after_cutoff_are_scored_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    holdout_sql = "SELECT order_id, trip_id, order_service_date AS day, order_status FROM result WHERE day >= '2025-06-01'"
    holdout_rows = fetch_sql_rows("fct_orders", awkward_dir, holdout_sql)
    holdout_trip_ids = {row[1] for row in holdout_rows}
    tables = build_dirty_tables()
    tables["raw_orders"] = [
        (*row[:5], "Cancelled", row[6]) if row[2] in holdout_trip_ids else row
        for row in tables["raw_orders"]
    ]

    scores_df = queries.cancellation_risk_model(spark, awkward_dir)
    relabelled_scores_df = queries.cancellation_risk_model(
        spark, write_tables(tmp_path, **tables)
    )

    assert_same_rows(scores_df.drop("cancel_probability"), holdout_rows)
    assert all(0 <= row.cancel_probability <= 1 for row in scores_df.collect())
    assert_same_rows(
        scores_df.drop("order_status"), relabelled_scores_df.drop("order_status")
    )


def test_forecast_beats_naive_last_week_baseline(spark, medium_dir, output_dir):
    seats_sold_sql = """
        SELECT route_name, date_trunc('week', order_service_date)::DATE AS week FROM result
        WHERE order_status IN ('FINISHED', 'BOOKED') AND route_name NOTNULL AND week NOTNULL
    """
    seat_counts = Counter(fetch_sql_rows("fct_orders", medium_dir, seats_sold_sql))
    first_week = date(2025, 6, 30)
    routes = {route for route, week in seat_counts if week < first_week}
    weeks = [first_week + timedelta(weeks=offset) for offset in range(4)]

    forecast_df = queries.route_demand_forecast(spark, medium_dir, output_dir)

    expected = [
        (route, week, seat_counts[route, week]) for route in routes for week in weeks
    ]
    assert_same_rows(forecast_df.drop("forecast_seats"), expected)
    forecast_pdf = to_pandas(forecast_df)
    baseline = forecast_pdf.route_name.map(
        lambda route: seat_counts[route, first_week - timedelta(weeks=1)]
    )
    rmses = [
        np.sqrt(((predicted - forecast_pdf.actual_seats) ** 2).mean())
        for predicted in (forecast_pdf.forecast_seats, baseline)
    ]
    assert (forecast_pdf.forecast_seats >= 0).all()
    assert rmses[0] < rmses[1]
    assert (
        0.5 <= forecast_pdf.forecast_seats.sum() / forecast_pdf.actual_seats.sum() <= 2
    )
    assert Lake(spark, output_dir).report("route_demand_accuracy").read().first()[
        :2
    ] == pytest.approx(rmses)


def test_constant_demand_forecast_ignores_future_actuals(spark, tmp_path):
    seats_by_week = {**dict.fromkeys(range(-8, 0), 3), 0: 50}
    data_dir = write_tables(
        tmp_path,
        raw_trips=[
            make_trip(week, f"{date(2025, 7, 6) + timedelta(weeks=week)} 08:00:00")
            for week in seats_by_week
        ],
        raw_orders=[
            order(None, 1, week)
            for week, seats in seats_by_week.items()
            for _ in range(seats)
        ],
    )

    forecast_df = queries.route_demand_forecast(spark, data_dir, weeks=2)

    assert_same_rows(
        forecast_df["actual_seats", "forecast_seats"], [(50, 3.0), (0, 3.0)]
    )


def test_clusters_explain_most_customer_feature_variance(spark, medium_dir, output_dir):
    clusters_df = queries.customer_behaviour_clusters(spark, medium_dir, output_dir)

    customers_pdf = to_pandas(clusters_df).astype(float)
    features = customers_pdf[["cancellation_rate", "recency_days"]].assign(
        frequency=np.log1p(customers_pdf.orders),
        value=np.log1p(customers_pdf.gbv_eur.clip(lower=0)),
    )
    scaled_features = (features - features.mean()) / features.std()
    residuals = scaled_features - scaled_features.groupby(
        customers_pdf.cluster_id
    ).transform("mean")
    assert set(customers_pdf.cluster_id) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (scaled_features**2).sum().sum()
    saved_model = load_model(Lake(spark, output_dir), "customer_behaviour")
    assert_same_rows(
        saved_model.transform(clusters_df.drop("cluster_id")).select(
            clusters_df.columns
        ),
        clusters_df,
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "clean_dir"])
def test_customer_features_match_reference_sql_on_small_datasets(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)

    clusters_df = queries.customer_behaviour_clusters(spark, data_dir)

    assert_same_rows(
        clusters_df.drop("cluster_id"), fetch_sql_rows("customer_traits", data_dir)
    )
    assert set(
        collect_by_key(clusters_df, "customer_id", "cluster_id").values()
    ) <= set(range(5))


def test_identical_customers_form_one_cluster(spark, tmp_path):
    orders = [order(i, i, 1) for i in range(8)]
    data_dir = write_tables(
        tmp_path, raw_trips=[make_trip(1, "2025-07-01 08:00:00")], raw_orders=orders
    )

    assert (
        to_sorted_tuples(
            queries.customer_behaviour_clusters(spark, data_dir).select("cluster_id")
        )
        == [(0,)] * 8
    )


def test_anomaly_detection_accounts_for_trend_and_weekly_seasonality(spark, tmp_path):
    rng, monday = random.Random(7), date(2025, 1, 6)
    seats_by_day = {
        day: 10 + day // 7 + (40 if day % 7 == 4 else 0) + rng.randrange(3)
        for day in range(84)
    }
    # Inject anomalies: a typical Friday volume on a Tuesday, and vice versa.
    seats_by_day[36], seats_by_day[60] = seats_by_day[39], seats_by_day[57]
    del seats_by_day[46]
    rare_route_trip = make_trip(
        99, "2025-02-01 08:00:00", cities=("London", "New York")
    )
    data_dir = write_tables(
        tmp_path,
        raw_trips=[
            rare_route_trip,
            *(
                make_trip(day, f"{monday + timedelta(day)} 08:00:00")
                for day in seats_by_day
            ),
        ],
        raw_orders=[
            order(None, 1, day)
            for day, count in {**seats_by_day, 99: 300}.items()
            for _ in range(count)
        ],
    )

    scores_df = queries.seasonal_anomaly_model(spark, data_dir)

    assert to_sorted_tuples(
        scores_df.where("is_unusual")["metric_date", "metric_name"]
    ) == [
        (monday + timedelta(day), metric)
        for day in (36, 46, 60)
        for metric in ("realized_revenue_eur", "seats_sold")
    ]
    assert scores_df.where("anomaly_score IS NULL OR is_unusual IS NULL").isEmpty()


def test_sold_seats_are_counted_once_and_open_days_have_null_anomaly_flag(
    spark, tmp_path, small_dir
):
    for table in ("raw_orders", "raw_trips"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    seats_sold_sql = """
        SELECT route_name, order_service_date, count(*) FROM result
        WHERE order_status IN ('FINISHED', 'BOOKED') AND route_name NOTNULL AND order_service_date NOTNULL GROUP BY ALL
    """

    scores_df = queries.seasonal_anomaly_model(spark, str(tmp_path))

    seats_df = scores_df.where("metric_name = 'seats_sold' AND observed > 0").select(
        "route_name", "metric_date", "observed"
    )
    assert to_sorted_tuples(seats_df) == to_sorted_tuples(
        fetch_sql_rows("fct_orders", small_dir, seats_sold_sql)
    )
    flags_df = scores_df.selectExpr(
        "is_open", "is_unusual IS NULL", "anomaly_score IS NULL"
    ).distinct()
    assert to_sorted_tuples(flags_df) == [(False, False, False), (True, True, False)]


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_risk_model",
        "route_demand_forecast",
        "customer_behaviour_clusters",
        "seasonal_anomaly_model",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()

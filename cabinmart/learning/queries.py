"""Entry points that fit a model, save the model and its reports to `output_dir`, and return the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.learning import behaviour, cancellations, demand, seasonality
from cabinmart.learning.fares import fit_fare_regressions
from cabinmart.learning.store import load_model, save_model
from cabinmart.models.star import Star
from cabinmart.runtime import materialize
from cabinmart.schedule import (
    CANCELLATION_SCORING_START,
    CLOSING_DATE,
    FIRST_FORECAST_WEEK,
)
from cabinmart.sources.lake import Lake


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    score_from: date = CANCELLATION_SCORING_START,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Train a cancellation risk model on service dates before `score_from`, and score orders from that date on.

    Evaluation uses only scored orders with a service date before `run_date`, because later orders have
    a known outcome only if they were cancelled.
    """
    star = Star.open(spark, data_dir)
    lake = Lake(spark, output_dir)
    orders = cancellations.with_features(
        star["fct_orders"], star["dim_customer"], star["dim_aircraft"]
    )
    service_date = F.col("order_service_date")
    save_model(
        lake,
        "cancellation_risk",
        cancellations.train(orders.where(service_date < score_from)),
    )

    scored_orders = cancellations.score(
        load_model(lake, "cancellation_risk"), orders.where(service_date >= score_from)
    )
    columns = (
        "order_id",
        "trip_id",
        "order_service_date",
        "order_status",
        "cancel_probability",
    )
    scores = lake.save_report("cancellation_risk", scored_orders.select(*columns))
    lake.save_report(
        "cancellation_risk_quality",
        cancellations.evaluate(scores.where(service_date < run_date)),
    )
    return scores


def route_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 4,
) -> DataFrame:
    """Forecast each route's weekly seats sold, and report accuracy against a naive last-week baseline."""
    lake = Lake(spark, output_dir)
    weekly_seats = materialize(
        demand.aggregate_weekly_seats(Star.open(spark, data_dir).demand())
    )
    forecasts = lake.save_report(
        "route_demand_forecast", demand.forecast(weekly_seats, first_week, weeks)
    )
    lake.save_report(
        "route_demand_accuracy",
        demand.evaluate_forecast(forecasts, weekly_seats, first_week),
    )
    return forecasts


def fare_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare and a price per kilometre for each aircraft size segment."""
    star = Star.open(spark, data_dir)
    return fit_fare_regressions(
        star["stg_orders"],
        star["stg_trips"],
        star["dim_aircraft"],
        star.inputs["cities"],
    )


def customer_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Cluster customers into behavioural segments by frequency, value, cancellation rate and recency."""
    customer_features = behaviour.customer_traits(
        Star.open(spark, data_dir)["fct_orders"]
    )
    if customer_features.isEmpty():
        return customer_features.withColumn("cluster_id", F.lit(None).cast("int"))
    lake = Lake(spark, output_dir)
    model = behaviour.train(customer_features, clusters, starts)
    save_model(lake, "customer_behaviour", model)
    assignments = model.transform(customer_features).select(
        *customer_features.columns, "cluster_id"
    )
    lake.save_report("customer_behaviour", behaviour.summarize_clusters(assignments))
    return assignments


def seasonal_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    deviations: float = 4.0,
) -> DataFrame:
    """Fit trend and weekly seasonality to each route's seats, revenue and cancellations, and flag anomalous days.

    Days on or after `run_date` (default: the latest order ingestion date) are marked open and excluded from training.
    """
    star = Star.open(spark, data_dir)
    run_date = (
        run_date
        or star.inputs["raw_orders"].agg(F.max("ingested_at").cast("date")).first()[0]
    )
    daily_metrics = materialize(
        seasonality.build_daily_route_metrics(
            star.demand(), F.lit(run_date).cast("date")
        )
    )
    model = (
        Lake(spark, output_dir)
        .table("learned", "route_seasonality")
        .replace(seasonality.fit(daily_metrics))
    )
    return seasonality.score_anomalies(daily_metrics, model.read(), deviations)

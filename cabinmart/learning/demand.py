"""Top-down forecasting of weekly seats sold per route.

Most routes are too sparse to forecast individually. The network level is estimated from recent weeks and
allocated to routes by their share over a longer history. Both estimates are exponentially weighted means.
The half-life for route shares is selected by backtesting on the most recent observed weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import zero_if_null, ratio
from cabinmart.models.demand import Demand

# Half-lives in weeks: a fixed value for the network level, and candidate values for the route shares.
_LEVEL_HALF_LIFE = 2
_SHARE_HALF_LIVES = (1, 2, 4, 8, 16, 32)


def aggregate_weekly_seats(demand: Demand) -> DataFrame:
    """Aggregate `seats_sold` by route and week, excluding weeks without sales."""
    weekly_totals = demand.dated().totals("route_name", "service_week")
    weekly_seats = weekly_totals.where(
        F.col("route_name").isNotNull() & (F.col("seats_sold") > 0)
    )
    return weekly_seats.select(
        "route_name", F.col("service_week").alias("week_start"), "seats_sold"
    )


def forecast(weekly_seats: DataFrame, first_week: date, horizon: int) -> DataFrame:
    """Return `forecast_seats` and `actual_seats` for routes with prior sales, fitted on weeks before `first_week`."""
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} isn't a Monday")
    backtest = _forecast_by_half_life(
        weekly_seats, first_week - timedelta(weeks=horizon), horizon, _SHARE_HALF_LIVES
    )
    errors = backtest.groupBy("half_life").agg(
        _root_mean_squared_error("forecast_seats").alias("error")
    )
    (best_half_life,) = errors.agg(
        F.min_by("half_life", F.struct(F.round("error", 9), "half_life"))
    ).first()
    return _forecast_by_half_life(
        weekly_seats, first_week, horizon, [best_half_life or _SHARE_HALF_LIVES[-1]]
    ).drop("half_life")


def evaluate_forecast(
    forecasts: DataFrame, weekly_seats: DataFrame, first_week: date
) -> DataFrame:
    """Return one row with the forecast RMSE, a naive last-week baseline RMSE, and forecast and actual totals."""
    baseline = weekly_seats.where(
        F.col("week_start") == first_week - timedelta(weeks=1)
    ).select("route_name", "seats_sold")
    return forecasts.join(baseline, "route_name", "left").agg(
        _root_mean_squared_error("forecast_seats").alias("forecast_rmse"),
        _root_mean_squared_error("seats_sold").alias("last_week_rmse"),
        F.sum("forecast_seats").alias("forecast_seats"),
        F.sum("actual_seats").alias("actual_seats"),
    )


def _forecast_by_half_life(
    weekly_seats: DataFrame, first_week: date, horizon: int, half_lives: Sequence[int]
) -> DataFrame:
    age_weeks = F.datediff(F.lit(first_week), "week_start") / 7 - 1
    history = weekly_seats.where(age_weeks >= 0)
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE)
    # Weeks without sales have no rows but count as zeros, so sum the weights as a geometric series.
    total_weight = (1 - F.pow(decay, F.max(age_weeks) + 1)) / (1 - decay)
    network_level = history.agg(
        F.sum(F.col("seats_sold") * F.pow(decay, age_weeks)) / total_weight
    ).scalar()

    route_weights = (
        history.withColumn("half_life", F.explode(F.lit(list(half_lives))))
        .groupBy("route_name", "half_life")
        .agg(
            F.sum(
                F.col("seats_sold") * F.pow(0.5, age_weeks / F.col("half_life"))
            ).alias("weight")
        )
    )
    network_weights = route_weights.groupBy("half_life").agg(
        F.sum("weight").alias("network_weight")
    )
    forecast_week = F.explode(
        F.lit([first_week + timedelta(weeks=offset) for offset in range(horizon)])
    )
    return (
        route_weights.join(network_weights, "half_life")
        .withColumn("week_start", forecast_week)
        .join(weekly_seats, ["route_name", "week_start"], "left")
        .select(
            "half_life",
            "route_name",
            "week_start",
            zero_if_null("seats_sold").alias("actual_seats"),
            zero_if_null(ratio("weight", "network_weight") * network_level).alias(
                "forecast_seats"
            ),
        )
    )


def _root_mean_squared_error(prediction_col: str) -> Column:
    return F.sqrt(F.avg((zero_if_null(prediction_col) - F.col("actual_seats")) ** 2))

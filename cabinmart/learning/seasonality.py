"""Anomaly detection on daily route metrics, modelled as a trend plus a weekday effect.

The probability that a route has orders on a day is modelled separately from the amounts on days with orders.
Amounts are square-root transformed to stabilize their variance. Each route's level, seasonality, trend and variance
are shrunk towards network-wide priors, more strongly for routes with less history, so every route can be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.measures import zero_if_null, ratio
from cabinmart.models.demand import Demand
from cabinmart.runtime import materialize

_METRICS = ("seats_sold", "realized_revenue_eur", "cancelled_orders")
_SERIES_KEYS = ("route_name", "metric_name")

# After this many days without orders, a route is treated as inactive until its next order.
_MAX_GAP_DAYS = 28

# Network prior weights: one day for level and weekday effects, four days for variance, and four weeks for trend.
_PRIOR_DAYS = 1
_PRIOR_FREEDOM = 4
_PRIOR_DAY_SQUARES = 28**3 / 12

# Variance floor: the approximate variance of Poisson counts on the square-root scale.
_MIN_VARIANCE = 0.25


def build_daily_route_metrics(demand: Demand, first_open_date: Column) -> DataFrame:
    """Return `observed` seats sold, revenue and cancellations per route and day, zero-filling gaps on active routes.

    Days on or after `first_open_date` are flagged `is_open`: they are still on sale and have no realized revenue.
    """
    service_date = F.col("order_service_date")
    daily_totals = (
        demand.dated()
        .totals("route_name", "order_service_date")
        .dropna(subset="route_name")
    )
    days_to_next = F.datediff(
        F.lead(service_date).over(
            Window.partitionBy("route_name").orderBy(service_date)
        ),
        service_date,
    )
    with_offsets = daily_totals.withColumn(
        "later",
        F.sequence(
            F.lit(0), F.least(zero_if_null(days_to_next - 1), F.lit(_MAX_GAP_DAYS))
        ),
    )
    gap_filled = with_offsets.withColumn("later", F.explode("later")).select(
        "route_name",
        F.date_add(service_date, F.col("later")).alias("metric_date"),
        (F.col("later") == 0).alias("has_orders"),
        *(
            F.when(F.col("later") == 0, F.col(name).cast("double"))
            .otherwise(0.0)
            .alias(name)
            for name in _METRICS
        ),
    )
    metrics = gap_filled.unpivot(
        ["route_name", "metric_date", "has_orders"], None, "metric_name", "observed"
    )
    return metrics.withColumn("is_open", F.col("metric_date") >= first_open_date)


def fit(daily_metrics: DataFrame) -> DataFrame:
    """Fit the model on closed days, returning one row of parameters per route, metric and weekday.

    Ridge regression with per-weekday intercepts and a shared slope needs only means and covariances, so all
    routes are fitted in a single aggregation.
    """
    moments = materialize(_compute_weekday_moments(daily_metrics))
    series_window = Window.partitionBy(*_SERIES_KEYS)
    count = F.col("same_weekdays")
    sxx = F.col("sxx")
    sxy = F.col("sxy")
    route_level = _shrink_to_prior(
        F.col("route_mean") * F.col("days"),
        F.col("days"),
        F.col("network_level"),
        _PRIOR_DAYS,
    )
    prior_slope = F.col("network_trend") * route_level
    fitted = moments.join(
        materialize(_compute_network_priors(moments)), ["metric_name", "weekday"]
    ).withColumns(
        {
            "level": _shrink_to_prior(
                F.col("mean") * count, count, route_level * F.col("season"), _PRIOR_DAYS
            ),
            "slope": _shrink_to_prior(
                F.sum(sxy).over(series_window),
                F.sum(sxx).over(series_window),
                prior_slope,
                _PRIOR_DAY_SQUARES,
            ),
            "day_squares": F.sum(sxx).over(series_window) + _PRIOR_DAY_SQUARES,
        }
    )
    slope = F.col("slope")
    rss = (
        F.col("syy")
        - 2 * slope * sxy
        + slope**2 * sxx
        + count * (F.col("mean") - F.col("level")) ** 2
    )
    return fitted.select(
        *_SERIES_KEYS,
        *(
            "weekday",
            "same_weekdays",
            "days",
            "mean_day",
            "level",
            "slope",
            "day_squares",
        ),
        *("season", "network_variance", "level_variance", "calendar_weekdays"),
        F.sum("calendar_weekdays").over(series_window).alias("calendar_days"),
        F.sum(rss).over(series_window).alias("residual_squares"),
        F.sum(count - count / (count + _PRIOR_DAYS))
        .over(series_window)
        .alias("freedom"),
    )


def score_anomalies(
    daily_metrics: DataFrame, model: DataFrame, threshold: float
) -> DataFrame:
    """Add `expected`, `anomaly_score` and `is_unusual` to each daily metric.

    The score is the leave-one-out (LOO) residual in standard deviations, so an outlier can't mask itself by
    inflating the variance. Days without orders are scored by how rare they are for the route and weekday.
    Open days get a provisional score and a null `is_unusual`.
    """
    is_closed = (~F.col("is_open")).cast("int")
    route_rate = _shrink_to_prior(
        F.col("days"), F.col("calendar_days") - is_closed, F.lit(0.5), _PRIOR_DAYS
    )
    weekday_rate = _shrink_to_prior(
        F.col("same_weekdays"),
        F.col("calendar_weekdays") - is_closed,
        route_rate,
        _PRIOR_DAYS,
    )

    in_sample = is_closed * F.col("has_orders").cast("int")
    centred_day = zero_if_null(F.col("day") - F.col("mean_day"))
    residual = F.col("root") - F.col("level") - F.col("slope") * centred_day
    route_weight = (
        _PRIOR_DAYS * F.least("season", F.lit(1.0)) / (F.col("days") + _PRIOR_DAYS)
    )
    leverage = (1 + route_weight) / (
        F.col("same_weekdays") + _PRIOR_DAYS
    ) + centred_day**2 / F.col("day_squares")
    loo_factor = F.greatest(1 - in_sample * leverage, F.lit(0.01))

    loo_rss = F.greatest(
        F.col("residual_squares") - in_sample * residual**2 / loo_factor, F.lit(0.0)
    )
    loo_dof = F.greatest(F.col("freedom") - in_sample, F.lit(0.0))
    residual_variance = _shrink_to_prior(
        loo_rss, loo_dof, F.col("network_variance"), _PRIOR_FREEDOM
    )
    level_uncertainty = (
        F.col("level_variance")
        * (_PRIOR_DAYS / (F.col("days") - in_sample + _PRIOR_DAYS)) ** 2
    )
    std_error = F.sqrt(
        F.greatest(residual_variance, F.lit(_MIN_VARIANCE)) / loo_factor
        + level_uncertainty
    )

    expected_sqrt = F.greatest(F.col("root") - residual / loo_factor, F.lit(0.0))
    # Cap the score: a day without orders, however rare, isn't anomalous for a metric that is normally near 0.
    no_orders_score = F.least(
        F.sqrt(weekday_rate / (1 - weekday_rate)), expected_sqrt / _MIN_VARIANCE**0.5
    )
    score = F.when(F.col("has_orders"), residual / loo_factor / std_error).otherwise(
        -no_orders_score
    )
    scored = (
        _with_model_features(daily_metrics)
        .join(model, [*_SERIES_KEYS, "weekday"])
        .select(
            *daily_metrics.columns,
            (
                expected_sqrt**2
                * F.when(F.col("has_orders"), 1).otherwise(weekday_rate)
            ).alias("expected"),
            score.alias("anomaly_score"),
        )
    )
    return scored.withColumn(
        "is_unusual", F.when(~F.col("is_open"), F.abs("anomaly_score") > threshold)
    )


def _compute_weekday_moments(daily_metrics: DataFrame) -> DataFrame:
    sqrt_value, day = (
        F.when(F.col("has_orders") & ~F.col("is_open"), F.col(name))
        for name in ("root", "day")
    )
    moment_funcs = {
        "sxx": F.regr_sxx,
        "sxy": F.regr_sxy,
        "syy": F.regr_syy,
        "mean": F.regr_avgy,
    }
    moments = (
        _with_model_features(daily_metrics)
        .groupBy(*_SERIES_KEYS, "weekday")
        .agg(
            F.count_if(~F.col("is_open")).alias("calendar_weekdays"),
            F.count(sqrt_value).alias("same_weekdays"),
            F.avg(day).alias("mean_day"),
            *(
                zero_if_null(func(sqrt_value, day)).alias(name)
                for name, func in moment_funcs.items()
            ),
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    count = F.sum("same_weekdays").over(series_window)
    total = F.sum(F.col("same_weekdays") * F.col("mean")).over(series_window)
    return moments.withColumns(
        {"days": count, "route_mean": zero_if_null(ratio(total, count))}
    )


def _compute_network_priors(moments: DataFrame) -> DataFrame:
    """Compute network-wide priors per metric and weekday. Seasonality and trend are relative to the route level."""
    sum_terms = {
        "actual": "same_weekdays * mean",
        "without_season": "same_weekdays * route_mean",
        "rise": "sxy * route_mean",
        "run": "sxx * route_mean * route_mean",
        "squares": "syy",
        "freedom": "greatest(same_weekdays - 1, 0)",
        "routes": "try_divide(same_weekdays, days)",
        "levels": "try_divide(same_weekdays, days) * route_mean",
        "squared_levels": "try_divide(same_weekdays, days) * route_mean * route_mean",
    }

    def pooled_ratio(numerator: str, denominator: str) -> Column:
        return zero_if_null(
            ratio(
                *(
                    F.sum(name).over(Window.partitionBy("metric_name"))
                    for name in (numerator, denominator)
                )
            )
        )

    aggregates = (F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
    weekday_totals = moments.groupBy("metric_name", "weekday").agg(*aggregates)
    return weekday_totals.select(
        "metric_name",
        "weekday",
        F.coalesce(ratio("actual", "without_season"), F.lit(1.0)).alias("season"),
        pooled_ratio("rise", "run").alias("network_trend"),
        pooled_ratio("squares", "freedom").alias("network_variance"),
        pooled_ratio("levels", "routes").alias("network_level"),
        F.abs(
            pooled_ratio("squared_levels", "routes")
            - pooled_ratio("levels", "routes") ** 2
        ).alias("level_variance"),
    )


def _shrink_to_prior(
    total: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    return (total + prior_weight * prior) / (weight + prior_weight)


def _with_model_features(daily_metrics: DataFrame) -> DataFrame:
    return daily_metrics.withColumns(
        {
            "weekday": F.weekday("metric_date"),
            "day": F.unix_date("metric_date"),
            "root": F.signum("observed") * F.sqrt(F.abs("observed")),
        }
    )

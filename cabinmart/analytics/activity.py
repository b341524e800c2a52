"""Active customer and retention metrics.

A customer is active on the service date of any of their orders, including cancelled ones. Orders are first
deduplicated to one row per customer and period. This bounds each customer's window partition by the number
of periods and avoids skew from high-volume agency accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.clock import month_of, months_since, week_of
from cabinmart.functions.measures import zero_if_null, ratio, totals
from cabinmart.models.demand import Demand, with_active_customers
from cabinmart.models.facts import dated
from cabinmart.operators.periods import max_value_subquery, with_previous_count
from cabinmart.runtime import materialize, sized_for

_WEEK_DAYS, _MONTH_DAYS = 7, 30

# 2**14 registers take at most 16 kB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def count_weekly_monthly_active(demand: Demand) -> DataFrame:
    """Count exact active customers per calendar week and month. Daily distinct counts are not additive."""
    demand = demand.dated()
    keys = ["grain", "period_start"]
    periods = _explode_periods(week=F.col("service_week"), month=F.col("service_month"))
    orders = demand.totals("service_week", "service_month").select("orders", periods)
    activity = demand.visits("service_week", "service_month").select(
        "customer_id", periods
    )
    period_counts = with_active_customers(
        orders.groupBy(keys).agg(*totals("orders")), activity, keys
    )
    return period_counts.select(*keys, "active_customers", "orders")


def count_rolling_active(demand: Demand) -> DataFrame:
    """Count exact active customers per date and over the trailing 7 and 30 days.

    Each active date starts an interval that lasts until the customer's next active date, capped at 30 days.
    A customer's intervals never overlap, so they are pre-aggregated by start date and length, and only the
    counts are exploded into days.
    """
    day = F.col("day")
    days_until_next = F.datediff(
        F.lead(day).over(Window.partitionBy("customer_id").orderBy(day)), day
    )
    active_days = _get_active_periods(demand, "order_service_date", "day")
    interval_days = F.least(days_until_next, F.lit(_MONTH_DAYS)).alias("days")
    with sized_for(active_days):
        interval_counts = materialize(
            active_days.select(day, interval_days).groupBy(day, "days").count()
        )

    def count_active_within(days: int) -> Column:
        return zero_if_null(F.sum(F.when(F.col("age") < days, F.col("count"))))

    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add(day, F.col("age")).alias("metric_date"))
        .agg(
            count_active_within(1).alias("dau"),
            count_active_within(_WEEK_DAYS).alias("active_7d"),
            count_active_within(_MONTH_DAYS).alias("active_30d"),
        )
        .where(F.col("metric_date") <= max_value_subquery(interval_counts, "day"))
        .withColumn("stickiness", ratio("dau", "active_30d"))
    )


def compute_cohort_retention(demand: Demand) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first active month."""
    active_months = _get_active_periods(demand, "service_month", "month")
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_since(F.col("cohort_month"), F.col("month")).alias("months_since"),
        )
        .agg(F.count("*").alias("retained_customers"))
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = (
        F.max("retained_customers")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    cohorts_with_size = cohorts.select(
        "cohort_month", "months_since", cohort_size, "retained_customers"
    )
    return cohorts_with_size.withColumn(
        "retention_rate", ratio("retained_customers", "cohort_size")
    )


def compute_weekly_growth_accounting(demand: Demand) -> DataFrame:
    """Count new, retained and returning customers per week, and those lost since the previous week."""
    active_weeks = _get_active_periods(demand, "service_week", "week_start")
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("customer_id").orderBy("week_start")
    )
    days_since_active = F.col("days_away")
    weekly_counts = (
        active_weeks.withColumn(
            "days_away", F.datediff("week_start", previous_active_week)
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("wau"),
            F.count_if(days_since_active.isNull()).alias("new_customers"),
            F.count_if(days_since_active == _WEEK_DAYS).alias("retained_customers"),
            F.count_if(days_since_active > _WEEK_DAYS).alias("returning_customers"),
        )
    )
    return (
        with_previous_count(weekly_counts, "week_start", _WEEK_DAYS, "wau")
        .withColumn(
            "lost_customers", F.col("previous_wau") - F.col("retained_customers")
        )
        .withColumn("retention_rate", ratio("retained_customers", "previous_wau"))
        .drop("previous_wau")
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build an order count and a fixed-size HyperLogLog sketch of customer IDs for each service date."""
    return (
        dated(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("order_service_date")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def active_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active customers using only the daily sketches."""
    day = F.col("order_service_date")
    periods = _explode_periods(
        day=day, week=week_of(day), month=month_of(day), all=F.lit(None)
    )
    estimates = (
        sketches.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.min(day).alias("first_day"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers_estimate"
            ),
        )
    )
    return estimates.withColumn(
        "period_start", F.coalesce("period_start", "first_day")
    ).drop("first_day")


def _get_active_periods(demand: Demand, period_col: str, output_col: str) -> DataFrame:
    return (
        demand.dated()
        .visits(period_col)
        .distinct()
        .withColumnRenamed(period_col, output_col)
    )


def _explode_periods(**period_starts: Column) -> Column:
    """Return a generator expression that emits one row per grain, with columns `grain` and `period_start`."""
    stack_args = (
        arg for grain, start in period_starts.items() for arg in (F.lit(grain), start)
    )
    return F.stack(F.lit(len(period_starts)), *stack_args).alias(
        "grain", "period_start"
    )

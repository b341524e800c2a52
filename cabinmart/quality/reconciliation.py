"""Reconcile totals across layers and compare a stored mart against a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import (
    MONEY_MEASURES,
    MONEY_TOTAL,
    STATUS_COUNTS,
    zero_if_null,
    order_measures,
    totals,
)
from cabinmart.models.dimensions import LIFETIME_MEASURES
from cabinmart.models.star import Star
from cabinmart.operators.joins import union_all
from cabinmart.runtime import materialize

_GAP_MEASURES = {
    "orders_gap": "orders",
    "gbv_gap_eur": "gross_booking_value_eur",
    "revenue_gap_eur": "realized_revenue_eur",
}
_DRIFT_METRICS = (
    "dau",
    "orders",
    "cancelled_orders",
    "completed_or_scheduled_trips",
    *MONEY_MEASURES,
)


def reconcile_layer_totals(star: Star) -> DataFrame:
    """Return order counts and monetary totals per model, with their gaps from the staged orders.

    A negative gap means orders were dropped, such as those for unknown trips; a positive gap means a
    duplicate key caused join fan-out.
    """
    measures = ("orders", *STATUS_COUNTS, *MONEY_MEASURES)
    lifetime_totals = (
        star["dim_customer"]
        .withColumnsRenamed(LIFETIME_MEASURES)
        .agg(*totals(*LIFETIME_MEASURES.values()))
    )
    totals_by_model = {
        "stg_orders": star["stg_orders"].agg(*order_measures(*measures)),
        "fct_orders": star["fct_orders"].agg(
            *order_measures("orders", *STATUS_COUNTS), *totals(*MONEY_MEASURES)
        ),
        "fct_trips": star["fct_trips"]
        .withColumnRenamed("total_orders", "orders")
        .agg(*totals(*measures)),
        "dim_customer": lifetime_totals.withColumns(
            {name: F.lit(None).cast("bigint") for name in STATUS_COUNTS}
        ),
        "growth_metrics_daily": star["growth_metrics_daily"].agg(*totals(*measures)),
    }
    all_totals = materialize(
        union_all(
            df.select(F.lit(model).alias("model_name"), *measures)
            for model, df in totals_by_model.items()
        )
    )

    staging_totals = (
        all_totals.where(F.col("model_name") == "stg_orders")
        .select(F.struct(*measures))
        .scalar()
    )
    gaps = {
        gap: (F.col(name) - staging_totals[name]).cast(all_totals.schema[name].dataType)
        for gap, name in _GAP_MEASURES.items()
    }
    return all_totals.withColumns(gaps).withColumn(
        "reconciled", F.greatest(*(F.abs(gap) for gap in _GAP_MEASURES)) == 0
    )


def detect_metric_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return one row per date and metric where two growth marts differ. A missing date has a null value."""

    def unpivot_metrics(mart: DataFrame, value_column: str) -> DataFrame:
        metrics = mart.select(
            "metric_date", *(F.col(name).cast(MONEY_TOTAL) for name in _DRIFT_METRICS)
        )
        return metrics.unpivot("metric_date", None, "metric_name", value_column).where(
            F.col("metric_date").isNotNull()
        )

    join_keys = ["metric_date", "metric_name"]
    joined = unpivot_metrics(stored, "stored_value").join(
        unpivot_metrics(rebuilt, "rebuilt_value"), join_keys, "full"
    )
    difference = (zero_if_null("rebuilt_value") - zero_if_null("stored_value")).cast(
        MONEY_TOTAL
    )
    return joined.where(
        ~F.col("stored_value").eqNullSafe(F.col("rebuilt_value"))
    ).withColumn("difference", difference)

"""Streaming order jobs: staging and validation, latest-state upserts, and daily aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import (
    MONEY_MEASURES,
    ORDER_STATUSES,
    STATUS_COUNTS,
    cancellation_rate,
    totals,
)
from cabinmart.models.demand import Demand
from cabinmart.models.staging import STG_ORDERS
from cabinmart.operators.joins import filter_by_id_ranges
from cabinmart.operators.merge import latest_per_key, merge_into
from cabinmart.runtime import cached
from cabinmart.streaming.runner import StreamStep, StreamJob
from cabinmart.streaming.sinks import AppendOnlyTable, MergeOnReadTable

_DATE_COLUMN = "order_service_date"
_ADDITIVE_MEASURES = ("orders", *STATUS_COUNTS, *MONEY_MEASURES)


def stage_orders(
    job: StreamJob, raw_orders_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and stage raw orders, returning the valid rows and the quarantined rows.

    Both retain the raw values in `delivered`. These distinguish a redelivery from a different raw row with
    the same staged values, and show why a row was quarantined.
    """
    staged_table = AppendOnlyTable(job, "staged")
    quarantine_table = AppendOnlyTable(job, "quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            staged_table.store(batch_df.where("failed_test IS NULL"), batch_id)
            quarantine_table.store(batch_df.where("failed_test IS NOT NULL"), batch_id)

    raw_values_expr = "struct(price_eur, seat_no, status) AS delivered"
    staged_df = STG_ORDERS.apply(
        raw_orders_df.dropDuplicates(), "ingested_at", raw_values_expr
    )
    job.run(
        StreamStep(
            staged_df.withColumn("failed_test", _first_failed_test()), write_batch
        )
    )
    return staged_table.read().drop("batch"), quarantine_table.read().drop("batch")


def maintain_latest_orders(job: StreamJob, updates_df: DataFrame) -> DataFrame:
    """Upsert the record with the highest `update_id` for each updated order, regardless of arrival order."""
    latest_df = latest_per_key(
        STG_ORDERS.apply(updates_df, "update_id", "ingested_at"), "order_id"
    )
    job.run(StreamStep(latest_df, latest_orders(job).store, "update"))
    return latest_orders(job).read()


def latest_orders(job: StreamJob) -> MergeOnReadTable:
    return MergeOnReadTable(
        job, "latest_orders", lambda df: latest_per_key(df, "order_id")
    )


def maintain_daily_metrics(
    job: StreamJob, raw_orders_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Incrementally update the order metrics for each service date.

    The first step looks up service dates for a batch's orders, pruning trips by ID range, and writes partial
    aggregates and distinct customers per date. The second sums the aggregates and counts each customer once per date.
    """
    partials_table = AppendOnlyTable(job, "dated_orders")
    metrics_table = job.table("daily_metrics")

    def pre_aggregate(orders_df: DataFrame, trip_lookup_df: DataFrame) -> DataFrame:
        demand = Demand.from_staging(orders_df, trip_lookup_df)
        return demand.totals(_DATE_COLUMN).unionByName(
            demand.visits(_DATE_COLUMN).distinct(), allowMissingColumns=True
        )

    def write_partials(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            partials_table.store(
                pre_aggregate(
                    batch_df, filter_by_id_ranges(trips_df, batch_df, "trip_id")
                ),
                batch_id,
            )

    def upsert_metrics(updates_df: DataFrame, batch_id: int) -> None:
        merge_into(
            metrics_table, updates_df.select("*", cancellation_rate()), ["metric_date"]
        )

    orders_df = STG_ORDERS.apply(raw_orders_df).select(
        "customer_id", "trip_id", "order_status", "price_eur"
    )
    partials_df = partials_table.stream(pre_aggregate(orders_df, trips_df).schema)
    daily_customers_df = (
        partials_df.select(_DATE_COLUMN, "customer_id")
        .dropna(subset="customer_id")
        .dropDuplicates()
    )
    increments_df = partials_df.where("customer_id IS NULL").unionByName(
        daily_customers_df, allowMissingColumns=True
    )
    daily_metrics_df = increments_df.groupBy(
        F.col(_DATE_COLUMN).alias("metric_date")
    ).agg(F.count("customer_id").alias("dau"), *totals(*_ADDITIVE_MEASURES))
    job.run(
        StreamStep(orders_df, write_partials),
        StreamStep(daily_metrics_df, upsert_metrics, "update"),
    )
    return metrics_table.read()


def _first_failed_test() -> Column:
    failure_conditions = {
        "order_id_null": F.col("order_id").isNull(),
        "customer_id_null": F.col("customer_id").isNull(),
        "trip_id_null": F.col("trip_id").isNull(),
        "price_null": F.col("price_eur").isNull(),
        "price_negative": F.col("price_eur") < 0,
        "status_unlisted": ~F.col("order_status").isin(*ORDER_STATUSES),
    }
    return F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )

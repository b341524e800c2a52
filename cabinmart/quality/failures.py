"""Failure details for the data test reports, showing source owners which records to fix."""

from __future__ import annotations

from collections.abc import Iterable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import holds_seat
from cabinmart.models.staging import STAGING_MODELS
from cabinmart.models.star import Star
from cabinmart.operators.joins import clear_output_partitioning, union_all
from cabinmart.quality.rules import (
    AcceptedValues,
    NonNegative,
    NotNull,
    ForeignKey,
    Rule,
    ValidRatio,
    Unique,
)
from cabinmart.quality.suites import MART_TESTS, MODEL_KEYS, STAGING_TESTS
from cabinmart.runtime import materialize

Kind = TypeVar("Kind", bound=Rule)

# For each staging model, maps the raw string columns that it casts to their staged column names.
_TYPED_COLUMNS = {
    "stg_orders": {"price_eur": "price_eur"},
    "stg_trips": {"start_timestamp": "start_at_local", "end_timestamp": "end_at_local"},
    "stg_aeroplane_models": {
        "max_seats": "max_seats",
        "max_weight": "max_weight_kg",
        "max_distance": "max_distance_km",
    },
}


def find_missing_values(star: Star) -> DataFrame:
    """Return one row per staged record and null required column, with the record's ingestion time."""
    failure_dfs = []
    for model in STAGING_MODELS:
        null_columns = [
            F.when(rule.fails(), rule.column)
            for rule in _filter_rules_by_type(NotNull)
            if rule.model == model
        ]
        incomplete_rows = star.staged(model, "ingested_at").where(
            F.coalesce(*null_columns).isNotNull()
        )
        failure_dfs.append(
            incomplete_rows.select(
                F.lit(model).alias("model_name"),
                F.explode(F.array_compact(F.array(*null_columns))).alias("column_name"),
                _primary_key_column(model).cast("string").alias("record_key"),
                "ingested_at",
            )
        )
    return union_all(failure_dfs)


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return one row per duplicate key. A `version_count` of 1 means exact duplicates; more means conflicting rows."""
    failure_dfs = []
    for rule in _filter_rules_by_type(Unique):
        rows_with_key = star[rule.model].where(F.col(rule.column).isNotNull())
        versions = rows_with_key.groupBy(*rows_with_key.columns).count()
        key_counts = versions.groupBy(rule.column).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("version_count")
        )
        failure_dfs.append(
            key_counts.where(F.col("row_count") > 1).select(
                F.lit(rule.model).alias("model_name"),
                F.col(rule.column).cast("string").alias("key_value"),
                "row_count",
                "version_count",
            )
        )
    return union_all(failure_dfs)


def find_unaccepted_values(star: Star) -> DataFrame:
    """Return one row per value outside its accepted list, with its row count and first ingestion time."""
    return union_all(
        star.staged(rule.model, "ingested_at")
        .where(rule.fails())
        .groupBy(*_rule_label_columns(rule), F.col(rule.column).alias("found_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        for rule in _filter_rules_by_type(AcceptedValues)
    )


def find_broken_references(star: Star) -> DataFrame:
    """Return one row per staged record and foreign key with no matching parent."""
    return union_all(
        rule.violations(star).select(
            *_rule_label_columns(rule),
            _primary_key_column(rule.model).alias("record_id"),
            F.col(rule.column).cast("string").alias("missing_value"),
        )
        for rule in _filter_rules_by_type(ForeignKey)
    )


def find_negative_values(star: Star) -> DataFrame:
    """Return one row per staged record and negative amount."""
    return _select_violating_values(
        star, _filter_rules_by_type(NonNegative), "decimal(18,2)"
    )


def find_out_of_range_ratios(star: Star) -> DataFrame:
    """Return one row per mart record and ratio outside [0, 1]."""
    return _select_violating_values(
        star, _filter_rules_by_type(ValidRatio, MART_TESTS), "double"
    )


def find_unparseable_values(star: Star) -> DataFrame:
    """Return one row per raw string that staging parses to null, with its row count and ingestion time range."""
    failure_dfs = []
    for model, column_mapping in _TYPED_COLUMNS.items():
        staged_rows = star.staged(
            model, f"struct({', '.join(column_mapping)}) AS raw", "ingested_at"
        )
        parse_failures = [
            F.when(
                F.col(staged_column).isNull() & F.col("raw")[raw_column].isNotNull(),
                F.struct(
                    F.lit(raw_column).alias("column_name"),
                    F.col("raw")[raw_column].alias("raw_value"),
                ),
            )
            for raw_column, staged_column in column_mapping.items()
        ]
        table_name = F.lit(STAGING_MODELS[model].raw_table).alias("table_name")
        failed_rows = staged_rows.where(F.coalesce(*parse_failures).isNotNull())
        failure_dfs.append(
            failed_rows.select(
                table_name,
                F.inline(F.array_compact(F.array(*parse_failures))),
                "ingested_at",
            )
        )
    return (
        union_all(failure_dfs)
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def double_sold_seats(orders: DataFrame) -> DataFrame:
    """Return one row per trip and seat held by multiple distinct orders.

    Comparing the min and max order id identifies these seats. The two distinct counts run only on that
    small subset, because Spark expands every input row to compute them.
    """
    seat_keys = ["trip_id", "seat_no"]
    active_orders = orders.where(holds_seat() & (F.col("seat_no") != "")).dropna(
        subset=["order_id", "trip_id"]
    )
    id_range = (
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )
    double_booked = materialize(
        active_orders.groupBy(seat_keys)
        .agg(*id_range)
        .where("first_order_id < last_order_id")
        .select(seat_keys)
    )
    return (
        clear_output_partitioning(
            active_orders.join(double_booked, seat_keys, "left_semi")
        )
        .groupBy(seat_keys)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            *id_range,
        )
    )


def _select_violating_values(
    star: Star, rules: Iterable[Rule], value_type: str
) -> DataFrame:
    return union_all(
        rule.violations(star).select(
            *_rule_label_columns(rule),
            _primary_key_column(rule.model).cast("string").alias("record_key"),
            F.col(rule.column).cast(value_type).alias("found_value"),
        )
        for rule in rules
    )


def _filter_rules_by_type(
    rule_type: type[Kind], suite: Iterable[Rule] = STAGING_TESTS
) -> list[Kind]:
    return [rule for rule in suite if isinstance(rule, rule_type)]


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [
        F.lit(rule.model).alias("model_name"),
        F.lit(rule.column).alias("column_name"),
    ]


def _primary_key_column(model: str) -> Column:
    return F.col(MODEL_KEYS[model])

"""Data test suites shared by the reports, the failure lists and the release gate."""

from __future__ import annotations

from collections.abc import Iterable

from cabinmart.functions.measures import ORDER_STATUSES
from cabinmart.functions.segments import GROUP_TYPES
from cabinmart.models.staging import STAGING_MODELS
from cabinmart.quality.rules import (
    WARN,
    AcceptedValues,
    NonNegative,
    NotBefore,
    NotNull,
    ForeignKey,
    Rule,
    ValidRatio,
    Unique,
)
from cabinmart.sources.lake import MARTS

# The expected primary key of each tested model.
MODEL_KEYS = {
    **{model.name: model.key for model in STAGING_MODELS.values()},
    "dim_customer": "customer_id",
    "dim_aircraft": "aircraft_id",
    "dim_route": "route_id",
    "fct_orders": "order_id",
    "fct_trips": "trip_id",
    "growth_metrics_daily": "metric_date",
}


def _primary_key_rules(models: Iterable[str]) -> list[Rule]:
    return [
        rule_type(model, MODEL_KEYS[model])
        for model in models
        for rule_type in (NotNull, Unique)
    ]


def _required_foreign_key_rules(model: str, column: str, parent: str) -> list[Rule]:
    return [NotNull(model, column), ForeignKey(model, column, parent)]


def _required_amount_rules(model: str, column: str) -> list[Rule]:
    return [NotNull(model, column), NonNegative(model, column)]


# Warning only: the timestamps are local to different cities, so a short westbound flight can fail this rule.
TRIP_TIME_ORDER = NotBefore(
    "stg_trips", "end_at_local", start="start_at_local", severity=WARN
)

STAGING_TESTS: tuple[Rule, ...] = (
    *_primary_key_rules(STAGING_MODELS),
    *_required_foreign_key_rules("stg_orders", "customer_id", parent="stg_customers"),
    *_required_foreign_key_rules("stg_orders", "trip_id", parent="stg_trips"),
    *_required_foreign_key_rules("stg_trips", "aircraft_id", parent="stg_aeroplanes"),
    ForeignKey("stg_aeroplanes", "aircraft_model_key", parent="stg_aeroplane_models"),
    *_required_amount_rules("stg_orders", "price_eur"),
    *_required_amount_rules("stg_aeroplane_models", "max_seats"),
    *_required_amount_rules("stg_aeroplane_models", "max_distance_km"),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    AcceptedValues("stg_customer_groups", "customer_group_type", GROUP_TYPES),
    TRIP_TIME_ORDER,
)

MART_TESTS: tuple[Rule, ...] = (
    *_primary_key_rules(MARTS),
    *_required_amount_rules("dim_aircraft", "max_seats"),
    *_required_amount_rules("fct_orders", "price_eur"),
    # Warning only: an overbooked trip needs investigation but should not fail the build.
    ValidRatio("fct_trips", "booked_occupancy_rate", severity=WARN),
    ValidRatio("growth_metrics_daily", "cancellation_rate"),
)

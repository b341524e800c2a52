"""Staging models that rename, trim and cast raw columns. No rows are filtered out, even invalid ones.

Columns are declared as SQL expressions, so one definition produces both a DataFrame and a catalog view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cabinmart.functions.parsing import (
    parse_money,
    parse_local_timestamp,
    parse_integer,
)

_TRANSFORMED_AT_EXPR = "current_timestamp() AS transformed_at"


@dataclass(frozen=True)
class StagingModel:
    """A cleaned view of one raw table. `key` is the expected primary key, validated by the data tests."""

    name: str
    raw_table: str
    key: str
    columns: dict[str, str]

    def apply(self, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Stage a batch or streaming DataFrame, also selecting `extra_exprs`, such as `ingested_at`."""
        return raw_df.selectExpr(*self._expressions(), *extra_exprs)

    def publish_view(self, raw_df: DataFrame) -> DataFrame:
        """Register the model as a temporary view, with `transformed_at` evaluated at query time."""
        staged_df = self.apply(raw_df, _TRANSFORMED_AT_EXPR)
        staged_df.createOrReplaceTempView(self.name)
        return staged_df

    def view_sql(self, raw_relation: str) -> str:
        """Return the SELECT statement that defines the model's permanent view."""
        return f"SELECT {', '.join(self._expressions())}, {_TRANSFORMED_AT_EXPR} FROM {raw_relation}"

    def _expressions(self) -> list[str]:
        return [
            f"{expression} AS {column}" for column, expression in self.columns.items()
        ]


def _concat_trimmed(left: str, separator: str, right: str) -> str:
    """Build a SQL expression that trims and concatenates two columns. The result is null if either is null."""
    return f"trim({left}) || '{separator}' || trim({right})"


# Delimiters for route names (origin, destination) and aircraft model keys (manufacturer, model).
ROUTE_SEPARATOR = " -> "
MODEL_KEY_SEPARATOR = "||"

STG_CUSTOMERS = StagingModel(
    "stg_customers",
    raw_table="raw_customers",
    key="customer_id",
    columns={
        "customer_id": "customer_id",
        "customer_name": "trim(full_name)",
        "customer_group_id": "customer_group_id",
        "email": "lower(trim(email))",
        "phone_number": "trim(phone_number)",
    },
)
STG_CUSTOMER_GROUPS = StagingModel(
    "stg_customer_groups",
    raw_table="raw_customer_groups",
    key="customer_group_id",
    columns={
        "customer_group_id": "group_id",
        "customer_group_type": "trim(group_type)",
        "customer_group_name": "trim(group_name)",
        "registry_number": "trim(registry_number)",
    },
)
STG_AEROPLANES = StagingModel(
    "stg_aeroplanes",
    raw_table="raw_aeroplanes",
    key="aircraft_id",
    columns={
        "aircraft_id": "airplane_id",
        "manufacturer": "trim(manufacturer)",
        "aircraft_model": "trim(airplane_model)",
        "aircraft_model_key": _concat_trimmed(
            "manufacturer", MODEL_KEY_SEPARATOR, "airplane_model"
        ),
    },
)
STG_AEROPLANE_MODELS = StagingModel(
    "stg_aeroplane_models",
    raw_table="raw_aeroplane_models",
    key="aircraft_model_key",
    columns={
        "manufacturer": "trim(manufacturer)",
        "aircraft_model": "trim(aircraft_model)",
        "aircraft_model_key": _concat_trimmed(
            "manufacturer", MODEL_KEY_SEPARATOR, "aircraft_model"
        ),
        "max_seats": parse_integer("max_seats"),
        "max_weight_kg": parse_integer("max_weight"),
        "max_distance_km": parse_integer("max_distance"),
        "engine_type": "trim(engine_type)",
    },
)
STG_TRIPS = StagingModel(
    "stg_trips",
    raw_table="raw_trips",
    key="trip_id",
    columns={
        "trip_id": "trip_id",
        "origin_city": "trim(origin_city)",
        "destination_city": "trim(destination_city)",
        "route_name": _concat_trimmed(
            "origin_city", ROUTE_SEPARATOR, "destination_city"
        ),
        "aircraft_id": "airplane_id",
        "start_at_local": parse_local_timestamp("start_timestamp"),
        "end_at_local": parse_local_timestamp("end_timestamp"),
        "trip_start_date": f"date({parse_local_timestamp('start_timestamp')})",
    },
)
STG_ORDERS = StagingModel(
    "stg_orders",
    raw_table="raw_orders",
    key="order_id",
    columns={
        "order_id": "order_id",
        "customer_id": "customer_id",
        "trip_id": "trip_id",
        "price_eur": parse_money("price_eur"),
        "seat_no": "upper(trim(seat_no))",
        "order_status": "upper(trim(status))",
    },
)

STAGING_MODELS = {
    model.name: model
    for model in (
        STG_CUSTOMERS,
        STG_CUSTOMER_GROUPS,
        STG_AEROPLANES,
        STG_AEROPLANE_MODELS,
        STG_TRIPS,
        STG_ORDERS,
    )
}

"""Expected source schemas and the declared schema of every input table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar


@dataclass(frozen=True)
class Field:
    """A source column: its CSV header, its name in the raw table and the type declared upstream."""

    header: str
    column: str
    declared_type: str = "string"

    @property
    def raw_type(self) -> str:
        """Type in the raw table. IDs are cast on ingestion; the rest stay strings so malformed values can be reported."""
        return "bigint" if self.declared_type == "bigint" else "string"


@dataclass(frozen=True)
class Source:
    """A feed of extracts. `optional` lists nullable columns added upstream that are also ingested."""

    name: str
    table: str
    expected: tuple[Field, ...]
    optional: tuple[Field, ...] = ()

    @property
    def raw_schema(self) -> str:
        columns = ", ".join(
            f"{field.column} {field.raw_type}" for field in self.expected
        )
        return f"{columns}, ingested_at timestamp_ntz"


@dataclass(frozen=True)
class AddedColumn:
    """A column added upstream, stored as a string. It may be required if it has a `backfill` value for nulls."""

    SCHEMA: ClassVar[str] = (
        "source_name string, header string, column string, backfill string"
    )
    FLAG_SUFFIX: ClassVar[str] = "_backfilled"

    source_name: str
    header: str
    column: str
    backfill: str | None = None

    @property
    def flag(self) -> str:
        """Name of the raw column that distinguishes backfilled values from identical source values."""
        return self.column + self.FLAG_SUFFIX


# The six source feeds. Headers match the upstream spelling exactly.
CUSTOMERS = Source(
    "customer",
    "raw_customers",
    (
        Field("Customer ID", "customer_id", "bigint"),
        Field("Name", "full_name"),
        Field("Customer Group ID", "customer_group_id", "bigint"),
        Field("Email", "email"),
        Field("Phone Number", "phone_number"),
    ),
)
CUSTOMER_GROUPS = Source(
    "customer_group",
    "raw_customer_groups",
    (
        Field("ID", "group_id", "bigint"),
        Field("Type", "group_type"),
        Field("Name", "group_name"),
        Field("Registry number", "registry_number"),
    ),
)
AEROPLANES = Source(
    "aeroplane",
    "raw_aeroplanes",
    (
        Field("Airplane ID", "airplane_id", "bigint"),
        Field("Manufacturer", "manufacturer"),
        Field("Airplane Model", "airplane_model"),
    ),
)
TRIPS = Source(
    "trip",
    "raw_trips",
    (
        Field("Trip ID", "trip_id", "bigint"),
        Field("Origin City", "origin_city"),
        Field("Destination City", "destination_city"),
        Field("Airplane ID", "airplane_id", "bigint"),
        Field("Start Timestamp", "start_timestamp", "timestamp"),
        Field("End Timestamp", "end_timestamp", "timestamp"),
    ),
)
ORDERS = Source(
    "order",
    "raw_orders",
    (
        Field("Order ID", "order_id", "bigint"),
        Field("Customer ID", "customer_id", "bigint"),
        Field("Trip ID", "trip_id", "bigint"),
        Field("Price (EUR)", "price_eur", "decimal(18,2)"),
        Field("Seat No", "seat_no"),
        Field("Status", "status"),
    ),
    optional=(Field("Sales Channel", "sales_channel"),),
)
AEROPLANE_MODELS = Source(
    "aeroplane_model",
    "raw_aeroplane_models",
    (
        Field("manufacturer", "manufacturer"),
        Field("aircraft_model", "aircraft_model"),
        Field("max_seats", "max_seats", "int"),
        Field("max_weight", "max_weight", "int"),
        Field("max_distance", "max_distance", "int"),
        Field("engine_type", "engine_type"),
    ),
)

SOURCES = (CUSTOMERS, CUSTOMER_GROUPS, AEROPLANES, TRIPS, ORDERS, AEROPLANE_MODELS)
RAW_TABLES = tuple(source.table for source in SOURCES)

INPUT_SCHEMAS = {
    **{source.table: source.raw_schema for source in SOURCES},
    "order_updates": f"update_id bigint, {ORDERS.raw_schema}",
    "trip_updates": f"update_id bigint, {TRIPS.raw_schema}",
    "model_documents": "document_id bigint, json_text string, received_at timestamp_ntz",
    "extract_files": (
        "file_id bigint, source_name string, ingestion_date date, run_id string, "
        "declared_columns array<struct<column_name string, data_type string, is_nullable boolean>>, "
        "csv_text string"
    ),
    "cities": (
        "city_name string, country_name string, region_name string, time_zone string, "
        "latitude double, longitude double"
    ),
}

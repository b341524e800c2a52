"""Data lake layout for job outputs under a single root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabinmart.runtime import create_scratch_folder
from cabinmart.sources.files import Location
from cabinmart.sources.tables import Table

# Maps each model that is materialized as a table to its layer.
MODEL_LAYERS = {
    "int_trip_bookings": "intermediate",
    "int_customers_enriched": "intermediate",
    "dim_customer": "marts",
    "dim_aircraft": "marts",
    "dim_route": "marts",
    "fct_orders": "marts",
    "fct_trips": "marts",
    "growth_metrics_daily": "marts",
}
MARTS = tuple(name for name, layer in MODEL_LAYERS.items() if layer == "marts")

# Zones exposed to SQL users through the catalog. Staging contains only views.
NAMED_ZONES = ("raw", "staging", "intermediate", "marts")
_PREFIX_FILE = "_schema_prefix"

# Only the fact tables are large enough to partition by service date.
_MODEL_PARTITIONS = {
    "fct_orders": ("order_service_date",),
    "fct_trips": ("trip_start_date",),
}


class Lake:
    """A root folder with one subfolder per zone: landing, raw, intermediate, marts, reports and so on.

    If no root is given, outputs go to scratch space and are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_folder(spark)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def table(self, zone: str, name: str, *partition_by: str) -> Table:
        """Return a handle to a table in a zone. The table need not exist yet."""
        view = (
            f"{self.schema_prefix}_{zone}.{name}"
            if zone in NAMED_ZONES and self.schema_prefix
            else None
        )
        return Table(self.spark, self.path(zone, name), partition_by, view)

    def model(self, name: str) -> Table:
        """Return the table for an intermediate or mart model."""
        return self.table(MODEL_LAYERS[name], name, *_MODEL_PARTITIONS.get(name, ()))

    @cached_property
    def schema_prefix(self) -> str | None:
        """The lake's registered schema prefix, or None. If one is registered, missing catalog schemas are created."""
        prefix_file = Location(self.spark, self.path(_PREFIX_FILE))
        if not prefix_file.exists():
            return None
        prefix = prefix_file.read_text()
        for schema in (f"{prefix}_{zone}" for zone in NAMED_ZONES):
            # Dropping a schema deletes its location, so keep it separate from the table data.
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self.path('schemas', schema)}'"
            )
        return prefix

    def name(self, schema_prefix: str) -> None:
        """Register the schema prefix, so publishing a table here also updates the view <prefix>_<zone>.<table>."""
        if not (schema_prefix.isascii() and schema_prefix.isidentifier()):
            raise ValueError(f"{schema_prefix!r} can't begin the name of a schema")
        if self.schema_prefix is None:
            Location(self.spark, self.path(_PREFIX_FILE)).write_text(schema_prefix)
            del self.schema_prefix
        if self.schema_prefix != schema_prefix:
            raise ValueError(
                f"{self.root} is already published under the prefix {self.schema_prefix}"
            )

    def report(self, name: str) -> Table:
        """Return the table for a stored report."""
        return self.table("reports", name)

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and return its stored rows."""
        return self.report(name).replace(df).read()

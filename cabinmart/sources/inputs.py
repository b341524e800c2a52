"""The input tables: raw loads, pending updates, delivered files and the city list."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.functions.clock import timestamp_ntz_literal
from cabinmart.functions.parsing import to_utc_timestamp_ntz
from cabinmart.sources.files import Location
from cabinmart.sources.schemas import INPUT_SCHEMAS, SOURCES
from cabinmart.sources.tables import Table

# Any job that takes an input folder also accepts "catalog:<schema>" to read from a Spark catalog schema.
CATALOG_PREFIX = "catalog:"

_CATALOG_LOAD_TIME = "_ingested_at"


class Inputs:
    """Input tables by name, such as `inputs["raw_orders"]`. Tables are opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Inputs:
        """Open the tables in a folder, or in a catalog schema if `data_dir` starts with the catalog prefix."""
        if data_dir.startswith(CATALOG_PREFIX):
            return cls.from_catalog(spark, data_dir.removeprefix(CATALOG_PREFIX))
        return cls.from_folder(spark, data_dir)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Inputs:
        """Read `<data_dir>/<name>.parquet`, falling back to the ingested table in `<data_dir>/raw`."""

        def open_table(name: str) -> DataFrame:
            parquet_path = Location(spark, data_dir) / f"{name}.parquet"
            if parquet_path.exists():
                return spark.read.schema(INPUT_SCHEMAS[name]).parquet(parquet_path.uri)
            raw_table = Table(spark, f"{data_dir}/raw/{name}")
            if raw_table.exists():
                return raw_table.read()
            raise FileNotFoundError(
                f"Found neither {parquet_path.uri} nor {raw_table.path}"
            )

        return cls(open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Inputs:
        """Read a catalog schema whose six raw tables use the source systems' table and column names."""
        return cls(
            lambda name: spark.sql(
                f"SELECT * FROM {_catalog_relation(spark, schema, name)}"
            )
        )

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(lambda name: tables[name] if name in tables else self[name])

    def loaded_by(self, day: date) -> Inputs:
        """Return the inputs with orders and trips as of the end of a UTC day. Master data is not filtered."""
        before_cutoff = F.col("ingested_at") < timestamp_ntz_literal(day + timedelta(1))
        return self.replacing(
            raw_orders=self["raw_orders"].where(before_cutoff),
            raw_trips=self["raw_trips"].where(before_cutoff),
        )


def filter_loaded_since(df: DataFrame, day: date | None) -> DataFrame:
    """Return the rows ingested on or after a UTC day, or all rows if `day` is None."""
    return df.where(F.col("ingested_at") >= timestamp_ntz_literal(day)) if day else df


def input_relation(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's SQL relation for use in the FROM clause of a persistent view."""
    if data_dir.startswith(CATALOG_PREFIX):
        return _catalog_relation(spark, data_dir.removeprefix(CATALOG_PREFIX), name)
    parquet_path = Location(spark, data_dir) / f"{name}.parquet"
    return (
        f"parquet.`{parquet_path.uri}`"
        if parquet_path.exists()
        else Table(spark, f"{data_dir}/raw/{name}").as_sql()
    )


def _catalog_relation(spark: SparkSession, schema: str, name: str) -> str:
    source = next((source for source in SOURCES if source.table == name), None)
    if source is None:
        return f"{schema}.{name}"
    table = f"{schema}.`{source.name}`"
    columns = [
        f"try_cast(`{field.header}` AS {field.raw_type}) AS {field.column}"
        for field in source.expected
    ]
    is_timestamp_ntz = (
        dict(spark.table(table).dtypes)[_CATALOG_LOAD_TIME] == "timestamp_ntz"
    )
    load_time = (
        _CATALOG_LOAD_TIME
        if is_timestamp_ntz
        else to_utc_timestamp_ntz(_CATALOG_LOAD_TIME)
    )
    return f"(SELECT {', '.join(columns)}, {load_time} AS ingested_at FROM {table})"

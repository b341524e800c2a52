"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job leaves readers with a partial table
and a merge with nothing to resume from. Here each write goes to a new directory, and a numbered manifest
then lists the directories that make up the table:

    fct_orders/_versions/000000002.json
    fct_orders/_versions/write=20250730T0100.../order_service_date=2025-07-01/part-....parquet
    fct_orders/_versions/write=20250731T0100.../order_service_date=2025-07-30/part-....parquet

Spark skips directories that begin with an underscore, so reading the table path directly cannot mix
versions. Files are never modified or deleted in place. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabinmart.runtime import SKEW_JOIN_SETTINGS, sized_for, sql_defaults
from cabinmart.sources.files import Location, unique_name

# Partition values as strings, one per partition column.
Partition = tuple[str | None, ...]

# Writing many partitions has per-file overhead, so spread even small datasets across all cores.
PARTITIONED_WRITE_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_EVOLVED_KEY = "older_files_lack_columns"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Jobs record progress metadata in `notes`, which persists until a full overwrite."""

    number: int
    schema: StructType
    partition_by: list[str]
    folders: list[str]
    notes: dict

    def only(self, predicate: Callable[[Partition], bool]) -> TableVersion:
        """Return a copy of this version with only the partitions that match `predicate`."""
        return dataclasses.replace(
            self,
            folders=[
                name for name in self.folders if predicate(_parse_partition(name))
            ],
        )

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        fields = json.loads(text)
        return cls(**{**fields, "schema": StructType.fromJson(fields["schema"])})


_EMPTY_VERSION = TableVersion(
    number=0, schema=StructType(), partition_by=[], folders=[], notes={}
)


class Table:
    """A versioned table at `path`. `partition_by` applies to this instance's writes; `view` is its SQL view name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        view: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.view = view
        self._versions = Location(spark, path) / "_versions"
        self._last_seen: TableVersion | None = None

    def exists(self) -> bool:
        return self.current().number > 0

    def current(self) -> TableVersion:
        """Return the latest published version, or an empty version 0 before the first write."""
        if (
            self._last_seen is None
            or self._file_of(self._last_seen.number + 1).exists()
        ):
            manifests = self._versions.glob("*.json")
            self._last_seen = (
                TableVersion.from_json((self._versions / manifests[-1]).read_text())
                if manifests
                else _EMPTY_VERSION
            )
        return self._last_seen

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, by default the current one. The result is isolated from later writes."""
        version = version or self.current()
        if version.number == 0:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        if not version.folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in version.schema
            ]
            return self.spark.range(0).select(null_cols)
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self._versions.uri
        )
        with sql_defaults(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            df = reader.parquet(
                *(f"{self._versions.uri}/{name}" for name in version.folders)
            )
        return df.select(version.schema.names)

    def sizes(self) -> dict[Partition, int]:
        """Return the size in bytes of each partition in the current version."""
        return {
            _parse_partition(name): (self._versions / name).size()
            for name in self.current().folders
        }

    def as_sql(self) -> str:
        """Build a SQL subquery that reads the current version, for use in catalog views."""
        version = self.current()
        schema_evolved = version.notes.get(_SCHEMA_EVOLVED_KEY, False)
        relation = f"parquet.`{self._versions.uri}/{{{','.join(version.folders)}}}`"
        source_clause = f"FROM {relation} WITH (basePath = '{self._versions.uri}', mergeSchema = {schema_evolved})"
        if not version.folders:
            source_clause, stored_cols = "LIMIT 0", []
        else:
            stored_cols = (
                self.spark.sql(f"SELECT * {source_clause}").columns
                if schema_evolved
                else version.schema.names
            )
        quoted_cols = {name: f"`{name}`" for name in stored_cols}
        select_list = ", ".join(
            f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in version.schema
        )
        return f"(SELECT {select_list} {source_clause})"

    def draft(
        self, df: DataFrame, notes: dict | None = None, arranged: bool = False
    ) -> TableVersion:
        """Write `df` as an uncommitted version, which is invisible to readers until it is published.

        Rows are shuffled by the partition columns unless `arranged` indicates they are already partitioned.
        """
        version_number = self.current().number + 1
        return TableVersion(
            version_number,
            df.schema,
            self.partition_by,
            self._write(df, arranged),
            notes or {},
        )

    def publish(self, version: TableVersion) -> Table:
        """Commit a version and update the view. Fails if another version was published since it was drafted."""
        pending_manifest = self._versions / f"{unique_name()}.pending"
        pending_manifest.write_text(version.to_json())
        pending_manifest.move_to(self._file_of(version.number))
        self._last_seen = version
        self.point_view()
        return self

    def point_view(self) -> None:
        """Update the table's view, if it has one, to read the current version."""
        if self.view:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.view} AS SELECT * FROM {self.as_sql()}"
            )

    def replace(self, df: DataFrame, notes: dict | None = None) -> Table:
        """Overwrite the entire table with `df`."""
        return self.publish(self.draft(df, notes))

    def overwrite_partitions(self, df: DataFrame, notes: dict | None = None) -> Table:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite), so loads are idempotent.

        `df` may add columns, which read as null in other partitions. It is not shuffled, so it should have
        been read partition by partition.
        """
        base, draft = self._draft_addition(df, notes, arranged=True)
        written_partitions = {_parse_partition(folder) for folder in draft.folders}
        retained = base.only(lambda partition: partition not in written_partitions)
        return self.publish(
            dataclasses.replace(draft, folders=retained.folders + draft.folders)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        predicate: Callable[[Partition], bool],
        notes: dict | None = None,
        arranged: bool = False,
    ) -> Table:
        """Replace the partitions matching `predicate` with `df`, dropping those for which `df` has no rows."""
        base, draft = self._draft_addition(df, notes, arranged)
        retained, out_of_scope = (
            version.only(lambda partition: not predicate(partition)).folders
            for version in (base, draft)
        )
        if out_of_scope:
            raise ValueError(
                f"Rows lie outside the partitions to replace, such as in {out_of_scope[0]}"
            )
        return self.publish(
            dataclasses.replace(draft, folders=retained + draft.folders)
        )

    def _file_of(self, version_number: int) -> Location:
        return self._versions / f"{version_number:09d}.json"

    def _draft_addition(
        self, df: DataFrame, notes: dict | None = None, arranged: bool = False
    ) -> tuple[TableVersion, TableVersion]:
        base = self.current()
        if base.folders and base.partition_by != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {base.partition_by}, not by {self.partition_by}"
            )
        schema = _merge_schemas(base.schema, df.schema)
        notes = (
            base.notes
            | (notes or {})
            | (
                {_SCHEMA_EVOLVED_KEY: True}
                if base.folders and schema != base.schema
                else {}
            )
        )
        return base, TableVersion(
            base.number + 1, schema, self.partition_by, self._write(df, arranged), notes
        )

    def _write(self, df: DataFrame, arranged: bool) -> list[str]:
        name = f"write={unique_name()}"
        target = self._versions / name
        if not self.partition_by:
            with sized_for(df), sql_defaults(self.spark, SKEW_JOIN_SETTINGS):
                df.write.parquet(target.uri)
            return [name]
        if not arranged:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        with sized_for(df), sql_defaults(self.spark, PARTITIONED_WRITE_SETTINGS):
            df.write.partitionBy(*self.partition_by).parquet(target.uri)
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return [f"{name}/{partition}" for partition in target.glob(pattern)]


def _parse_partition(folder: str) -> Partition:
    values = (part.split("=", 1)[1] for part in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ValueError if a column's type has changed."""
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if field.name in types and types[field.name] != field.dataType.simpleString():
            raise ValueError(
                f"Column {field.name} is {types[field.name]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )

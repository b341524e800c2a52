"""Landing zone that stores delivered files unmodified, in one immutable directory per run.

    landing/source=order/ingestion_date=2025-08-01/run_id=daily-1/part-....parquet

Each file is stored as one Parquet row with its full text and declared schema. This preserves the content
byte for byte while avoiding the small files problem.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.functions import csv_text
from cabinmart.functions.clock import timestamp_ntz_literal
from cabinmart.operators.joins import join_aggregate, semi_join, anti_join
from cabinmart.sources.files import Location, TemporaryFolder
from cabinmart.sources.schemas import INPUT_SCHEMAS, AddedColumn, Source

RUN_KEY = ["source_name", "ingestion_date", "run_id"]

_FOLDER_LEVELS = ("source", "ingestion_date", "run_id")
_MAX_NAME_LENGTH = 255 - len("run_id=")
_STORED_SCHEMA = f"{INPUT_SCHEMAS['extract_files']}, landed_at timestamp_ntz, source string, sent_run_id string"


class LandingZone:
    """Landed runs under a root path. Only partitions in the ingestion date range (default: all) are read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first_date: date | None = None,
        last_date: date | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._first_date = str(first_date or date.min)
        self._last_date = str(last_date or date.max)

    def read(self) -> DataFrame:
        """Read the landed files, including `landed_at` and the partition values `source` and `run`."""
        partition_paths = [(self._root / folder).uri for folder in self._day_folders()]
        reader = self._spark.read.schema(_STORED_SCHEMA)
        landed_df = (
            reader.option("basePath", self._root.uri) if partition_paths else reader
        ).parquet(*partition_paths)
        return landed_df.withColumnRenamed("run_id", "run").withColumnRenamed(
            "sent_run_id", "run_id"
        )

    def too_late(self, deliveries_df: DataFrame) -> DataFrame | None:
        """Return deduplicated late-arriving files missing from already landed runs, or None if there are none."""
        if not self._day_folders():
            return None
        late_df = anti_join(
            self._by_landed_run(deliveries_df, "left_semi"), self.read(), "file_id"
        )
        return (
            None
            if late_df.isEmpty()
            else late_df.select(deliveries_df.columns).dropDuplicates(["file_id"])
        )

    def land(self, deliveries_df: DataFrame, landed_at: datetime) -> None:
        """Write the runs that have not landed yet, deduplicated by `file_id`.

        Runs are written to a temporary directory and then moved into place, so each is committed atomically.
        """
        if self._day_folders():
            deliveries_df = self._by_landed_run(deliveries_df, "left_anti")
        files_df = _deduplicate_files(deliveries_df).withColumns(
            {
                "source": _folder_name("source_name"),
                "run_id": _folder_name("run_id"),
                "sent_run_id": F.col("run_id"),
                "landed_at": timestamp_ntz_literal(landed_at),
            }
        )
        temp_dir = TemporaryFolder(self._root, "_incoming")
        files_df.write.mode("append").partitionBy(*_FOLDER_LEVELS).parquet(temp_dir.uri)
        for run_path in temp_dir.glob(
            "/".join(f"{level}=*" for level in _FOLDER_LEVELS)
        ):
            (temp_dir / run_path).move_to(self._root / run_path)

    def _day_folders(self) -> list[str]:
        folders = self._root.glob("source=*/ingestion_date=*")
        return [
            folder
            for folder in folders
            if self._first_date <= folder.rpartition("=")[2] <= self._last_date
        ]

    def _by_landed_run(self, deliveries_df: DataFrame, how: str) -> DataFrame:
        return join_aggregate(
            deliveries_df, self.read().select(RUN_KEY).distinct(), RUN_KEY, how
        )


def _deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate by `file_id`, finding duplicate IDs first so that only those files' text is shuffled."""
    duplicate_ids_df = files_df.groupBy("file_id").count().where(F.col("count") > 1)
    deduplicated_df = semi_join(files_df, duplicate_ids_df, "file_id").dropDuplicates(
        ["file_id"]
    )
    return anti_join(files_df, duplicate_ids_df, "file_id").unionByName(deduplicated_df)


def read_records(
    files_df: DataFrame,
    source: Source,
    *extra_cols: Column | str,
    added: Sequence[AddedColumn] = (),
) -> DataFrame:
    """Parse a source's files into one row per CSV record, mapping raw table columns by header name.

    An `added` column is read only from files that declare it.
    """
    base_fields = {
        field.column: field for field in (*source.expected, *source.optional)
    }
    added_fields = {
        col.column: col
        for col in added
        if col.column not in base_fields or col.backfill is not None
    }
    output_fields = list((base_fields | added_fields).values())
    text = F.col("csv_text")
    positions = F.array(
        *(F.array_position("header", field.header) for field in output_fields)
    )
    records_df = (
        files_df.withColumn(
            "header", csv_text.split_fields(csv_text.extract_header(text))
        )
        .withColumn("positions", positions)
        .withColumn("line", F.explode(csv_text.extract_record_lines(text)))
        .withColumn("fields", csv_text.split_fields(F.col("line")))
    )
    columns = []
    for index, field in enumerate(output_fields):
        value = csv_text.field_at(F.col("fields"), F.col("positions")[index])
        if field.column in added_fields:
            value = F.when(
                F.array_contains("declared_columns.column_name", field.header), value
            )
            if field.backfill is not None:
                columns.append(value.isNull().alias(field.flag))
                value = F.coalesce(value, F.lit(field.backfill))
        elif field.raw_type == "bigint":
            value = csv_text.parse_id(value)
        columns.append(value.alias(field.column))
    return records_df.select(*columns, *extra_cols)


def _folder_name(column: str) -> Column:
    """Return the value if it is a safe directory name (Spark escapes it as needed), or else its SHA-256 hash.

    Unsafe values are empty, too long or not printable ASCII, start with a reserved prefix, or contain a
    character that would terminate a path list.
    """
    has_safe_chars = F.col(column).rlike(r"\A(?!~|__HIVE)[ -~&&[^,}`]]+\z")
    within_limit = (
        F.length(column) + 2 * F.regexp_count(column, F.lit(r"[^\w.+ -]"))
        <= _MAX_NAME_LENGTH
    )
    return F.when(has_safe_chars & within_limit, F.col(column)).otherwise(
        F.concat(F.lit("~"), F.sha2(column, 256))
    )

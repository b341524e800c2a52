"""Idempotent streaming sinks. Replaying a batch, such as after a restart, does not change the output."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabinmart.sources.files import Location, TemporaryFolder
from cabinmart.streaming.runner import MAX_FILE_AGE_OPTIONS, StreamJob

# Batch ID assigned to data that predates the stream.
INITIAL_BATCH_ID = -1

_MERGED_BATCH_KEY = "merged_batch"
_MAX_UNMERGED_BATCHES = 256


class AppendOnlyTable:
    """A plain append-only Parquet table with one atomically committed partition per batch."""

    def __init__(self, job: StreamJob, name: str):
        self._spark = job.lake.spark
        self._root = Location(self._spark, job.table(name).path)

    def folder(self, batch_id: int) -> Location:
        return self._root / f"batch={batch_id}"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.folder(batch_id + 1).exists():
            raise RuntimeError(
                f"{self._root.uri} is ahead of its stream's checkpoint, which may have been lost."
            )
        # A replayed batch must still be evaluated so that Spark updates its state store.
        temp_dir = TemporaryFolder(self._root, "_incoming")
        batch_df.write.parquet((temp_dir / "rows").uri)
        if not self.folder(batch_id).exists():
            (temp_dir / "rows").move_to(self.folder(batch_id))
        temp_dir.remove()

    def read(self, *folders: Location) -> DataFrame:
        """Read the given batch directories (default: all), including the `batch` partition column."""
        paths = [folder.uri for folder in folders] or [self._root.uri]
        return self._spark.read.option("basePath", self._root.uri).parquet(*paths)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read the table as a streaming source for a downstream step."""
        return (
            self._spark.readStream.schema(schema)
            .options(**MAX_FILE_AGE_OPTIONS)
            .parquet(f"{self._root.uri}/batch=*")
        )


class MergeOnReadTable:
    """A merge-on-read table. `merge_fn` resolves current rows from base rows and changes, each tagged with `batch`.

    Each batch writes only its changes, which are merged at read time. Changes are compacted once they are as large
    as the base table, so rewrite cost is proportional to change volume regardless of key distribution.
    """

    def __init__(
        self, job: StreamJob, name: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._merged = job.table(name)
        self._changes = AppendOnlyTable(job, f"{name}_changes")
        self._merge = merge_fn

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._changes.store(changes_df, batch_id)
        unmerged_sizes = [folder.size() for folder in self._unmerged()]
        if unmerged_sizes and (
            len(unmerged_sizes) > _MAX_UNMERGED_BATCHES
            or sum(unmerged_sizes) >= sum(self._merged.sizes().values())
        ):
            self._merged.replace(self.read(), {_MERGED_BATCH_KEY: batch_id})

    def read(self) -> DataFrame:
        unmerged_folders = self._unmerged()
        if not unmerged_folders:
            return self._merged.read()
        df = self._changes.read(*unmerged_folders)
        if self._merged.exists():
            base_df = self._merged.read().withColumn("batch", F.lit(INITIAL_BATCH_ID))
            df = df.unionByName(base_df.select(df.columns))
        return self._merge(df).drop("batch")

    def _unmerged(self) -> list[Location]:
        first_batch_id = (
            self._merged.current().notes.get(_MERGED_BATCH_KEY, INITIAL_BATCH_ID) + 1
        )
        return list(
            takewhile(Location.exists, map(self._changes.folder, count(first_batch_id)))
        )

"""Read input tables as streams and run the streaming queries that write a job's output tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabinmart.runtime import sql_defaults
from cabinmart.sources.lake import Lake
from cabinmart.sources.schemas import INPUT_SCHEMAS
from cabinmart.sources.tables import Table

# By default, Spark silently skips a new file whose modification time is over a week older than the newest file's.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum number of files per micro-batch and the trigger interval.

    Without `poll_seconds`, the stream processes all available data and stops. The next run resumes from the checkpoint.
    """

    files_per_batch: int = 10_000
    poll_seconds: float | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamStep(NamedTuple):
    """A streaming DataFrame and its `foreachBatch` handler. The last batch may be replayed after a restart."""

    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    output_mode: str = "append"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its input, output and checkpoint locations."""

    name: str
    data_dir: str
    lake: Lake
    pace: TriggerConfig = AVAILABLE_NOW

    def read(self, input_table: str) -> DataFrame:
        """Read an input table as a file stream, oldest files first."""
        options = {
            "maxFilesPerTrigger": self.pace.files_per_batch,
            **MAX_FILE_AGE_OPTIONS,
        }
        reader = self.lake.spark.readStream.schema(INPUT_SCHEMAS[input_table]).options(
            **options
        )
        # A literal path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.data_dir}/{{{input_table}.parquet}}")

    def table(self, name: str, *partition_by: str) -> Table:
        return self.lake.table(f"streams/{self.name}", name, *partition_by)

    def run(self, *steps: StreamStep) -> None:
        """Run chained steps sequentially until each has caught up, or concurrently when polling."""
        queries = []
        try:
            for step_index, step in enumerate(steps):
                queries.append(self._start(step_index, step))
                if not self.pace.poll_seconds:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()

    def _start(self, step_index: int, step: StreamStep) -> StreamingQuery:
        poll_seconds = self.pace.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        checkpoint = self.lake.path(
            "streams", self.name, "_checkpoints", str(step_index)
        )
        writer = step.stream.writeStream.outputMode(step.output_mode).option(
            "checkpointLocation", checkpoint
        )
        with sql_defaults(self.lake.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger).foreachBatch(step.store).start()

"""Read corpus tables and apply vectorized functions to their text in size-bounded batches."""

from __future__ import annotations

import os
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.llm.batches import SLICE_BYTES, iter_slices
from cabinmart.sources.files import unique_name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tokenizer_file(name: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against the TOKENIZER_DIR environment variable."""
    return (Path(os.environ.get("TOKENIZER_DIR", "")) / name).read_bytes()


def row_key() -> Column:
    """Return the join key for matching results to documents. A text hash disambiguates null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("mark")
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any existing column name."""
    return "_" * (1 + max(map(len, df.columns)))


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Overwrite `text` where `new_text` is not null, and update `n_chars` for those rows if the column exists."""
    tmp_col = unique_column_name(docs)
    updates = {"text": F.coalesce(tmp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(tmp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(tmp_col, new_text).withColumns(updates).drop(tmp_col)


def choose_num_tasks(spark: SparkSession, num_work_units: int) -> int:
    """Return the task count for expensive work: one per work unit, capped at the cluster's useful parallelism."""
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        8 * spark.sparkContext.defaultParallelism,
    )
    return max(1, min(num_work_units, max_tasks))


def apply_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF, in slices of about `size` bytes."""
    ship_library()

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, size):
                yield func(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return process_batches.asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` over record batches sliced to about 1 MB of the `text` column each."""
    ship_library()
    return df.mapInArrow(
        lambda batches: func(
            batch[s] for batch in batches for s in iter_slices(batch["text"])
        ),
        schema,
    )


def ship_library() -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    _ship_to_context(SparkSession.active().sparkContext)


@cache
def _ship_to_context(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    staging_dir = Path(SparkFiles.getRootDirectory()) / unique_name()
    staging_dir.mkdir()
    with zipfile.ZipFile(
        staging_dir / f"{package_dir.name}-{staging_dir.name}.zip", "w"
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    context.addPyFile(archive.filename)

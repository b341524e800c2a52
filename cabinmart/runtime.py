"""Shared scratch space, lineage truncation, Spark tuning and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabinmart.sources.files import Location, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Split skewed join partitions even if that adds a downstream shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Shuffle files are never read again once the output is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Parquet or shuffle data can expand more than 10x in a task's sort buffer or hash table.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    **SKEW_JOIN_SETTINGS,
}
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LARGE_TABLE_BYTES = 32 << 20
_BYTES_PER_PARTITION = 8 << 20

# Spark's default size estimate for a catalog table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Number of active contexts using each setting applied by `sql_defaults`, keyed by session and setting name.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()

_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors can access and which survives executor loss."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cabinmart-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    return _new_scratch_folder(spark).uri


def _new_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, get_shared_folder(spark)), "cabinmart")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and, unlike a checkpoint, gives the optimizer
    accurate size statistics, so the result is broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    folder = _new_scratch_folder(spark)
    path = f"{folder.uri}/rows"
    with sql_defaults(spark, SKEW_JOIN_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized] = folder
    return materialized


def release_materialized(*materialized: DataFrame) -> None:
    """Delete the scratch files backing results of `materialize`. The DataFrames must not be read afterwards."""
    for df in materialized:
        _materialized_folders.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def sql_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not explicitly configured on the session.

    Contexts may overlap, including across threads. A setting is unset when the last context using it exits.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def sized_for(*read: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the largest source table to keep task sizes bounded.

    Adaptive execution coalesces shuffle partitions but never adds any, so with a fixed partition count each task
    sorts a fixed fraction of the table and eventually spills. Tuning is skipped for small tables.
    """
    spark = read[0].sparkSession
    size_bytes = max(map(_largest_table_bytes, read))
    if size_bytes <= _LARGE_TABLE_BYTES:
        yield
        return
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size_bytes / _BYTES_PER_PARTITION),
    )
    with sql_defaults(
        spark,
        _SMALL_TASK_SETTINGS
        | _COMPRESSION_SETTINGS
        | {_INITIAL_PARTITIONS_KEY: str(num_partitions)},
    ):
        with _setting_ref_counts_lock:
            # Another active context may have set the partition count for a smaller table.
            if (
                _setting_ref_counts[spark, _INITIAL_PARTITIONS_KEY]
                and int(spark.conf.get(_INITIAL_PARTITIONS_KEY)) < num_partitions
            ):
                spark.conf.set(_INITIAL_PARTITIONS_KEY, str(num_partitions))
        yield


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with tuned task sizes if it reads a large table; otherwise return it unchanged."""
    if not is_large(rows):
        return rows
    with sized_for(rows):
        return materialize(rows)


def is_large(rows: DataFrame) -> bool:
    """Return whether the DataFrame reads a table large enough to need task size tuning."""
    return _largest_table_bytes(rows) > _LARGE_TABLE_BYTES


def _largest_table_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        node.stats().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

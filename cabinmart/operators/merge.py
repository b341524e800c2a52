"""Upserts by key: update or insert, never delete."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.operators.joins import (
    is_broadcastable,
    range_pruned_semi_join,
    union_all,
    anti_join,
    anti_join_null_safe,
)
from cabinmart.runtime import cached, materialize
from cabinmart.sources.tables import Table

# Merge precedence, lowest to highest, among rows with the same key in the same partition.
_STORED, _LEAVING, _CHANGED = range(3)
_ROWS_PER_TASK = 1_000_000


def latest_per_key(
    changes_df: DataFrame, key: str, sequence_col: str = "update_id"
) -> DataFrame:
    """Return the row with the highest sequence number for each key.

    Unlike a ranking window, an aggregate partially reduces frequently updated keys before the shuffle.
    """
    value_cols = [name for name in changes_df.columns if name != key]
    return (
        changes_df.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), sequence_col).alias("row"))
        .select(key, "row.*")
    )


def apply_updates(rows: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Replace all rows of each updated key with its latest update, and insert new keys."""
    latest_df = latest_per_key(updates_df, key).drop("update_id")
    return (
        anti_join(rows, updates_df, key)
        .unionByName(latest_df, allowMissingColumns=True)
        .select(rows.columns)
    )


def upsert(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `changes_df` plus the existing rows for all other keys.

    Keys are compared with null-safe equality, so merging the same changes again never adds rows.
    """
    return anti_join_null_safe(existing_df, changes_df, keys).unionByName(
        changes_df, allowMissingColumns=True
    )


def merge_into(
    table: Table, changes_df: DataFrame, keys: Sequence[str], notes: dict | None = None
) -> Table:
    """Upsert into an unpartitioned table, creating it if it doesn't exist."""
    if not table.exists():
        return table.replace(changes_df, notes)
    with cached(changes_df):
        merged_df = upsert(table.read(), changes_df, keys).hint("rebalance")
        return table.replace(merged_df, table.current().notes | (notes or {}))


def merge_into_partitions(
    table: Table,
    changes_df: DataFrame,
    key: str,
    candidate_partitions: set[str | None] | None = None,
    notes: dict | None = None,
) -> Table:
    """Upsert by key, rewriting only the partitions where rows are added, updated or moved out.

    Existing rows with a null key are dropped, since no change could ever match them. If given,
    `candidate_partitions` limits the search and must include every partition that can hold null or changed keys.
    """
    changes_df = materialize(changes_df)
    candidates_df = (
        table.read()
        if candidate_partitions is None
        else read_partitions(table, candidate_partitions)
    )
    merge_cols = [*table.partition_by, key]
    can_broadcast = is_broadcastable(changes_df.select(key))
    superseded_df = range_pruned_semi_join(candidates_df, changes_df, key).select(
        merge_cols
    )
    if not can_broadcast:
        superseded_df = materialize(superseded_df)
    null_key_df = candidates_df.where(F.col(key).isNull())
    affected_partitions = get_partition_values(
        table,
        union_all(
            df.select(merge_cols) for df in (changes_df, superseded_df, null_key_df)
        ),
    )
    existing_df = read_partitions(table, affected_partitions).dropna(subset=key)
    if can_broadcast:
        merged_df = changes_df.unionByName(anti_join(existing_df, changes_df, key))
    else:
        merged_df = _merge_by_partition(
            existing_df, superseded_df, changes_df, *merge_cols
        )
    return table.replace_partitions(
        merged_df,
        lambda partition: partition[0] in affected_partitions,
        notes,
        arranged=not can_broadcast,
    )


def _merge_by_partition(
    existing_df: DataFrame,
    superseded_df: DataFrame,
    changes_df: DataFrame,
    partition_col: str,
    key: str,
) -> DataFrame:
    """Return the changes plus the existing rows that aren't superseded, repartitioned for writing.

    A join would shuffle the existing rows by key, and the write would shuffle them again by partition. Sending
    each superseded key to its partition as a tombstone lets one shuffle serve both steps.
    """
    precedence = F.col("_role")
    tagged_df = changes_df.withColumn("_role", F.lit(_CHANGED)).unionByName(
        existing_df.withColumn("_role", F.lit(_STORED))
    )
    tagged_df = tagged_df.unionByName(
        superseded_df.withColumn("_role", F.lit(_LEAVING)), allowMissingColumns=True
    )
    salted_df = tagged_df.withColumn(
        "_share", _partition_salt(tagged_df, partition_col, key)
    ).repartition(partition_col, "_share")
    ranked_df = salted_df.withColumn(
        "_highest",
        F.max(precedence).over(Window.partitionBy(partition_col, "_share", key)),
    )
    return ranked_df.where(
        (precedence == F.col("_highest")) & (precedence != _LEAVING)
    ).select(changes_df.columns)


def _partition_salt(rows: DataFrame, partition_col: str, key: str) -> Column:
    """Return a salt that spreads a large partition's keys across tasks. The salt is 0 for small partitions."""
    partition_value = F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
    large_partitions = dict(
        rows.groupBy(partition_value)
        .count()
        .where(F.col("count") > _ROWS_PER_TASK)
        .collect()
    )
    if not large_partitions:
        return F.lit(0)
    bucket_counts = [
        math.ceil(count / _ROWS_PER_TASK) for count in large_partitions.values()
    ]
    num_buckets = F.try_element_at(
        F.map_from_arrays(F.lit(list(large_partitions)), F.lit(bucket_counts)),
        partition_value,
    )
    return F.pmod(F.xxhash64(key), F.coalesce(num_buckets, F.lit(1)))


def get_partition_values(table: Table, rows: DataFrame) -> set[str | None]:
    """Return the distinct values in `rows` of the table's single partition column, as strings (one per directory)."""
    (partition_col,) = table.partition_by
    return {
        value
        for (value,) in rows.select(partition_col)
        .distinct()
        .select(F.col(partition_col).cast("string"))
        .collect()
    }


def read_partitions(table: Table, partition_values: set[str | None]) -> DataFrame:
    """Read the given partitions without listing the other partition directories."""
    return table.read(
        table.current().only(lambda partition: partition[0] in partition_values)
    )

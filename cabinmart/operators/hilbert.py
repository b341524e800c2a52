"""Hilbert curve clustering, so that each file covers a narrow range of several columns at once.

Z-ordering has the same goal, but its curve is discontinuous, and a file spanning a discontinuity covers wide ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.operators.joins import clear_output_partitioning
from cabinmart.operators.running import with_preceding_aggregates


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], num_files: int
) -> dict[str, list]:
    """Return equal-frequency bucket boundaries per column over all rows, with enough buckets for `num_files` files."""
    num_buckets = 2 ** (math.ceil(math.log2(num_files) / len(columns)) + 2)
    string_cols = [name for name in columns if dict(df.dtypes)[name] == "string"]
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantile_exprs = (
        F.percentile_approx(name, probabilities).alias(name)
        for name in columns
        if name not in string_cols
    )
    quantiles = df.agg(F.count("*"), *quantile_exprs).first()
    return {
        name: (
            _text_quantiles(df, name, num_buckets)
            if name in string_cols
            else quantiles[name] or []
        )
        for name in columns
    }


def _text_quantiles(df: DataFrame, column: str, num_buckets: int) -> list[str]:
    """Return the values whose cumulative count reaches a bucket boundary, since Spark has no string quantiles."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).count().withColumn("all", F.lit(True))
    )
    cumulative_df = with_preceding_aggregates(
        counts_df, ["all"], column, F.left(column, F.lit(2)), "count", F.sum
    )
    rows_before = F.coalesce("before_block", F.lit(0)) + F.coalesce(
        "before_in_block", F.lit(0)
    )
    first_bucket, last_bucket = (
        F.floor(num_buckets * count / F.col("whole_key"))
        for count in (rows_before, rows_before + F.col("count"))
    )
    return sorted(
        value
        for (value,) in cumulative_df.where(
            first_bucket < F.least(last_bucket, F.lit(num_buckets - 1))
        )
        .select(column)
        .collect()
    )


def sort_by_hilbert_curve(
    df: DataFrame,
    boundaries: Mapping[str, list],
    tasks: int,
    partition_cols: Sequence[str] = (),
    splittable: Column | bool = True,
) -> DataFrame:
    """Range-partition into `tasks` partitions, sorted by `partition_cols` and then by Hilbert index.

    Rows with the same `partition_cols` values stay in one partition unless they are `splittable`.
    """
    axes = {
        f"_slice_{column}": _bucket_index(F.col(column), splits)
        for column, splits in boundaries.items()
    }
    num_bits = max(1, *(len(splits).bit_length() for splits in boundaries.values()))
    # The coalesce breaks whole-stage codegen, so the binary search and the Hilbert index are compiled separately.
    indexed_df = _with_hilbert_index(
        clear_output_partitioning(df.withColumns(axes)), list(axes), num_bits
    )
    # Use the row hash as a tiebreaker so that a heavily skewed Hilbert index is still split across files.
    range_keys = [
        F.when(F.lit(splittable), key)
        for key in (F.col("_position"), F.xxhash64(*df.columns))
    ]
    partitioned_df = indexed_df.select(*df.columns, "_position").repartitionByRange(
        tasks, *partition_cols, *range_keys
    )
    return partitioned_df.sortWithinPartitions(*partition_cols, "_position").drop(
        "_position"
    )


def _with_hilbert_index(df: DataFrame, axes: Sequence[str], num_bits: int) -> DataFrame:
    """Add the Hilbert index `_position` from integer coordinates (Skilling, "Programming the Hilbert curve", 2004).

    Starting at the most significant bit, the lower bits are inverted or swapped to match the curve's orientation.
    Interleaving the resulting bits gives the index in Gray code, which is then decoded.
    """
    first_axis = axes[0]
    for level in range(num_bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = f"({low_bits_mask} * (shiftright({axis}, {level}) & 1))"
            swap_mask = f"(({first_axis} ^ {axis}) & ({low_bits_mask} - {invert_mask}))"
            updated_axes = {axis: F.expr(f"{axis} ^ {swap_mask}")} | {
                first_axis: F.expr(f"{first_axis} ^ {swap_mask} ^ {invert_mask}")
            }
            df = df.withColumns(updated_axes)

    interleaved_bits = (
        f"shiftleft(bigint(getbit({name}, {level})), {level * len(axes) + offset})"
        for offset, name in enumerate(reversed(axes))
        for level in range(num_bits)
    )
    df = df.withColumn("_position", F.expr(" + ".join(interleaved_bits)))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "_position", F.expr(f"_position ^ shiftright(_position, {shift})")
        )
    return df


def _bucket_index(value: Column, boundaries: list, offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries <= `value`. Nulls go in the first bucket."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    upper_bucket = _bucket_index(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value >= boundaries[mid], upper_bucket).otherwise(
        _bucket_index(value, boundaries[:mid], offset)
    )

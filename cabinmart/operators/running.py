"""Running aggregates, ranks and medians that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.runtime import materialize

# monotonically_increasing_id() stores the row number in this many lower bits and the partition id above them.
_ROW_NUMBER_BITS = 33


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add aggregates of `value_col` over each key's preceding rows and over all of its rows.

    `block` splits a key's rows into contiguous ranges and must be non-decreasing in `order`. Rows are sorted
    only within their block, and only per-block totals are combined across blocks. Keys must not be null.

    Adds `before_block` (preceding blocks), `before_in_block` (preceding rows in the same block) and
    `whole_key` (all rows of the key). The first two are null where there are no such rows.
    """
    blocked_df = materialize(df.withColumn("_block", block))
    preceding_frame = (Window.unboundedPreceding, -1)
    block_totals_df = blocked_df.groupBy(*keys, "_block").agg(
        agg_func(value_col).alias(value_col)
    )
    running_totals_df = block_totals_df.select(
        *keys,
        "_block",
        agg_func(value_col)
        .over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame))
        .alias("before_block"),
        agg_func(value_col).over(Window.partitionBy(*keys)).alias("whole_key"),
    )
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(*preceding_frame)
    )
    joined_df = blocked_df.join(running_totals_df, [*keys, "_block"])
    return joined_df.withColumn(
        "before_in_block", agg_func(value_col).over(block_window)
    ).drop("_block")


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block_width: float,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the exact `median` of each key's non-null values, averaging the middle two for an even count.

    Spark's built-in median holds all of a key's distinct values in one task's memory. This counts each value
    instead and finds the median from cumulative counts, computed in value ranges of `block_width`. Each row
    counts as `weight` occurrences.
    """
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(F.lit(weight)).alias("count"))
    )
    cumulative_df = with_preceding_aggregates(
        counts_df,
        keys,
        value_col,
        F.floor(F.col(value_col) / block_width),
        "count",
        F.sum,
    )
    count_below = F.coalesce("before_block", F.lit(0)) + F.coalesce(
        "before_in_block", F.lit(0)
    )
    is_middle_value = F.col("whole_key").between(
        2 * count_below, 2 * (count_below + F.col("count"))
    )
    return (
        cumulative_df.where(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def with_global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add `rank`, the 1-based position in the given order, and `ranked_rows`, the total row count.

    An unpartitioned window would sort all rows in a single task. This uses a range-partitioned sort, numbers
    the rows within each partition, and adds offsets computed from the per-partition row counts.
    """
    numbered_df = materialize(
        df.orderBy(*order).withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", _ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())

    offsets = [0]
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    row_number = F.col("_position") % (1 << _ROW_NUMBER_BITS)
    rank_cols = {
        "rank": offset + row_number + 1,
        "ranked_rows": F.lit(offsets[-1]).cast("bigint"),
    }
    return numbered_df.withColumns(rank_cols).drop("_position")

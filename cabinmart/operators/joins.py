"""Join and union helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.runtime import materialize_if_large, is_large

_PARTITION_COUNT_UPPER_BOUND = 1 << 24

# Range pruning groups ids into about _ID_CELLS buckets and pushes at most _ID_RANGES ranges down to the scan.
# Gaps of up to _LEAST_ID_GAP ids are too narrow to skip a file.
_ID_CELLS = 4096
_ID_RANGES = 16
_LEAST_ID_GAP = 64

# A key with more than _HOT_KEY_ROWS rows is hot. Only the top _HOT_KEYS are handled separately, since no key
# beyond those can account for a large share of the table.
_HOT_KEY_ROWS, _HOT_KEYS = 10_000, 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to the result of a `groupBy` on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. The aggregate is already partitioned by the key, so Spark would skip its shuffle and
    process a hot key in a single task. This forces another shuffle of the aggregate, the smaller side.
    It is still broadcast if it is small enough.
    """
    return df.join(clear_output_partitioning(agg_df), on, how)


def skew_aware_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, hot_rows: int = _HOT_KEY_ROWS
) -> DataFrame:
    """Left join on a key that may be skewed on either side.

    AQE splits skewed partitions on both sides of an inner join, but only on the left side of a left join. A hot
    key in `right_df` always matches, so its rows can use an inner join. Hot key detection reads only the key
    column and is skipped if `right_df` is broadcastable. With no hot keys, `left_df` is scanned only once.
    """
    hot_keys = (
        [] if is_broadcastable(right_df) else _find_hot_keys(right_df, key, hot_rows)
    )
    if not hot_keys:
        return left_df.join(right_df, key, "left")
    is_hot = F.col(key).isin(hot_keys)
    is_not_hot = F.col(key).isNull() | ~is_hot
    non_skewed_df = left_df.where(is_not_hot).join(right_df.where(~is_hot), key, "left")
    return non_skewed_df.unionByName(
        clear_output_partitioning(
            left_df.where(is_hot).join(right_df.where(is_hot), key)
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()


def _find_hot_keys(df: DataFrame, key: str, hot_rows: int) -> list:
    counts_df = (
        df.dropna(subset=key).groupBy(key).count().where(F.col("count") > hot_rows)
    )
    return [
        value
        for value, _ in counts_df.orderBy(F.desc("count"), key)
        .limit(_HOT_KEYS)
        .collect()
    ]


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregates on their grouping keys with null-safe equality. Key columns come from `left_df`."""
    join_key = F.struct(*keys).alias("_identity")
    return (
        left_df.select("*", join_key)
        .join(right_df.select("*", join_key).drop(*keys), "_identity", how)
        .drop("_identity")
    )


def semi_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left_df` whose key exists in `right_df`. Null keys never match."""
    return _filter_by_keys(left_df, right_df, key, "left_semi")


def anti_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left_df` whose key is null or missing from `right_df`."""
    return _filter_by_keys(left_df, right_df, key, "left_anti")


def find_unmatched_keys(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of `left_df` missing from `right_df`. Shuffles only keys, without skew."""
    # Use a union and aggregate: Spark would push an anti join below the distinct and shuffle every row.
    sides = ((left_df, False), (right_df, True))
    tagged_df = union_all(
        df.select(key, F.lit(is_right).alias("known")) for df, is_right in sides
    ).dropna(subset=key)
    return materialize_if_large(
        tagged_df.groupBy(key)
        .agg(F.max("known").alias("known"))
        .where(~F.col("known"))
        .select(key)
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Like `anti_join`, optimized for mostly matching keys. Avoids shuffling full rows if few keys are unmatched."""
    if is_large(child_df) and not is_broadcastable(parent_df.select(key)):
        unmatched_df = find_unmatched_keys(child_df, parent_df, key).withColumn(
            "_unknown", F.lit(True)
        )
        if is_broadcastable(unmatched_df):
            return (
                child_df.join(unmatched_df, key, "left")
                .where(F.col(key).isNull() | F.col("_unknown"))
                .select(child_df.columns)
            )
    return materialize_if_large(anti_join(child_df, parent_df, key))


def anti_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no match in `right_df` on `columns`, using null-safe equality."""
    join_key = F.struct(*columns).alias("_identity")
    return anti_join(
        left_df.select("*", join_key), right_df.select(join_key), "_identity"
    ).drop("_identity")


def filter_by_id_ranges(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to a few id ranges that cover all ids in `ids_df` and exclude the widest gaps.

    This never removes a row that would match in a join on the id. The bounds are pushed down to the Parquet
    scan, which can then skip most files of a table whose ids increase over time.
    """
    return df.where(id_range_predicate(ids_df, key))


def id_range_predicate(ids_df: DataFrame, key: str) -> Column:
    """Build the predicate for `filter_by_id_ranges`, which can be reused across tables."""
    min_id, max_id = ids_df.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_id - min_id) // _ID_CELLS).bit_length())
    buckets = sorted(
        ids_df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = sorted(
        (curr[1] - prev[2], prev[2], curr[1]) for prev, curr in pairwise(buckets)
    )
    split_points = [
        bound
        for width, *gap_bounds in gaps[1 - _ID_RANGES :]
        if width > _LEAST_ID_GAP
        for bound in gap_bounds
    ]
    bounds = sorted([min_id, max_id, *split_points])
    return F.expr(
        " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


def range_pruned_semi_join(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Like `semi_join`, but skips reading most non-matching rows when the ids are few or clustered."""
    return semi_join(filter_by_id_ranges(left_df, right_df, key), right_df, key)


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str
) -> DataFrame:
    # AQE also won't split a skewed partition if a downstream operator could reuse the join's partitioning.
    return clear_output_partitioning(
        join_aggregate(left_df, right_df.select(key).distinct(), key, how)
    ).select(left_df.columns)


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, using a coalesce that merges no partitions."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)

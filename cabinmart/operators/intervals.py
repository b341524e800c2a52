"""Operators for the coverage, gaps and overlaps of time intervals per key.

Intervals are half-open, [`start`, `end`), with a non-null key and timezone-naive timestamps where `start` < `end`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.clock import (
    timestamp_ntz_literal,
    minutes_between,
    month_of,
    months_since,
    seconds_between,
)
from cabinmart.operators.running import with_preceding_aggregates

# Grid cell widths for the binned range join: 2 hours, about 5 days and about a year.
_CELLS_PER_INTERVAL = 64
_CELL_SECONDS = tuple(7200 * _CELLS_PER_INTERVAL**level for level in range(3))


def to_disjoint_intervals(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return non-overlapping intervals that cover the same time as the input for each key."""
    trimmed_df = _with_covered_until(intervals_df, key).select(
        key, F.greatest("start", "covered_until").alias("start"), "end"
    )
    return trimmed_df.where(F.col("start") < F.col("end"))


def find_gaps(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return every maximal uncovered interval between each key's first start and last end."""
    after_gap_df = _with_covered_until(intervals_df, key).where(
        F.col("covered_until") < F.col("start")
    )
    return after_gap_df.select(
        key, F.col("covered_until").alias("start"), F.col("start").alias("end")
    )


def split_by_month(intervals_df: DataFrame) -> DataFrame:
    """Split intervals at month boundaries and add `month_start`."""
    first_month, last_month = (
        month_of(F.col(bound).cast("date")) for bound in ("start", "end")
    )
    exploded_df = intervals_df.withColumn(
        "_months",
        F.explode(F.sequence(F.lit(0), months_since(first_month, last_month))),
    )
    month_start = F.add_months(first_month, F.col("_months"))
    clipped_df = exploded_df.withColumns(
        {
            "month_start": month_start,
            "start": F.greatest("start", month_start.cast("timestamp_ntz")),
            "end": F.least("end", F.add_months(month_start, 1).cast("timestamp_ntz")),
        }
    )
    return clipped_df.where(F.col("start") < F.col("end")).drop("_months")


def find_overlaps(intervals_df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return ID pairs (`id_col` < `other_<id_col>`) whose intervals overlap on a key, with `overlap_minutes`.

    Two intervals overlap if and only if one starts inside the other. This binned range join explodes each interval
    into the time cells it covers and joins it to the starts in those cells, avoiding a per-key cross join. Long
    intervals use a coarser grid, so a timestamp that is off by years doesn't explode into millions of cells.
    """
    start, end = F.col("start"), F.col("end")
    candidate_widths = [
        F.when(seconds_between(start, end) <= width * _CELLS_PER_INTERVAL, width)
        for width in _CELL_SECONDS
    ]
    binned_df = intervals_df.withColumn(
        "grid", F.coalesce(*candidate_widths, F.lit(_CELL_SECONDS[-1]))
    )
    binned_df = binned_df.withColumn(
        "cell", F.explode(F.sequence(_cell_index(start), _cell_index(end)))
    )

    starts_df = intervals_df.withColumn("grid", F.explode(F.lit(list(_CELL_SECONDS))))
    starts_df = starts_df.select(
        key,
        "grid",
        _cell_index(start).alias("cell"),
        F.struct(id_col, "start", "end").alias("later"),
    )

    later = F.col("later")
    starts_inside = (
        (start <= later["start"])
        & (later["start"] < end)
        & (later[id_col] != F.col(id_col))
    )
    id_pair = (
        F.least(id_col, later[id_col]).alias(id_col),
        F.greatest(id_col, later[id_col]).alias(f"other_{id_col}"),
    )
    return (
        binned_df.join(starts_df, [key, "grid", "cell"])
        .where(starts_inside)
        .groupBy(key, *id_pair)
        .agg(
            F.max(minutes_between(later["start"], F.least(end, later["end"]))).alias(
                "overlap_minutes"
            )
        )
    )


def _cell_index(timestamp: Column) -> Column:
    return F.call_function(
        "div",
        (timestamp - timestamp_ntz_literal(date.min)).cast("bigint"),
        F.col("grid"),
    )


def _with_covered_until(intervals_df: DataFrame, key: str) -> DataFrame:
    """Keep the longest interval per key and start, and add `covered_until`, the max end of earlier-starting ones."""
    longest_df = intervals_df.groupBy(key, "start").agg(F.max("end").alias("end"))
    running_max_df = with_preceding_aggregates(
        longest_df, [key], "start", F.col("start").cast("date"), "end", F.max
    )
    return running_max_df.select(
        key,
        "start",
        "end",
        F.greatest("before_block", "before_in_block").alias("covered_until"),
    )

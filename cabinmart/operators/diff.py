"""Diff two builds of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import zero_if_null
from cabinmart.operators.joins import (
    clear_output_partitioning,
    join_null_safe,
    union_all,
)

_METRIC_TYPE = "decimal(38,6)"


def diff_by_key(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key whose rows differ between builds. The comparison is null-safe and counts duplicates.

    The result has the keys, `change_type` (added, removed or changed), `rows_before`, `rows_after`,
    `changed_columns` (only where each build has one row) and `<measure>_change` for each measure.
    Identical rows cancel out in a signed count instead of being joined, so full rows are shuffled only once
    and the cost of a skewed key is linear in its row count.
    """
    value_cols = sorted(name for name in before_df.columns if name not in keys)
    count_delta = F.col("_gained")
    row_struct = F.struct(*keys, *value_cols)
    signed_df = before_df.withColumn("_gained", F.lit(-1)).unionByName(
        after_df.withColumn("_gained", F.lit(1))
    )
    changes_df = (
        clear_output_partitioning(signed_df)
        .groupBy(*keys, *value_cols)
        .agg(F.sum(count_delta).alias("_gained"))
        .where(count_delta != 0)
        .groupBy(*keys)
        .agg(
            F.sum(count_delta).alias("_gained"),
            F.first(F.when(count_delta < 0, row_struct), ignorenulls=True).alias(
                "_old"
            ),
            F.first(F.when(count_delta > 0, row_struct), ignorenulls=True).alias(
                "_new"
            ),
            *(
                zero_if_null(F.sum(F.col(name) * count_delta)).alias(f"{name}_change")
                for name in measures
            ),
        )
    )
    before_counts_df = before_df.groupBy(*keys).agg(F.count("*").alias("_rows"))

    rows_before = zero_if_null("_rows")
    rows_after = zero_if_null("_rows") + count_delta
    changed_cols = (
        F.when(~F.col("_old")[name].eqNullSafe(F.col("_new")[name]), name)
        for name in value_cols
    )
    return join_null_safe(changes_df, before_counts_df, keys).select(
        *keys,
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("changed")
        .alias("change_type"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        F.when(
            (rows_before == 1) & (rows_after == 1), F.concat_ws(",", *changed_cols)
        ).alias("changed_columns"),
        *(f"{name}_change" for name in measures),
    )


def diff_summary(
    before_df: DataFrame, diff_df: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Summarize a diff as one row per metric, with columns `figure`, `before`, `after` and `change`.

    The metrics are the row count and each measure's total. The three key counts, such as `added keys`, only
    populate `change`. The `after` values are derived from the diff to avoid rescanning the later build.
    """
    before_aggs = {"rows": F.count("*"), **{name: F.sum(name) for name in measures}}
    change_aggs = {
        "rows": F.sum(F.col("rows_after") - F.col("rows_before")),
        **{name: F.sum(f"{name}_change") for name in measures},
        **{
            f"{kind} keys": F.count_if(F.col("change_type") == kind)
            for kind in ("added", "removed", "changed")
        },
    }
    metrics_df = union_all(
        [
            _aggregate_metrics(before_df, before_aggs, "before"),
            _aggregate_metrics(diff_df, change_aggs, "change"),
        ]
    )
    pivoted_df = (
        metrics_df.groupBy("figure")
        .pivot("side", ["before", "change"])
        .agg(F.max("value"))
    )
    return pivoted_df.select(
        "figure", "before", (F.col("before") + F.col("change")).alias("after"), "change"
    )


def _aggregate_metrics(
    df: DataFrame, aggregates: Mapping[str, Column], side: str
) -> DataFrame:
    metric_exprs = (
        zero_if_null(expr).cast(_METRIC_TYPE).alias(name)
        for name, expr in aggregates.items()
    )
    return df.agg(F.lit(side).alias("side"), *metric_exprs).unpivot(
        "side", None, "figure", "value"
    )

"""Compact and cluster fact tables so that lookups by id or route skip most files."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.operators.hilbert import (
    compute_quantile_boundaries,
    sort_by_hilbert_curve,
)
from cabinmart.runtime import sql_defaults
from cabinmart.sources.tables import Table

# The columns that queries filter each fact table on.
CLUSTER_COLUMNS = {
    "fct_orders": ("trip_id", "customer_id", "route_name", "aircraft_id"),
    "fct_trips": ("trip_id", "route_name", "aircraft_id"),
}

# With many files, the generated code for the boundary search exceeds the JVM's method size limit for JIT compilation.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_BLOOM_FILTER_SETTINGS = {"parquet.bloom.filter.adaptive.enabled": "true"}

# On-disk bytes per sort task. The data takes more than ten times as much space during the sort.
_BYTES_PER_SORT = 8 << 20


def cluster_table(table: Table, columns: Sequence[str], file_bytes: int) -> DataFrame:
    """Rewrite a fact table's date partitions into files of about `file_bytes` and report data skipping per column.

    Partitions that span several files are split along a Hilbert curve over `columns`. Single-file partitions
    can't be, so every file also gets a dictionary or Bloom filter per column that lets readers skip its rows.

    The report describes a typical point lookup before and after clustering. `share_in_range` is the fraction of
    files that min/max statistics alone can't prune, and `share_holding` is the fraction that contain the value
    and therefore pass the filters.
    """
    (date_col,), original_df, spark = table.partition_by, table.read(), table.spark
    partition_sizes = {date or "": size for (date,), size in table.sizes().items()}
    min_files = max(1, math.ceil(sum(partition_sizes.values()) / file_bytes))
    large_partitions = [
        date for date, size in partition_sizes.items() if size > file_bytes
    ]
    is_large_partition = F.coalesce(F.col(date_col).cast("string"), F.lit("")).isin(
        large_partitions
    )

    boundaries = compute_quantile_boundaries(
        original_df, columns, min_files + len(partition_sizes)
    )
    # Each extra task boundary would add a file to a large date partition, but never splits a small one.
    sort_tasks = math.ceil(sum(partition_sizes.values()) / _BYTES_PER_SORT)
    num_tasks = (
        min_files
        if large_partitions
        else max(min_files, sort_tasks, spark.sparkContext.defaultParallelism)
    )
    sorted_df = sort_by_hilbert_curve(
        original_df, boundaries, num_tasks, [date_col], is_large_partition
    )
    bloom_filter_conf = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in columns
    }
    with sql_defaults(
        spark, _CODEGEN_SETTINGS | _BLOOM_FILTER_SETTINGS | bloom_filter_conf
    ):
        table.publish(table.draft(sorted_df, table.current().notes, arranged=True))
    return _measure_lookup_cost(original_df, boundaries, "before").join(
        _measure_lookup_cost(table.read(), boundaries, "after"), "column_name"
    )


def _measure_lookup_cost(
    df: DataFrame, lookup_values: Mapping[str, list], suffix: str
) -> DataFrame:
    def compute_hit_rates(column: str) -> Column:
        values = sorted(set(lookup_values[column]))
        min_value = F.min(column)
        max_value = F.max(column)
        in_range_count = F.size(
            F.filter(F.lit(values), lambda value: value.between(min_value, max_value))
        )
        match_count = F.size(
            F.collect_set(F.when(F.col(column).isin(values), F.col(column)))
        )
        return F.array(
            *(
                F.try_divide(hits, F.lit(len(values)))
                for hits in (in_range_count, match_count)
            )
        ).alias(column)

    def summarize_cost(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias(f"rows_{suffix}"),
            F.count("*").alias(f"files_{suffix}"),
            F.avg(F.col(column)[0]).alias(f"share_in_range_{suffix}"),
            F.avg(F.col(column)[1]).alias(f"share_holding_{suffix}"),
        )

    file_stats_df = df.groupBy(F.xxhash64(F.input_file_name())).agg(
        F.count("*").alias("rows"), *map(compute_hit_rates, lookup_values)
    )
    return file_stats_df.agg(
        F.array(*map(summarize_cost, lookup_values)).alias("costs")
    ).select(F.inline("costs"))

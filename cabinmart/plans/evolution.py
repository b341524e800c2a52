"""Schema evolution: expose new columns, approve required ones, and release runs held for approval."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.operators.joins import join_aggregate, union_all
from cabinmart.plans import ingestion
from cabinmart.runtime import run_concurrently
from cabinmart.sources.lake import Lake
from cabinmart.sources.landing import RUN_KEY
from cabinmart.sources.schema_changes import FAIL, schema_findings
from cabinmart.sources.schemas import SOURCES, AddedColumn, Source

# (source name, column header)
ColumnName = tuple[str, str]

_SOURCE_BY_NAME = {source.name: source for source in SOURCES}
_ADDED_VALUES_SCHEMA = (
    "source_name string, file_id bigint, run_status string, record_key bigint, "
    "column_name string, column_value string, backfilled boolean"
)


def evolve_schema(
    lake: Lake,
    approved: Mapping[ColumnName, str],
    exposed: Collection[ColumnName] | None = None,
) -> None:
    """Permanently add columns to the raw tables and load the held runs that are no longer blocked.

    `approved` maps required columns to the backfill value that replaces their nulls, including in existing rows.
    `exposed` lists nullable columns and defaults to all those declared by valid runs. Every step is idempotent.
    """
    if unknown_sources := {source for source, _ in (*approved, *(exposed or ()))} - set(
        _SOURCE_BY_NAME
    ):
        raise ValueError(f"Unknown sources: {', '.join(sorted(unknown_sources))}")
    columns = _merge_added_columns(ingestion.read_added_columns(lake), approved)
    files_df = ingestion.landing_zone(lake).read()
    if exposed is None:
        valid_files_df = ingestion.filter_files_by_run_status(
            files_df, ingestion.validate_runs(files_df, columns), ingestion.LOADED
        )
        exposed = (
            schema_findings(valid_files_df)
            .select("source_name", "column_name")
            .distinct()
            .collect()
        )
    columns = _merge_added_columns(columns, dict.fromkeys(map(tuple, exposed)))
    added_columns_df = lake.spark.createDataFrame(
        [astuple(column) for column in columns], AddedColumn.SCHEMA
    )
    ingestion.get_log_table(lake, "added_columns").replace(
        added_columns_df.repartition(1)
    )

    loaded_files_df = ingestion.filter_files_by_run_status(
        files_df, ingestion.get_log_table(lake, "runs").read(), ingestion.LOADED
    )
    run_concurrently(
        lake.spark,
        lambda source: _backfill_columns(lake, source, loaded_files_df, columns),
        SOURCES,
    )
    ingestion.load_landed_runs(lake, files_df)


def read_added_column_values(lake: Lake) -> DataFrame:
    """Return one row per raw record and added column of its source, with run status 'loaded' or 'released'."""
    columns = ingestion.read_added_columns(lake)
    unpivoted_dfs = []
    for source in SOURCES:
        if source_columns := [
            column for column in columns if column.source_name == source.name
        ]:
            unpivoted_dfs.append(
                _unpivot_added_columns(
                    ingestion.raw_table(lake, source).read(), source, source_columns
                )
            )
    empty_df = lake.spark.createDataFrame([], _ADDED_VALUES_SCHEMA)
    if not unpivoted_dfs:
        return empty_df

    findings_df = (
        ingestion.get_log_table(lake, "schema_changes")
        .read()
        .where(F.col("action") != FAIL)
    )
    declared_df = findings_df.select(
        "file_id", "column_name", F.lit(True).alias("declared")
    ).distinct()
    runs_df = ingestion.get_log_table(lake, "runs").read().select(*RUN_KEY, "was_held")
    values_df = join_aggregate(
        union_all(unpivoted_dfs), declared_df, ["file_id", "column_name"]
    ).join(runs_df, RUN_KEY)
    derived_cols = {
        "run_status": F.when(F.col("was_held"), "released").otherwise(ingestion.LOADED),
        "column_value": F.when(
            F.col("declared") | F.col("backfilled"), F.col("column_value")
        ),
    }
    return values_df.withColumns(derived_cols).select(empty_df.columns)


def _merge_added_columns(
    columns: list[AddedColumn], backfills: Mapping[ColumnName, str | None]
) -> list[AddedColumn]:
    """Merge in new columns. An existing column keeps its raw name, and its backfill value unless a new one is given."""
    columns_by_name = {
        (column.source_name, column.header): column for column in columns
    }
    for name in sorted(backfills):
        if name not in columns_by_name or backfills[name] is not None:
            raw_name = (
                columns_by_name[name].column
                if name in columns_by_name
                else _to_raw_column_name(*name, columns_by_name.values())
            )
            columns_by_name[name] = AddedColumn(*name, raw_name, backfills[name])
    return list(columns_by_name.values())


def _to_raw_column_name(
    source_name: str, header: str, added_columns: Collection[AddedColumn]
) -> str:
    """Convert a header to snake case, appending its hash if the name would be empty, reserved or already in use."""
    source = _SOURCE_BY_NAME[source_name]
    if header in (field.header for field in source.expected):
        raise ValueError(f"{header} is an expected column of {source_name} already")
    reserved_names = {
        "",
        *ingestion.LINEAGE_COLUMNS,
        *(added.column for added in added_columns if added.source_name == source_name),
    }
    reserved_names |= {
        field.column
        for field in (*source.expected, *source.optional)
        if field.header != header
    }
    name = "_".join(re.findall("[a-z0-9]+", header.lower()))
    is_available = name not in reserved_names and not name.endswith(
        AddedColumn.FLAG_SUFFIX
    )
    return (
        name
        if is_available
        else f"{name}_{hashlib.sha256(header.encode()).hexdigest()[:8]}"
    )


def _backfill_columns(
    lake: Lake, source: Source, loaded_files_df: DataFrame, columns: list[AddedColumn]
) -> None:
    """Reload the source's runs that declare, or need a backfill for, a column not yet applied to its raw table."""
    target_backfills = {
        column.header: column.backfill
        for column in columns
        if column.source_name == source.name
    }
    applied_backfills = (
        ingestion.raw_table(lake, source).current().notes.get("added_columns", {})
    )
    if pending := dict(target_backfills.items() - applied_backfills.items()):
        if set(pending.values()) == {None}:
            affected_files_df = loaded_files_df.where(
                F.arrays_overlap("declared_columns.column_name", F.lit(list(pending)))
            )
            loaded_files_df = join_aggregate(
                loaded_files_df,
                affected_files_df.select(RUN_KEY).distinct(),
                RUN_KEY,
                "left_semi",
            )
        ingestion.load_source(
            lake, source, loaded_files_df, columns, {"added_columns": target_backfills}
        )


def _unpivot_added_columns(
    records_df: DataFrame, source: Source, columns: list[AddedColumn]
) -> DataFrame:
    key_field = source.expected[0]
    column_structs = [
        F.struct(
            F.lit(column.header).alias("column_name"),
            F.col(column.column).alias("column_value"),
            (F.lit(False) if column.backfill is None else F.col(column.flag)).alias(
                "backfilled"
            ),
        )
        for column in columns
    ]
    return records_df.select(
        F.lit(source.name).alias("source_name"),
        "ingestion_date",
        "run_id",
        "file_id",
        (
            F.col(key_field.column)
            if key_field.raw_type == "bigint"
            else F.lit(None).cast("bigint")
        ).alias("record_key"),
        F.inline(F.array(*column_structs)),
    )

"""Daily ingestion: land the delivered extracts, validate their schemas and load the valid runs.

Every step is idempotent: already landed runs are skipped, raw tables have one partition per run, and the
run log is written last. A job interrupted at any point can therefore be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.clock import in_date_range, utc_now
from cabinmart.functions.csv_text import extract_record_lines
from cabinmart.operators.joins import union_all, anti_join
from cabinmart.operators.merge import merge_into
from cabinmart.runtime import run_concurrently, materialize
from cabinmart.sources.lake import Lake
from cabinmart.sources.landing import RUN_KEY, LandingZone, read_records
from cabinmart.sources.schema_changes import FAIL, HOLD, file_findings, schema_findings
from cabinmart.sources.schemas import SOURCES, AddedColumn, Source
from cabinmart.sources.tables import Table

log = logging.getLogger(__name__)

LOADED, HELD, FAILED = "loaded", "held", "failed"

# Lineage metadata stored with every row of a raw table.
LINEAGE_COLUMNS = ("ingested_at", "file_id", "ingestion_date", "run_id", "run")


def raw_table(lake: Lake, source: Source) -> Table:
    """Return a source's raw table, which has one partition per run."""
    return lake.table("raw", source.table, "ingestion_date", "run")


def landing_zone(
    lake: Lake, first_date: date | None = None, last_date: date | None = None
) -> LandingZone:
    return LandingZone(lake.spark, lake.path("landing"), first_date, last_date)


def get_log_table(lake: Lake, name: str) -> Table:
    """Return a log table: `runs`, `schema_changes`, `added_columns` or `late_files`."""
    return lake.table("logs", name)


def read_added_columns(lake: Lake) -> list[AddedColumn]:
    """Return the columns that have been exposed or approved so far."""
    log_table = get_log_table(lake, "added_columns")
    return (
        [AddedColumn(*row) for row in sorted(log_table.read().collect())]
        if log_table.exists()
        else []
    )


def log_schema_changes(
    lake: Lake, files_df: DataFrame, added_columns: Sequence[AddedColumn] = ()
) -> Table:
    """Record the files' schema findings, including allowed changes."""
    return merge_into(
        get_log_table(lake, "schema_changes"),
        schema_findings(files_df, added_columns),
        ["file_id"],
    )


def ingest(
    deliveries_df: DataFrame,
    lake: Lake,
    first_date: date | None = None,
    last_date: date | None = None,
    only: Source | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Ingest deliveries, optionally limited to an ingestion date range, and return their run log entries.

    Previously rejected runs are revalidated, so a held run loads once its column is approved. A file that
    arrives after its run has landed can't be added to it and is stored in full in the `late_files` log instead.
    """
    in_scope = in_date_range(F.col("ingestion_date"), first_date, last_date)
    if only:
        in_scope &= F.col("source_name") == only.name
    landing = landing_zone(lake, first_date, last_date)
    deliveries_df = deliveries_df.where(in_scope)
    if (late_files_df := landing.too_late(deliveries_df)) is not None:
        _record_late_files(lake, late_files_df)
    landing.land(deliveries_df, ingested_at or utc_now())
    run_log = load_landed_runs(
        lake, landing.read().where(in_scope), [only] if only else SOURCES
    )
    return run_log.read().where(in_scope).drop("was_held")


def load_landed_runs(
    lake: Lake, files_df: DataFrame, sources: Sequence[Source] = SOURCES
) -> Table:
    """Validate the landed runs in `files_df` that aren't loaded yet, load the valid ones, and return the run log."""
    run_log = get_log_table(lake, "runs")
    added_columns = read_added_columns(lake)
    runs_df = validate_runs(files_df, added_columns).withColumn(
        "was_held", F.lit(False)
    )
    if run_log.exists():
        previous_status_df = run_log.read().select(
            *RUN_KEY, F.col("status").alias("earlier")
        )
        runs_df = runs_df.join(previous_status_df, RUN_KEY, "left").where(
            ~F.col("earlier").eqNullSafe(LOADED)
        )
        runs_df = runs_df.withColumn(
            "was_held", F.col("earlier").eqNullSafe(HELD)
        ).drop("earlier")
    runs_df = materialize(runs_df)
    log_schema_changes(
        lake,
        filter_files_by_run_status(files_df, runs_df, LOADED, HELD, FAILED),
        added_columns,
    )
    rejected_counts_df = runs_df.groupBy(F.col("ingestion_date").cast("string")).agg(
        F.count_if(F.col("status") != LOADED)
    )
    rejected_by_date = dict(rejected_counts_df.collect())
    if any(rejected_by_date.values()):
        log.warning(
            "%d runs were refused; the reasons are in %s.",
            sum(rejected_by_date.values()),
            lake.path("logs"),
        )

    def load_valid_runs(source: Source) -> DataFrame:
        table = load_source(
            lake,
            source,
            filter_files_by_run_status(files_df, runs_df, LOADED),
            added_columns,
        )
        loaded_df = table.read(
            table.current().only(lambda partition: partition[0] in rejected_by_date)
        )
        return loaded_df.selectExpr(
            f"'{source.name}' AS source_name",
            *RUN_KEY[1:],
            "1 AS records",
            "1 AS stored",
        )

    # Loaded records are counted from the raw tables, so only rejected runs' files need splitting into lines.
    line_count_cols = [
        F.size(extract_record_lines(F.col("csv_text"))).alias("records"),
        F.lit(0).alias("stored"),
    ]
    count_dfs = [
        *run_concurrently(lake.spark, load_valid_runs, sources),
        filter_files_by_run_status(files_df, runs_df, HELD, FAILED).select(
            *RUN_KEY, *line_count_cols
        ),
    ]
    aggregations = {"record_count": F.sum("records"), "loaded_rows": F.sum("stored")}
    run_totals_df = (
        union_all(count_dfs)
        .groupBy(RUN_KEY)
        .agg(*(total.alias(name) for name, total in aggregations.items()))
    )
    return merge_into(
        run_log,
        runs_df.join(run_totals_df, RUN_KEY, "left").fillna(0, list(aggregations)),
        RUN_KEY,
    )


def validate_runs(
    files_df: DataFrame, added_columns: Sequence[AddedColumn] = ()
) -> DataFrame:
    """Return each run's status and file counts. One invalid file blocks the whole run, preventing partial loads."""
    has_failure, has_hold = (
        F.array_contains("actions", action) for action in (FAIL, HOLD)
    )
    return (
        files_df.withColumn("actions", file_findings(added_columns)["action"])
        .groupBy(RUN_KEY)
        .agg(
            F.when(F.bool_or(has_failure), FAILED)
            .when(F.bool_or(has_hold), HELD)
            .otherwise(LOADED)
            .alias("status"),
            F.count("*").alias("file_count"),
            F.count_if(has_failure | has_hold).alias("blocking_files"),
        )
    )


def filter_files_by_run_status(
    files_df: DataFrame, runs_df: DataFrame, *statuses: str
) -> DataFrame:
    """Return the files whose run has one of the given statuses."""
    return files_df.join(
        runs_df.where(F.col("status").isin(*statuses)).select(RUN_KEY),
        RUN_KEY,
        "left_semi",
    )


def load_source(
    lake: Lake,
    source: Source,
    files_df: DataFrame,
    added_columns: Sequence[AddedColumn],
    notes: dict | None = None,
) -> Table:
    """Parse a source's files and overwrite their runs' raw table partitions. `files_df` must contain complete runs."""
    # Use the landing time rather than the current time so that a rerun writes the same timestamp.
    source_files_df = files_df.where(F.col("source") == source.name).withColumnRenamed(
        "landed_at", "ingested_at"
    )
    source_columns = [
        column for column in added_columns if column.source_name == source.name
    ]
    records_df = read_records(
        source_files_df, source, *LINEAGE_COLUMNS, added=source_columns
    )
    return raw_table(lake, source).overwrite_partitions(records_df, notes)


def _record_late_files(lake: Lake, late_files_df: DataFrame) -> None:
    log_table = get_log_table(lake, "late_files")
    new_files_df = (
        anti_join(late_files_df, log_table.read(), "file_id")
        if log_table.exists()
        else late_files_df
    )
    if count := new_files_df.count():
        merge_into(log_table, new_files_df, ["file_id"])
        log.warning(
            "%d files came after their run was landed. Send those in %s under a new run id.",
            count,
            log_table.path,
        )

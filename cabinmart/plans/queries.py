"""Entry points for the jobs that load, build and maintain the warehouse in `output_dir`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.functions.measures import MONEY_MEASURES, MONEY_TOTAL
from cabinmart.models.star import Star
from cabinmart.operators.diff import diff_by_key, diff_summary
from cabinmart.operators.joins import union_all
from cabinmart.plans import (
    catalogue,
    clustering,
    evolution,
    ingestion,
    sampling,
)
from cabinmart.plans.sql_views import publish_views
from cabinmart.quality.rules import ERROR
from cabinmart.runtime import run_concurrently
from cabinmart.schedule import LOOKBACK_DAYS
from cabinmart.sources.catalogues import flatten, read_json_files
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.lake import Lake
from cabinmart.sources.schemas import ORDERS
from cabinmart.sources.tables import Table

log = logging.getLogger(__name__)


def ingest_daily_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Land the delivered extracts, validate their schemas and load the valid runs into the raw tables."""
    return ingestion.ingest(
        _read_input(spark, data_dir, "extract_files"),
        Lake(spark, output_dir),
        first_date,
        last_date,
    )


def schema_change_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log how each delivered file's schema differs from the expected one, and whether that blocks its run."""
    return ingestion.log_schema_changes(
        Lake(spark, output_dir), _read_input(spark, data_dir, "extract_files")
    ).read()


def load_order_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest only the order extracts, regardless of column order, and return the raw orders table."""
    lake = Lake(spark, output_dir)
    ingestion.ingest(_read_input(spark, data_dir, "extract_files"), lake, only=ORDERS)
    return ingestion.raw_table(lake, ORDERS).read().drop("ingested_at", "run")


def release_held_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    approve: Sequence[str] = ("customer.Consent Flag=unknown",),
    expose: Sequence[str] = ("*",),
) -> DataFrame:
    """Ingest the extracts, add new columns to the raw tables, and load held runs whose columns are now approved.

    Approve a required column as source.header=backfill. Expose a nullable column as source.header, or use * to
    expose all of them. Returns each raw record's value in each added column.
    """
    lake = Lake(spark, output_dir)
    approved = {
        _parse_column_name(name): backfill
        for name, backfill in (entry.split("=", 1) for entry in approve)
    }
    exposed = None if "*" in expose else [_parse_column_name(name) for name in expose]
    ingestion.ingest(_read_input(spark, data_dir, "extract_files"), lake)
    evolution.evolve_schema(lake, approved, exposed)
    return evolution.read_added_column_values(lake)


def flatten_model_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested aircraft catalogues into one row per model and export them as CSV."""
    lake = Lake(spark, output_dir)
    return catalogue.export_documents(
        _read_input(spark, data_dir, "model_documents"),
        lake,
        catalogue.new_export_folder(lake),
    )


def rejected_model_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue documents rejected as malformed or for an unexpected structure, with the reason."""
    return flatten(_read_input(spark, data_dir, "model_documents")).rejected


def flatten_model_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, csv_dir: str
) -> DataFrame:
    """Flatten JSON catalogue files (`data_dir` is a file, directory or glob) into a new CSV directory."""
    return catalogue.export_documents(
        read_json_files(spark, data_dir), Lake(spark, output_dir), csv_dir
    )


def model_catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the typed aircraft model catalogue, taking each model from the latest document that lists it."""
    return catalogue.refresh_catalogue(
        _read_input(spark, data_dir, "model_documents"), Lake(spark, output_dir)
    ).read()


def publish_catalog_views(
    spark: SparkSession, data_dir: str, output_dir: str, *, schema_prefix: str
) -> DataFrame:
    """Publish the models as persistent SQL views in the schemas <prefix>_staging, _intermediate and _marts."""
    views = publish_views(data_dir, Lake(spark, output_dir), schema_prefix)
    return spark.createDataFrame([(view,) for view in views], "view_name string")


def diff_builds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    model: str,
    keys: Sequence[str],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Compare a model as published in `data_dir` (before) with its candidate build in `output_dir` (after)."""
    candidate_lake = Lake(spark, output_dir)
    before = Lake(spark, data_dir).model(model).read()
    after = candidate_lake.model(model).read()
    return _report_diff(
        candidate_lake,
        model,
        before,
        diff_by_key(before, after, keys, measures),
        measures,
    )


def sampled_test_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of the raw tables that preserves referential integrity, and list the sampled ids."""
    inputs = Inputs.open(spark, data_dir)
    return sampling.compute_sample_coverage(
        inputs, sampling.write_sample(inputs, Lake(spark, output_dir), share, seed)
    )


def cluster_fact_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact the published fact tables, cluster them by trip, customer, route and aircraft, and report data skipping.

    Each service date is written to as few files of about `file_bytes` as possible. Missing tables are built first.
    """
    star = Star.open(spark, data_dir)
    lake = Lake(spark, output_dir)

    def cluster_fact(name: str) -> DataFrame:
        table = lake.model(name)
        if not table.exists():
            table.replace(star[name])
        report_df = clustering.cluster_table(
            table, clustering.CLUSTER_COLUMNS[name], file_bytes
        )
        return report_df.select(F.lit(name).alias("table_name"), "*")

    return union_all(run_concurrently(spark, cluster_fact, clustering.CLUSTER_COLUMNS))


def _parse_column_name(qualified_name: str) -> evolution.ColumnName:
    source, _, header = qualified_name.partition(".")
    return source, header


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs.open(spark, data_dir)[name]


def _open_model_and_inputs(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Table, Inputs]:
    return Lake(spark, output_dir).model(name), Inputs.open(spark, data_dir)


def _report_diff(
    lake: Lake,
    model: str,
    before: DataFrame,
    diff_df: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    saved_diff_df = lake.save_report(f"{model}_diff", diff_df)
    lake.save_report(
        f"{model}_diff_summary", diff_summary(before, saved_diff_df, measures)
    )
    return saved_diff_df

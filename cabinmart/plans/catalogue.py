"""Build the typed aircraft model catalogue from JSON documents via an intermediate CSV export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.models.staging import STG_AEROPLANE_MODELS
from cabinmart.operators.joins import join_aggregate, anti_join
from cabinmart.sources import catalogues
from cabinmart.sources.files import unique_name
from cabinmart.sources.lake import Lake
from cabinmart.sources.tables import Table

log = logging.getLogger(__name__)


def new_export_folder(lake: Lake) -> str:
    return lake.path("handover", "aeroplane_models", unique_name())


def export_documents(documents_df: DataFrame, lake: Lake, csv_dir: str) -> DataFrame:
    """Flatten documents into CSV files in `csv_dir`, report rejected documents, and return the model rows."""
    flattened = catalogues.flatten(documents_df)
    catalogues.write_models_csv(flattened.models, csv_dir)
    log.info("Wrote %d aircraft model rows to %s.", flattened.models.count(), csv_dir)

    report = lake.report("rejected_documents").replace(flattened.rejected)
    if rejected_count := flattened.rejected.count():
        log.warning(
            "%d documents were rejected; their ids are in %s.",
            rejected_count,
            report.path,
        )
    return flattened.models


def refresh_catalogue(documents_df: DataFrame, lake: Lake) -> Table:
    """Merge documents into the catalogue table. The result doesn't depend on batching or arrival order."""
    csv_dir = new_export_folder(lake)
    export_documents(documents_df, lake, csv_dir)
    models_df = STG_AEROPLANE_MODELS.apply(
        catalogues.read_models_csv(lake.spark, csv_dir), "document_id"
    )
    entries_df = models_df.join(
        documents_df.select("document_id", "received_at"), "document_id"
    )
    table = catalogue_table(lake)
    if table.exists():
        entries_df = entries_df.unionByName(
            anti_join(table.read(), documents_df, "document_id")
        )
    return table.replace(
        get_latest_entries(entries_df).select(*models_df.columns, "received_at")
    )


def catalogue_table(lake: Lake) -> Table:
    return lake.table("catalogue", "aeroplane_models")


def as_staged_models(catalogue: Table) -> dict[str, DataFrame]:
    """Return the stored catalogue as an override for the staged aircraft models in a build."""
    return {
        STG_AEROPLANE_MODELS.name: catalogue.read().select(
            *STG_AEROPLANE_MODELS.columns
        )
    }


def enrich_aircraft_with_occupancy(
    aircraft_df: DataFrame, trips_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Enrich the aircraft dimension with its model's source document id and trip occupancy metrics."""
    key = STG_AEROPLANE_MODELS.key
    occupancy_rate = F.col("booked_occupancy_rate")
    trip_stats_df = trips_df.groupBy("aircraft_id").agg(
        F.count("*").alias("trips"),
        F.count_if(occupancy_rate > 1).alias("overbooked_trips"),
        F.avg(occupancy_rate).alias("avg_booked_occupancy_rate"),
    )
    with_document_df = join_aggregate(
        aircraft_df, catalogue_df.select(key, "document_id").distinct(), key
    )
    joined_df = join_aggregate(with_document_df, trip_stats_df, "aircraft_id").fillna(
        0, ["trips", "overbooked_trips"]
    )
    return joined_df.select(
        *aircraft_df.columns, "document_id", *trip_stats_df.columns[1:]
    )


def get_latest_entries(models_df: DataFrame) -> DataFrame:
    """Return each model's rows from the latest document that lists it. Nulls aren't filled from older documents."""
    key = STG_AEROPLANE_MODELS.key
    latest_document_id = F.max_by(
        "document_id", F.struct("received_at", "document_id")
    ).alias("document_id")
    return join_aggregate(
        models_df,
        models_df.groupBy(key).agg(latest_document_id),
        [key, "document_id"],
        "left_semi",
    )

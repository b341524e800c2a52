"""Expose the warehouse as Spark catalog views for SQL users and dashboards."""

from __future__ import annotations

from cabinmart.models.staging import STAGING_MODELS
from cabinmart.sources.inputs import input_relation
from cabinmart.sources.lake import MODEL_LAYERS, Lake


def publish_views(data_dir: str, lake: Lake, schema_prefix: str) -> list[str]:
    """Create a view for each existing model, in one schema per layer, and return the view names.

    Run this once per catalog. After that, any job that publishes a table also updates its view.
    """
    lake.name(schema_prefix)
    views = []
    for name, model in STAGING_MODELS.items():
        raw_table = lake.table("raw", model.raw_table)
        if (
            is_lake_table := data_dir.rstrip("/") == lake.root.rstrip("/")
            and raw_table.exists()
        ):
            raw_table.point_view()
        relation = (
            raw_table.view
            if is_lake_table
            else input_relation(lake.spark, data_dir, model.raw_table)
        )
        views.append(f"{schema_prefix}_staging.{name}")
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {views[-1]} AS {model.view_sql(relation)}"
        )
    for table in map(lake.model, MODEL_LAYERS):
        if table.exists():
            table.point_view()
            views.append(table.view)
    return views

"""A consolidated table of monitor alerts for paging systems and status pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.models.star import Star
from cabinmart.monitoring.loads import check_freshness, check_referential_integrity
from cabinmart.monitoring.metrics import detect_anomalies, detect_volume_drops
from cabinmart.operators.joins import union_all
from cabinmart.operators.merge import merge_into
from cabinmart.quality.rules import PASS
from cabinmart.sources.schema_changes import ALLOW, schema_findings
from cabinmart.sources.tables import Table


def detect_alerts(star: Star, checked_at: datetime) -> DataFrame:
    """Run the monitors and return current alerts with `area`, `subject`, `alert_date` and the `observed` value."""
    inputs = star.inputs
    stale_df = check_freshness(inputs, checked_at).where(F.col("status") != PASS)
    rejected_df = (
        schema_findings(inputs["extract_files"])
        .where(F.col("action") != ALLOW)
        .groupBy("source_name", "ingestion_date")
        .agg(F.count_distinct("file_id").alias("files"))
    )
    orphaned_df = check_referential_integrity(
        inputs["raw_orders"], inputs["raw_trips"], inputs["raw_customers"]
    )
    anomalies_df = detect_anomalies(star["growth_metrics_daily"])
    return union_all(
        [
            _to_alerts(
                stale_df,
                "freshness",
                F.col("table_name"),
                F.lit(checked_at.date()),
                "age_hours",
            ),
            _to_alerts(
                detect_volume_drops(star.demand()),
                "volume",
                F.lit("orders"),
                F.col("metric_date"),
                "drop_rate",
            ),
            _to_alerts(
                rejected_df,
                "schema",
                F.col("source_name"),
                F.col("ingestion_date"),
                "files",
            ),
            _to_alerts(
                orphaned_df,
                "integrity",
                F.lit("orders"),
                F.col("ingestion_date"),
                "affected_orders",
            ),
            _to_alerts(
                anomalies_df,
                "anomaly",
                F.col("metric_name"),
                F.col("metric_date"),
                "metric_value",
            ),
        ]
    )


def upsert_alerts(feed_table: Table, alerts_df: DataFrame) -> Table:
    """Upsert alerts into the feed, updating `observed` for existing alerts and retaining historical ones."""
    return merge_into(feed_table, alerts_df, ["area", "subject", "alert_date"])


def _to_alerts(
    findings_df: DataFrame,
    area: str,
    subject: Column,
    alert_date: Column,
    observed_col: str,
) -> DataFrame:
    return findings_df.select(
        F.lit(area).alias("area"),
        subject.alias("subject"),
        alert_date.alias("alert_date"),
        F.col(observed_col).cast("double").alias("observed"),
    )

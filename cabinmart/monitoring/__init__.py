"""Monitors for freshness, completeness, ingestion lag, volume, referential integrity and metric anomalies."""

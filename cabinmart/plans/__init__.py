"""Multi-step jobs that modify stored tables: ingestion, builds, refreshes and releases."""

"""Build a Spark session with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cabinmart.runtime import SKEW_JOIN_SETTINGS, is_local

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column costs more than running the small reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates more classes than the default cache size of 100, and its tests reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to spark-submit override the defaults."""
    builder = SparkSession.builder.appName("cabinmart").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    defaults = {
        **_SQL_DEFAULTS,
        **(_local_mode_defaults(spark) if is_local(spark) else {}),
    }
    spark_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def _local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Listing local folders on the driver is faster than scheduling a task for each one.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }

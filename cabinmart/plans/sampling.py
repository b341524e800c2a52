"""A small, referentially consistent sample of the raw data for testing model changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.operators.joins import union_all, semi_join
from cabinmart.runtime import run_concurrently
from cabinmart.sources.inputs import Inputs
from cabinmart.sources.lake import Lake
from cabinmart.sources.schemas import AEROPLANE_MODELS, RAW_TABLES, SOURCES

_HASH_BUCKETS = 1 << 32
_SAMPLE_FRACTION_KEY = "sampled_share"


def write_sample(inputs: Inputs, lake: Lake, share: float, seed: int = 0) -> Inputs:
    """Write a fraction (`share`) of the trips, with all their orders and referenced records, as raw tables.

    Sampling is by trip, so occupancy and the other trip measures match the full data. Hashing the trip id
    makes the sample deterministic and lets orders be filtered at the scan, before any join.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    tables = {name: lake.table("raw", name) for name in RAW_TABLES}
    if any(
        table.exists() and _SAMPLE_FRACTION_KEY not in table.current().notes
        for table in tables.values()
    ):
        raise FileExistsError(
            f"{lake.root} holds real raw tables, which a sample must not replace"
        )
    is_sampled = F.col("trip_id").isNotNull() & (
        F.pmod(F.xxhash64(F.lit(seed), "trip_id"), _HASH_BUCKETS)
        < share * _HASH_BUCKETS
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return tables[name].replace(df, {_SAMPLE_FRACTION_KEY: share}).read()

    trips = write_table("raw_trips", inputs["raw_trips"].where(is_sampled))

    def write_orders_and_customers() -> None:
        orders = write_table(
            "raw_orders",
            semi_join(inputs["raw_orders"].where(is_sampled), trips, "trip_id"),
        )
        customers = write_table(
            "raw_customers", semi_join(inputs["raw_customers"], orders, "customer_id")
        )
        referenced_groups = customers.withColumnRenamed("customer_group_id", "group_id")
        write_table(
            "raw_customer_groups",
            semi_join(inputs["raw_customer_groups"], referenced_groups, "group_id"),
        )

    def write_aircraft_tables() -> None:
        write_table(
            "raw_aeroplanes", semi_join(inputs["raw_aeroplanes"], trips, "airplane_id")
        )
        write_table("raw_aeroplane_models", inputs["raw_aeroplane_models"])

    run_concurrently(
        lake.spark,
        lambda step: step(),
        [write_orders_and_customers, write_aircraft_tables],
    )
    return Inputs(lambda name: tables[name].read())


def compute_sample_coverage(inputs: Inputs, sample: Inputs) -> DataFrame:
    """Count the rows per id of each sampled table, in both the full data and the sample."""
    record_ids = union_all(
        tables[source.table].select(
            F.lit(source.table).alias("table_name"),
            F.col(source.expected[0].column).alias("record_id"),
            F.lit(tables is sample).alias("is_sampled"),
        )
        for source in SOURCES
        for tables in (inputs, sample)
        if source is not AEROPLANE_MODELS
    )
    return record_ids.groupBy("table_name", "record_id").agg(
        F.count_if(~F.col("is_sampled")).alias("row_count"),
        F.count_if("is_sampled").alias("sampled_rows"),
    )

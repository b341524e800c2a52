"""A stream's result depends neither on arrival order, nor on batch boundaries, nor on restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabinmart.operators.merge import latest_per_key
from cabinmart.sources.lake import Lake
from cabinmart.streaming import queries
from cabinmart.streaming.orders import latest_orders
from cabinmart.streaming.runner import TriggerConfig, StreamJob
from cabinmart.streaming.sinks import AppendOnlyTable, MergeOnReadTable
from tests.compare import assert_matches_sql, collect_by_key, to_sorted_tuples
from tests.market import (
    add_file,
    parse_timestamp,
    build_dirty_tables,
    order,
    make_trip,
    write_tables,
)

# Each stream with the inputs that it follows and the tables that a batch writes, in the order of writing.
STREAMS = {
    "stream_stage_orders": (["raw_orders"], ["staged", "quarantine"]),
    "stream_order_upsert": (["order_updates"], ["latest_orders_changes"]),
    "stream_daily_order_metrics": (["raw_orders"], ["dated_orders", "daily_metrics"]),
    "stream_trip_occupancy": (
        ["order_updates", "raw_orders"],
        ["seat_moves", "occupancy_changes"],
    ),
    "stream_orders_awaiting_trip": (["raw_orders", "raw_trips"], ["alerts_changes"]),
    "stream_freshness_gaps": (["raw_orders"], ["gaps"]),
    "stream_order_volume_windows": (["raw_orders"], ["windows"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_batches_with_a_stop_in_the_middle_of_one(
    spark, tmp_path, output_dir, stop_before_publishing, name
):
    (followed, written), tables = STREAMS[name], build_dirty_tables()
    shuffled = {
        table: random.Random(name).sample(tables[table], len(tables[table]))
        for table in followed
    }
    data_dir = write_tables(
        tmp_path / "in",
        **{**tables, **{table: rows[::3] for table, rows in shuffled.items()}},
    )

    def deliver(third):
        for table, rows in shuffled.items():
            add_file(data_dir, table, rows[third::3])

    def run():
        return getattr(queries, name)(
            spark, data_dir, output_dir, pace=TriggerConfig(files_per_batch=1)
        )

    run()
    deliver(1)
    with stop_before_publishing(written[-1]):
        run()
    deliver(2)

    assert_matches_sql(run(), name, data_dir)
    assert_matches_sql(run(), name, data_dir)


def test_redeliveries_in_later_batches_are_dropped_and_invalid_rows_kept_aside(
    spark, tmp_path, output_dir
):
    first = [order(1, 1, 1, "120"), order(2, None, 1, "n/a")]
    data_dir = write_tables(tmp_path / "in", raw_orders=first)
    add_file(data_dir, "raw_orders", [*first, order(1, 1, 1, "120.00")])

    queries.stream_stage_orders(
        spark, data_dir, output_dir, pace=TriggerConfig(files_per_batch=1)
    )

    job = StreamJob("stage_orders", data_dir, Lake(spark, output_dir))
    assert to_sorted_tuples(
        AppendOnlyTable(job, "staged").read().select("delivered.price_eur")
    ) == [("120",), ("120.00",)]
    quarantined = (
        AppendOnlyTable(job, "quarantine")
        .read()
        .select("delivered.price_eur", "failed_test")
    )
    assert to_sorted_tuples(quarantined) == [("n/a", "customer_id_null")]


def test_a_file_that_was_written_long_before_it_arrived_is_not_skipped(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "in", order_updates=[(1, *order(1, 1, 1))])
    queries.stream_order_upsert(spark, data_dir, output_dir)

    os.utime(add_file(data_dir, "order_updates", [(2, *order(2, 1, 1))]), (1e9, 1e9))

    assert collect_by_key(
        queries.stream_order_upsert(spark, data_dir, output_dir),
        "order_id",
        "update_id",
    ) == {1: 1, 2: 2}


def test_a_polling_stream_takes_new_files_until_it_is_stopped(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "in", order_updates=[(1, *order(1, 1, 1))])
    job = StreamJob("order_upsert", data_dir, Lake(spark, output_dir))
    stored = job.table("latest_orders")
    latest = latest_orders(job)

    def wait_for(updates):
        deadline = time.monotonic() + 120
        while not (
            stored.exists()
            and collect_by_key(latest.read(), "order_id", "update_id") == updates
        ):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            queries.stream_order_upsert,
            spark,
            data_dir,
            output_dir,
            pace=TriggerConfig(poll_seconds=0.5),
        )
        try:
            wait_for({1: 1})
            complete_file = add_file(
                tmp_path / "upload", "order_updates", [(2, *order(1, 1, 1))]
            )
            complete_file.rename(f"{data_dir}/order_updates.parquet/later.parquet")
            wait_for({1: 2})
        finally:
            for stream in spark.streams.active:
                stream.stop()

    assert collect_by_key(running.result(), "order_id", "update_id") == {1: 2}


def test_seats_follow_the_newest_update_and_not_the_last_to_arrive(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "in", raw_orders=[order(1, 1, 1), order(1, 1, 1), order(2, 1, 2)]
    )

    def seats_after(*updates):
        add_file(data_dir, "order_updates", updates)
        return collect_by_key(
            queries.stream_trip_occupancy(spark, data_dir, output_dir),
            "trip_id",
            "seats_sold",
        )

    assert seats_after((5, *order(1, 1, 2))) == {2: 2}
    assert seats_after((4, *order(1, 1, 3)), (5, *order(1, 1, 2))) == {2: 2}
    assert seats_after((6, *order(1, 1, 2, status="Cancelled"))) == {2: 1}


def test_an_alert_is_withdrawn_when_the_trip_turns_out_to_have_been_in_time(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "in", raw_orders=[order(1, 1, 1, loaded="2025-06-01")]
    )

    def alerts_after(*trips):
        add_file(data_dir, "raw_trips", trips)
        return to_sorted_tuples(
            queries.stream_orders_awaiting_trip(spark, data_dir, output_dir)[
                "outcome", "trip_ingested_at"
            ]
        )

    assert alerts_after() == [("no_trip", None)]
    assert alerts_after(make_trip(1, None, loaded="2025-06-02 00:00:01")) == [
        ("late_trip", parse_timestamp("2025-06-02 00:00:01"))
    ]
    assert alerts_after(make_trip(1, None, loaded="2025-06-02 00:00:00")) == []


@pytest.mark.parametrize("name", list(STREAMS)[:5])
def test_a_small_batch_after_a_large_one_reads_and_writes_few_rows(
    spark, tmp_path, output_dir, name
):
    def deliver(ids, loaded):
        orders = [order(number, number, number, loaded=loaded) for number in ids]
        add_file(data_dir, "raw_orders", orders)
        add_file(
            data_dir,
            "order_updates",
            [(10**9 // len(ids) + row[0], *row[:2], 7, *row[3:]) for row in orders],
        )

    data_dir = write_tables(tmp_path / "in")
    for first in range(0, 6000, 200):
        add_file(
            data_dir,
            "raw_trips",
            [make_trip(first + step, "2025-07-01 08:00:00") for step in range(200)],
        )
    deliver(range(6000), "2025-05-01")
    getattr(queries, name)(spark, data_dir, output_dir)
    deliver([1, 3000, 5999], "2025-05-02")
    files = set(Path(output_dir).rglob("*.parquet"))
    read = get_input_rows_by_stage(spark)

    result = getattr(queries, name)(spark, data_dir, output_dir)

    assert (
        sum(
            rows
            for stage, rows in get_input_rows_by_stage(spark).items()
            if stage not in read
        )
        < 1500
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(output_dir).rglob("*.parquet")) - files
        )
        < 20
    )
    assert_matches_sql(result, name, data_dir)


def get_input_rows_by_stage(spark):
    """The rows that each recent stage has read from files."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    gateway = spark.sparkContext._gateway
    stages = (
        context.statusStore()
        .stageList(None, False, False, gateway.new_array(gateway.jvm.double, 0), [])
        .take(100)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def test_changes_are_stored_once_and_merged_when_they_are_as_large_as_the_table(
    spark, output_dir
):
    job = StreamJob("values", "unused", Lake(spark, output_dir))
    table = MergeOnReadTable(
        job, "ids", lambda rows: latest_per_key(rows, "id", "batch")
    )

    def change(batch_id, ids):
        table.store(
            spark.range(ids, numPartitions=1).selectExpr("id", f"{batch_id} AS value"),
            batch_id,
        )
        return job.table("ids").current().number, collect_by_key(
            table.read().groupBy("value").count(), "value", "count"
        )

    assert change(0, 5000) == (1, {0: 5000})
    assert change(1, 3) == change(1, 3) == (1, {0: 4997, 1: 3})
    assert change(2, 6000) == (2, {2: 6000})
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        change(0, 1)

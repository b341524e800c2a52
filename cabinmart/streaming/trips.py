"""Streaming jobs that track trip occupancy and orders whose trip is late or missing."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cabinmart.functions.measures import holds_seat, zero_if_null, ratio
from cabinmart.models.staging import STG_ORDERS
from cabinmart.operators.joins import join_aggregate
from cabinmart.operators.merge import latest_per_key
from cabinmart.streaming.runner import StreamStep, StreamJob
from cabinmart.streaming.sinks import (
    INITIAL_BATCH_ID,
    AppendOnlyTable,
    MergeOnReadTable,
)

# Pickle the two state functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IDs that differ only in this many low bits share one state store entry, and therefore one Python call.
_BLOCK_BITS = 8

# State and output schemas of the two state functions.
_SEAT_STATE_SCHEMA = "orders array<long>, updated array<boolean>, updates array<long>, trips array<long>, seats array<long>"
_SEAT_DELTA_SCHEMA = "trip_id long, seats long"
_ARRIVAL_STATE_SCHEMA = "trips array<long>, arrivals array<string>, awaited array<long>"
_WAITING_EVENT_SCHEMA = (
    "trip_id long, order_id string, order_ingested_at string, trip_ingested_at string"
)


def maintain_occupancy(
    job: StreamJob, updates: DataFrame, raw_orders: DataFrame, trips: DataFrame
) -> DataFrame:
    """Incrementally maintain seats sold per trip from the raw order and order update streams.

    The first step tracks each order's seats in state and emits seat deltas. The second sums the deltas per trip.
    `trips` contains trip fact rows, which seed the capacities when the stream first starts.
    """
    deltas_table = AppendOnlyTable(job, "seat_moves")
    occupancy_table = MergeOnReadTable(job, "occupancy", _compute_trip_occupancy)
    if not deltas_table.folder(INITIAL_BATCH_ID).exists():
        deltas_table.store(
            trips.select("trip_id", "max_seats").dropna(), INITIAL_BATCH_ID
        )

    orders = STG_ORDERS.apply(
        updates.unionByName(raw_orders, allowMissingColumns=True), "update_id"
    ).select(
        "order_id",
        F.col("update_id").isNotNull().alias("is_update"),
        *(zero_if_null(name).alias(name) for name in ("update_id", "trip_id")),
        zero_if_null(
            (holds_seat() & F.col("trip_id").isNotNull()).cast("bigint")
        ).alias("seats"),
    )
    keyed_deltas = _apply_with_state(
        orders.dropna(subset="order_id"),
        "order_id",
        _compute_seat_deltas,
        _SEAT_DELTA_SCHEMA,
        _SEAT_STATE_SCHEMA,
    )
    null_key_deltas = orders.where("order_id IS NULL AND seats > 0").select(
        keyed_deltas.columns
    )

    seats_sold = deltas_table.stream(
        "trip_id bigint, seats bigint, max_seats int"
    ).groupBy("trip_id")
    seats_sold = seats_sold.agg(
        zero_if_null(F.sum("seats")).alias("seats_sold"),
        F.max("max_seats").alias("max_seats"),
    )
    job.run(
        StreamStep(keyed_deltas.unionByName(null_key_deltas), deltas_table.store),
        StreamStep(seats_sold, occupancy_table.store, "update"),
    )
    return occupancy_table.read()


def _compute_seat_deltas(
    block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the net seat change per trip. An order's raw rows all count until it is updated, then only its latest update."""
    orders: dict[int, tuple[tuple[bool, int], Counter]] = {}
    deltas = Counter()

    def apply_row(
        order_id: int, is_update: bool, update_id: int, trip_id: int, seats: int, *_
    ) -> None:
        version, seats_by_trip = orders.setdefault(order_id, ((False, 0), Counter()))
        if (is_update, update_id) > version:
            deltas.subtract(seats_by_trip)
            orders[order_id] = (is_update, update_id), Counter()
        elif version != (False, 0):
            return
        orders[order_id][1][trip_id] += seats
        deltas[trip_id] += seats

    for row in zip(*(state.getOption or ())):
        apply_row(*row)
    deltas.clear()
    for chunk in chunks:
        for row in chunk.itertuples(index=False, name=None):
            apply_row(*row)
    state_rows = [
        (order_id, *version, *trip_seats)
        for order_id, (version, seats_by_trip) in orders.items()
        for trip_seats in seats_by_trip.items()
    ]
    state.update(tuple(map(list, zip(*state_rows))))
    yield pd.DataFrame(
        [delta for delta in deltas.items() if delta[1]],
        columns=["trip_id", "seats"],
        dtype="int64",
    )


def _compute_trip_occupancy(counts: DataFrame) -> DataFrame:
    occupancy_rate = ratio("seats_sold", "max_seats")
    booked_trips = latest_per_key(counts, "trip_id", "batch").where(
        F.col("seats_sold") > 0
    )
    return booked_trips.withColumns(
        {
            "booked_occupancy_rate": occupancy_rate,
            "overbooked": F.coalesce(occupancy_rate > 1, F.lit(False)),
        }
    )


def monitor_waiting_orders(
    job: StreamJob, raw_orders: DataFrame, raw_trips: DataFrame, max_wait_hours: float
) -> DataFrame:
    """Maintain a table of orders whose trip record arrived late ('late_trip') or is still missing ('no_trip').

    A trip can arrive any time before its orders, so a stream-stream join would have to buffer both sides
    indefinitely. Instead, the state holds one arrival time per trip, and an order is stored only if it raises an
    alert. New rows can only move an arrival time earlier, so an on-time order never becomes late.
    """
    order_ingested_at = F.col("order_ingested_at")
    trip_ingested_at = F.col("trip_ingested_at")
    deadline = F.timestamp_add(
        "MICROSECOND", F.lit(round(max_wait_hours * 3600e6)), order_ingested_at
    )

    def get_active_alerts(df: DataFrame) -> DataFrame:
        arrivals = df.groupBy("trip_id").agg(
            F.min(trip_ingested_at).alias("trip_ingested_at")
        )
        joined = join_aggregate(
            df.where(order_ingested_at.isNotNull()).drop("trip_ingested_at"),
            arrivals,
            "trip_id",
        )
        outcome = (
            F.when(trip_ingested_at.isNull(), "no_trip")
            .otherwise("late_trip")
            .alias("outcome")
        )
        overdue = joined.where(
            trip_ingested_at.isNull() | (trip_ingested_at > deadline)
        )
        return overdue.select(
            "order_id", "trip_id", order_ingested_at, trip_ingested_at, outcome
        )

    orders = raw_orders.select(
        "trip_id", "order_id", F.col("ingested_at").alias("order_ingested_at")
    )
    trips = raw_trips.select("trip_id", F.col("ingested_at").alias("trip_ingested_at"))
    events = orders.unionByName(trips, allowMissingColumns=True).dropna(
        subset="trip_id"
    )
    # Cast to string so pandas can't lose precision on long IDs in a column with nulls. Timestamps still sort correctly.
    string_columns = (
        column.cast("string")
        for column in (F.col("order_id"), order_ingested_at, trip_ingested_at, deadline)
    )
    string_events = events.select("trip_id", *string_columns).toDF(
        *events.columns, "deadline"
    )
    alert_events = _apply_with_state(
        string_events,
        "trip_id",
        _track_trip_arrivals,
        _WAITING_EVENT_SCHEMA,
        _ARRIVAL_STATE_SCHEMA,
    )

    alerts_table = MergeOnReadTable(job, "alerts", get_active_alerts)
    job.run(
        StreamStep(
            alert_events.select(
                *(F.col(field.name).cast(field.dataType) for field in events.schema)
            ),
            alerts_table.store,
        )
    )
    return alerts_table.read()


def _track_trip_arrivals(
    block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit orders whose trip is late or missing so far, and each new earliest arrival time for those trips."""
    trip_ids, arrival_times, alerted_trip_ids = state.getOption or ((), (), ())
    arrivals = dict(zip(trip_ids, arrival_times))
    alerted_trip_ids = set(alerted_trip_ids)
    for chunk in chunks:
        rows = list(chunk.itertuples(index=False, name=None))
        alert_events = []
        for trip_id, _, _, trip_ingested_at, *_ in rows:
            if isinstance(trip_ingested_at, str) and (
                trip_id not in arrivals or trip_ingested_at < arrivals[trip_id]
            ):
                arrivals[trip_id] = trip_ingested_at
                if trip_id in alerted_trip_ids:
                    alert_events.append((trip_id, None, None, trip_ingested_at))
        for trip_id, order_id, order_ingested_at, _, deadline, _ in rows:
            if isinstance(order_ingested_at, str) and (
                trip_id not in arrivals or arrivals[trip_id] > deadline
            ):
                alerted_trip_ids.add(trip_id)
                alert_events.append(
                    (trip_id, order_id, order_ingested_at, arrivals.get(trip_id))
                )
        if alert_events:
            yield pd.DataFrame(alert_events, columns=chunk.columns[:4])
    state.update((list(arrivals), list(arrivals.values()), list(alerted_trip_ids)))


def _apply_with_state(
    df: DataFrame, key: str, state_func: Callable, output_schema: str, state: str
) -> DataFrame:
    """Apply a state function to each block of adjacent IDs. Its input rows get an extra trailing `block` column."""
    grouped = df.withColumn("block", F.shiftright(key, _BLOCK_BITS)).groupBy("block")
    return grouped.applyInPandasWithState(
        state_func, output_schema, state, "append", GroupStateTimeout.NoTimeout
    )

"""Order aggregates computed without building the order fact table.

Catalyst does not push aggregates below joins, and a distinct count drags every other measure through its
shuffle. Counts and amounts are therefore pre-aggregated per trip before the join, and distinct customers are
counted separately from a narrow projection. Duplicate trip rows are reduced to a count before the join, so a
trip id that is skewed on both sides does not cause a many-to-many row explosion.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.clock import month_of, week_of
from cabinmart.functions.measures import ADDITIVE_MEASURES, order_measures, totals
from cabinmart.operators.joins import join_null_safe, join_aggregate


@dataclass(frozen=True)
class Demand:
    """Aggregates orders by order columns, trip columns, `service_week` or `service_month`.

    If `trips` is None, `orders` must already include the trip columns, as the stored order fact table does.
    """

    orders: DataFrame
    trips: DataFrame | None = None
    join_type: str = "left"

    @classmethod
    def from_staging(cls, orders: DataFrame, trips: DataFrame) -> Demand:
        return cls(
            orders,
            _with_periods(
                trips.withColumnRenamed("trip_start_date", "order_service_date")
            ),
        )

    @classmethod
    def from_fact(cls, order_fact: DataFrame) -> Demand:
        return cls(_with_periods(order_fact))

    def dated(self) -> Demand:
        """Filter to orders with a non-null service date."""
        has_date = F.col("order_service_date").isNotNull()
        if self.trips is None:
            return replace(self, orders=self.orders.where(has_date))
        return replace(self, trips=self.trips.where(has_date), join_type="inner")

    def with_order_column(self, name: str, value: Column) -> Demand:
        """Add a grouping column derived from order columns only."""
        return replace(self, orders=self.orders.withColumn(name, value))

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate the additive measures by `keys`. Only groups with orders are returned, including null keys."""
        if self.trips is None:
            return self.orders.groupBy(*keys).agg(*order_measures(*ADDITIVE_MEASURES))
        order_keys, trip_keys = self._split(keys)
        order_totals = self.orders.groupBy(order_keys).agg(
            *order_measures(*ADDITIVE_MEASURES)
        )
        trip_counts = self.trips.groupBy(trip_keys).agg(F.count("*").alias("copies"))
        joined = order_totals.join(trip_counts, "trip_id", self.join_type).fillna(
            1, "copies"
        )
        return joined.groupBy(*keys).agg(*totals(*ADDITIVE_MEASURES, times="copies"))

    def visits(self, *keys: str) -> DataFrame:
        """Select `customer_id` and `keys` for orders with a non-null customer. The result may contain duplicates."""
        orders = self.orders.where(F.col("customer_id").isNotNull())
        if self.trips is not None:
            _, trip_keys = self._split(keys)
            orders = join_aggregate(
                orders,
                self.trips.select(trip_keys).distinct(),
                "trip_id",
                self.join_type,
            )
        return orders.select("customer_id", *keys)

    def summary(self, *keys: str) -> DataFrame:
        """Return the totals by `keys` with an exact distinct count of `active_customers`."""
        return with_active_customers(self.totals(*keys), self.visits(*keys), keys)

    def _split(self, keys: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split `keys` into order columns and trip columns. Both lists include the `trip_id` join key."""
        non_join_keys = [key for key in keys if key != "trip_id"]
        return (
            ["trip_id", *(key for key in non_join_keys if key in self.orders.columns)],
            [
                "trip_id",
                *(key for key in non_join_keys if key not in self.orders.columns),
            ],
        )


def with_active_customers(
    aggregates: DataFrame, customer_activity: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `active_customers` to a table with one row per combination of keys."""
    customer_counts = customer_activity.groupBy(*keys).agg(
        *order_measures("active_customers")
    )
    return join_null_safe(aggregates, customer_counts, keys).fillna(
        0, "active_customers"
    )


def _with_periods(df: DataFrame) -> DataFrame:
    service_date = F.col("order_service_date")
    return df.withColumns(
        {"service_week": week_of(service_date), "service_month": month_of(service_date)}
    )

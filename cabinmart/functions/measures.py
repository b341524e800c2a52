"""Governed order metric definitions shared by marts, reports and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order statuses, as normalized in staging.
FINISHED, BOOKED, CANCELLED = ORDER_STATUSES = ("FINISHED", "BOOKED", "CANCELLED")

MONEY_TOTAL = "decimal(28,2)"

STATUS_COUNTS = ("finished_orders", "booked_orders", "cancelled_orders")
MONEY_MEASURES = ("gross_booking_value_eur", "realized_revenue_eur")

# Measures that can be rolled up from a finer grain. Active customers is a distinct count, so it is non-additive.
ADDITIVE_MEASURES = ("orders", *STATUS_COUNTS, "seats_sold", *MONEY_MEASURES)

_HOLDS_SEAT_SQL = f"order_status IN ('{FINISHED}', '{BOOKED}')"
_BOOKING_VALUE_SQL = f"if({_HOLDS_SEAT_SQL}, price_eur, 0)"
_REVENUE_SQL = f"if(order_status = '{FINISHED}', price_eur, 0)"


def _build_sum_sql(expression: str, data_type: str) -> str:
    return f"CAST(coalesce(sum({expression}), 0) AS {data_type})"


_ORDER_MEASURES = {
    "orders": "count(*)",
    "active_customers": "count(DISTINCT customer_id)",
    "finished_orders": f"count_if(order_status = '{FINISHED}')",
    "booked_orders": f"count_if(order_status = '{BOOKED}')",
    "cancelled_orders": f"count_if(order_status = '{CANCELLED}')",
    "seats_sold": f"count_if({_HOLDS_SEAT_SQL})",
    "gross_booking_value_eur": _build_sum_sql(_BOOKING_VALUE_SQL, MONEY_TOTAL),
    "realized_revenue_eur": _build_sum_sql(_REVENUE_SQL, MONEY_TOTAL),
}


def has_status(status: str) -> Column:
    """Check whether an order has the given status from `ORDER_STATUSES`. Return null if its status is null."""
    return F.col("order_status") == status


def holds_seat() -> Column:
    """Check whether an order occupies a seat. Finished and booked orders do; cancelled and unknown ones don't."""
    return F.expr(_HOLDS_SEAT_SQL)


def booking_value() -> Column:
    """Return an order's gross booking value: its price if finished or booked, otherwise 0."""
    return F.expr(_BOOKING_VALUE_SQL)


def revenue() -> Column:
    """Return an order's realized revenue: its price if finished, otherwise 0."""
    return F.expr(_REVENUE_SQL)


def order_measures(*names: str, **aliases: str) -> list[Column]:
    """Return the named aggregates over order rows. Use keywords to alias them, e.g. `dau="active_customers"`."""
    measures_by_alias = {**{name: name for name in names}, **aliases}
    return [
        F.expr(f"{_ORDER_MEASURES[measure]} AS {alias}")
        for alias, measure in measures_by_alias.items()
    ]


def totals(*columns: str, times: str | None = None) -> list[Column]:
    """Roll up counts and euro amounts from a finer grain, preserving their names and types.

    `times` optionally names a weight column by which each row's values are multiplied.
    """
    aggregates = []
    for name in columns:
        sum_sql = _build_sum_sql(
            f"{name} * {times}" if times else name,
            MONEY_TOTAL if name.endswith("_eur") else "bigint",
        )
        aggregates.append(F.expr(f"{sum_sql} AS {name}"))
    return aggregates


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of euro amounts, ignoring nulls and defaulting to 0."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def seats_sold() -> Column:
    """Compute seats sold from a row's finished and booked order counts."""
    return F.expr("finished_orders + booked_orders")


def cancellation_rate() -> Column:
    """Return the fraction of a row's orders that were cancelled, or 0 if it has no orders."""
    return F.expr("if(orders > 0, cancelled_orders / orders, 0) AS cancellation_rate")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator as a double, or null if the denominator is not positive."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from `previous`, or null if `previous` is not positive."""
    return ratio(current - previous, previous)

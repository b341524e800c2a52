"""A cube of orders, booking value and exact active customers by month, customer segment, aircraft size and status.

With a plain distinct count, Spark would shuffle every customer's rows once for each of the 16 grouping sets.
Instead, rows are shuffled by customer once, and each customer's first row per group is flagged for every
grouping set. Active customers can then be summed from the flags like any additive measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.clock import month_of
from cabinmart.functions.measures import MONEY_MEASURES, order_measures, totals
from cabinmart.models.dimensions import deduplicate_dimension
from cabinmart.operators.joins import join_aggregate

_MONTH, _SEGMENT, _SIZE, _STATUS = _ATTRIBUTES = (
    "service_month",
    "customer_segment",
    "aircraft_size_segment",
    "order_status",
)

# Each customer has one segment, so only these dimensions can vary across a customer's rows.
_ORDER_LEVEL_DIMENSIONS = (_MONTH, _SIZE, _STATUS)


def build_order_cube(
    orders: DataFrame, customers: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Build the cube from the order fact table and the customer and aircraft dimensions.

    The result has one row per grouping set and combination of dimension values. `rolled_up` is the grouping ID,
    with one bit set per rolled-up dimension: 8, 4, 2 and 1 in `_ATTRIBUTES` order.
    """
    orders_with_size = join_aggregate(
        orders, deduplicate_dimension(aircraft, "aircraft_id", _SIZE), "aircraft_id"
    )
    customer_totals = orders_with_size.groupBy(
        "customer_id", month_of("order_service_date").alias(_MONTH), _SIZE, _STATUS
    ).agg(*order_measures("orders", *MONEY_MEASURES))
    flags = _build_first_row_flags()
    flag_cols = {subset: "_".join(("customers_by", *subset)) for subset in flags}
    has_customer_id = F.col("customer_id").isNotNull()
    base_totals = (
        customer_totals.withColumns(
            {
                flag_cols[subset]: (has_customer_id & flag).cast("int")
                for subset, flag in flags.items()
            }
        )
        .join(
            deduplicate_dimension(customers, "customer_id", _SEGMENT),
            "customer_id",
            "left",
        )
        .groupBy(*_ATTRIBUTES)
        .agg(*totals("orders", *flag_cols.values(), *MONEY_MEASURES))
    )
    active_customers = F.coalesce(
        *(
            F.when(_is_grouped_by(subset), F.sum(name))
            for subset, name in flag_cols.items()
        )
    )
    cube = base_totals.cube(*_ATTRIBUTES).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        active_customers.alias("active_customers"),
        *totals("orders", *MONEY_MEASURES),
    )
    return cube.select(
        "rolled_up", *_ATTRIBUTES, "orders", "active_customers", *MONEY_MEASURES
    )


def _build_first_row_flags() -> dict[tuple[str, ...], Column]:
    """Map each subset of the order-level dimensions to a flag for a customer's first row in each group.

    Every proper subset is a prefix of one of three sort orders and the full set needs no sort, so three
    sorts cover all eight subsets.
    """
    flags = {_ORDER_LEVEL_DIMENSIONS: F.lit(True)}
    for sort_keys in ((_MONTH, _SIZE), (_SIZE, _STATUS), (_STATUS, _MONTH)):
        window = Window.partitionBy("customer_id").orderBy(*sort_keys)
        is_first_row = F.row_number().over(window) == 1
        first_key_changed, second_key_changed = (
            ~F.lag(key).over(window).eqNullSafe(F.col(key)) for key in sort_keys
        )
        flags[()] = is_first_row
        flags[sort_keys[:1]] = is_first_row | first_key_changed
        flags[sort_keys] = is_first_row | first_key_changed | second_key_changed
    return flags


def _is_grouped_by(subset: tuple[str, ...]) -> Column:
    return F.array(
        *(F.grouping(name) == 0 for name in _ORDER_LEVEL_DIMENSIONS)
    ) == F.lit([name in subset for name in _ORDER_LEVEL_DIMENSIONS])

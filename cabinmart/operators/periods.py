"""Period-over-period comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabinmart.functions.measures import zero_if_null
from cabinmart.runtime import materialize


def previous_month_value(value_col: str, month_col: str, keys: Sequence[str]) -> Column:
    """Return the previous calendar month's value, or null if it has no row. Requires one row per key and month."""
    window = Window.partitionBy(*keys).orderBy(month_col)
    return F.when(
        F.lag(month_col).over(window) == F.add_months(month_col, -1),
        F.lag(value_col).over(window),
    )


def with_previous_count(
    counts_df: DataFrame, period_col: str, period_days: int, count_col: str
) -> DataFrame:
    """Add `previous_<count_col>` to a DataFrame of counts with one row per period of `period_days` days.

    A missing period counts as 0. If it directly follows an existing period, it gets a row of zeros to show
    where activity stopped. The series is not extended past its last existing period.
    """
    counts_df = materialize(counts_df)
    shifted_df = counts_df.select(
        F.date_add(period_col, period_days).alias(period_col),
        F.col(count_col).alias(f"previous_{count_col}"),
    )
    joined_df = counts_df.join(
        shifted_df.where(
            F.col(period_col) <= max_value_subquery(counts_df, period_col)
        ),
        period_col,
        "full",
    )
    return joined_df.select(
        period_col,
        *(
            zero_if_null(name).alias(name)
            for name in joined_df.columns
            if name != period_col
        ),
    )


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery."""
    return df.agg(F.max(column)).scalar()

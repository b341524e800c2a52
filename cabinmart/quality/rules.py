"""Data quality rule types. A rule returns its violations and passes if there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import zero_if_null
from cabinmart.models.star import Star
from cabinmart.operators.joins import find_orphans

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Rule(ABC):
    """A data test on one column of one model. Nulls fail only `NotNull`."""

    name: ClassVar[str]

    model: str
    column: str
    _: KW_ONLY
    severity: str = ERROR

    @abstractmethod
    def violations(self, star: Star) -> DataFrame:
        """Return one row per violation of this rule."""

    def count_failures(self, star: Star) -> DataFrame:
        """Return a single row with the violation count in `failures`."""
        return self.violations(star).agg(F.count("*").alias("failures"))

    def _value_counts(self, star: Star) -> DataFrame:
        return (
            star[self.model]
            .where(F.col(self.column).isNotNull())
            .groupBy(self.column)
            .count()
        )


class RowRule(Rule):
    """A rule evaluated on each row independently, so multiple rules can share one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def violations(self, star: Star) -> DataFrame:
        return star[self.model].where(self.fails())


class NotNull(RowRule):
    """The value must not be null."""

    name = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


class NonNegative(RowRule):
    """The value must be at least 0."""

    name = "non_negative"

    def fails(self) -> Column:
        return F.col(self.column) < 0


class ValidRatio(RowRule):
    """The value must be between 0 and 1, inclusive."""

    name = "percentage_between_zero_and_one"

    def fails(self) -> Column:
        return ~F.col(self.column).between(0, 1)


@dataclass(frozen=True)
class NotBefore(RowRule):
    """The timestamp must not precede the one in the `start` column."""

    name = "valid_time_order"
    start: str

    def fails(self) -> Column:
        return F.col(self.column) < F.col(self.start)


class ValueRule(Rule):
    """A rule evaluated on each distinct non-null value of a column, with access to its `count`."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for values that violate the rule."""

    def violations(self, star: Star) -> DataFrame:
        return self._value_counts(star).where(self.fails())


class Unique(ValueRule):
    """Values must be unique. Each duplicated value counts as one failure."""

    name = "unique"

    def fails(self) -> Column:
        return F.col("count") > 1


@dataclass(frozen=True)
class AcceptedValues(ValueRule):
    """The value must be in `values`. Each distinct invalid value counts as one failure, regardless of row count."""

    name = "accepted_values"
    values: tuple[str, ...]

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ForeignKey(Rule):
    """The value must exist in the column of the same name in `parent`. Each orphaned row counts as one failure."""

    name = "relationships"
    parent: str

    def violations(self, star: Star) -> DataFrame:
        child_rows = star[self.model].where(F.col(self.column).isNotNull())
        return find_orphans(child_rows, star[self.parent], self.column)

    def count_failures(self, star: Star) -> DataFrame:
        # Aggregate first to shuffle each key once instead of once per row. Use a left join because Spark
        # could push an anti join below the aggregation.
        parent_keys = (
            star[self.parent]
            .select(self.column)
            .distinct()
            .withColumn("known", F.lit(True))
        )
        orphan_counts = (
            self._value_counts(star)
            .join(parent_keys, self.column, "left")
            .where(F.col("known").isNull())
        )
        return orphan_counts.agg(zero_if_null(F.sum("count")).alias("failures"))

"""The model dependency graph, resolved against one set of input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cabinmart.models.demand import Demand
from cabinmart.models.dimensions import (
    aircraft_dimension,
    customer_dimension,
    enriched_customers,
    route_dimension,
)
from cabinmart.models.facts import order_fact, trip_fact
from cabinmart.models.growth import growth_mart
from cabinmart.models.staging import STAGING_MODELS
from cabinmart.sources.inputs import CATALOG_PREFIX, Inputs
from cabinmart.sources.lake import MARTS, Lake

# Maps each model downstream of staging to its builder function and direct dependencies.
_DERIVED_MODELS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "int_customers_enriched": (
        enriched_customers,
        ("stg_customers", "stg_customer_groups", "stg_orders"),
    ),
    "int_trip_bookings": (
        trip_fact,
        ("stg_trips", "stg_orders", "stg_aeroplanes", "stg_aeroplane_models"),
    ),
    "dim_customer": (customer_dimension, ("int_customers_enriched",)),
    "dim_aircraft": (aircraft_dimension, ("stg_aeroplanes", "stg_aeroplane_models")),
    "dim_route": (route_dimension, ("stg_trips",)),
    "fct_orders": (order_fact, ("stg_orders", "stg_trips")),
    "fct_trips": (lambda trip_bookings_df: trip_bookings_df, ("int_trip_bookings",)),
    "growth_metrics_daily": (growth_mart, ("fct_orders", "fct_trips")),
}

# A custom model builder. It receives the Star and a callable that builds the model's default definition.
ModelOverride = Callable[["Star", Callable[[], DataFrame]], DataFrame]


def upstream_of(name: str) -> set[str]:
    """Return a model's direct and transitive dependencies."""
    parents = _DERIVED_MODELS[name][1] if name in _DERIVED_MODELS else ()
    return set(parents).union(*map(upstream_of, parents))


class Star:
    """Resolves model names to lazy DataFrames, as in `star["fct_orders"]`.

    `read_stored` returns a model that is already materialized, or None. All other models are built from
    their default definition unless they have an entry in `overrides`.
    """

    def __init__(
        self,
        inputs: Inputs,
        read_stored: Callable[[str], DataFrame | None] = lambda name: None,
        overrides: Mapping[str, ModelOverride] | None = None,
    ):
        self.inputs = inputs
        self._redefined = overrides or {}
        self._stored = read_stored

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Star:
        """Derive every model from the raw tables. Used by builds."""
        return cls(Inputs.open(spark, data_dir))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read the marts published in `data_dir` and derive the remaining models. Used by reports."""
        if data_dir.startswith(CATALOG_PREFIX):
            return cls.from_raw(spark, data_dir)
        lake = Lake(spark, data_dir)

        @cache
        def read_published_mart(name: str) -> DataFrame | None:
            return (
                lake.model(name).read()
                if name in MARTS and lake.model(name).exists()
                else None
            )

        return cls(Inputs.open(spark, data_dir), read_published_mart)

    def __getitem__(self, name: str) -> DataFrame:
        stored_df = self._stored(name)
        if stored_df is not None:
            return stored_df
        if name in self._redefined:
            return self._redefined[name](self, lambda: self._derive(name))
        return self._derive(name)

    def _derive(self, name: str) -> DataFrame:
        if name in STAGING_MODELS:
            return self.staged(name)
        build, parents = _DERIVED_MODELS[name]
        # Downstream models only need aggregates of the order fact table.
        return build(
            *(
                self.demand() if parent == "fct_orders" else self[parent]
                for parent in parents
            )
        )

    def is_stored(self, name: str) -> bool:
        return self._stored(name) is not None

    def staged(self, name: str, *extra_exprs: str) -> DataFrame:
        """Return a staging model, also selecting `extra_exprs` from its raw table."""
        model = STAGING_MODELS[name]
        return model.apply(self.inputs[model.raw_table], *extra_exprs)

    def demand(self) -> Demand:
        """Return orders for aggregation, from `fct_orders` if stored or overridden, otherwise from staging."""
        fact_df = (
            self["fct_orders"]
            if "fct_orders" in self._redefined
            else self._stored("fct_orders")
        )
        return (
            Demand.from_staging(self["stg_orders"], self["stg_trips"])
            if fact_df is None
            else Demand.from_fact(fact_df)
        )

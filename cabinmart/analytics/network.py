"""Graph analytics on the route network, with cities as nodes and routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.models.demand import Demand
from cabinmart.operators.graphs import shortest_path_lengths, page_rank

_EDGE_COLUMN_MAPPING = {"origin_city": "source", "destination_city": "target"}


def compute_shortest_paths(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the minimum number of legs for each reachable city pair, using only cities in the lookup table."""
    edges = trips.withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    for endpoint in _EDGE_COLUMN_MAPPING.values():
        edges = edges.join(
            cities.select(F.col("city_name").alias(endpoint)), endpoint, "left_semi"
        )
    return shortest_path_lengths(edges).toDF(
        "origin_city", "destination_city", "min_legs"
    )


def compute_city_pagerank(demand: Demand) -> DataFrame:
    """Compute each city's PageRank, weighted by seats sold. Inbound traffic from busy cities raises the score."""
    routes = (
        demand.totals(*_EDGE_COLUMN_MAPPING)
        .select(*_EDGE_COLUMN_MAPPING, "seats_sold")
        .toDF("source", "target", "weight")
    )
    edges = routes.where((F.col("source") != F.col("target")) & (F.col("weight") > 0))
    return page_rank(edges).toDF("city_name", "seats_out", "seats_in", "hub_score")

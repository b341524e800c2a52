"""Graph algorithms implemented as iterative joins. Edges must have non-null `source` and `target` columns.

Each algorithm runs to convergence and materializes its state to shared storage between iterations. This
truncates the lineage and limits recomputation after an executor loss to at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.operators.joins import join_aggregate, union_all
from cabinmart.runtime import materialize, release_materialized

_RANK_STEPS_PER_PASS = 12


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the connected `component` of every `node` that has an edge to another node.

    Each iteration contracts every node into the minimum of itself and its neighbours. The first iteration
    orders by node ID, which immediately contracts star subgraphs centred on their smallest node. Later ones use
    a new pseudo-random order, which shrinks any graph by a constant factor, so even a long chain takes
    O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mapping_dfs = []
    edges_df = materialize(_normalize_edges(edges_df))
    while not mapping_dfs or not edges_df.isEmpty():
        mapping_df = materialize(
            _select_min_neighbours(edges_df, shuffle=len(mapping_dfs))
        )
        mapping_dfs.append(mapping_df)
        contracted_df = previous_edges_df = edges_df
        for endpoint in ("source", "target"):
            labelled_df = contracted_df.join(
                mapping_df.withColumnRenamed("node", endpoint), endpoint
            )
            contracted_df = labelled_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges_df = materialize(_normalize_edges(contracted_df))
        release_materialized(previous_edges_df)

    components_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        roots_df = components_df.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        joined_df = join_aggregate(mapping_df, roots_df, "component")
        components_df = joined_df.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return (
        edges_df.where(F.col("source") != F.col("target")).select(endpoints).distinct()
    )


def _select_min_neighbours(edges_df: DataFrame, shuffle: int) -> DataFrame:
    def get_sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(shuffle), node_col) if shuffle else F.col(node_col)

    min_endpoint = F.when(
        get_sort_key("source") < get_sort_key("target"), F.col("source")
    ).otherwise(F.col("target"))
    candidates_df = edges_df.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_endpoint.alias("offer"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", get_sort_key("offer")).alias("component")
    )


def shortest_path_lengths(edges_df: DataFrame) -> DataFrame:
    """Return `source`, `target` and minimum `hops` for each pair of distinct nodes connected by a directed path.

    Runs a breadth-first search from all nodes at once. Early iterations, where the frontier is large, expand
    one hop at a time. Later ones expand along previously computed paths, so a long chain takes
    O(log n) iterations.
    """
    one_hop_df = (
        edges_df.where(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    path_dfs = [materialize(one_hop_df.withColumn("hops", F.lit(1)))]
    depth = 1
    while not (frontier_df := path_dfs[-1].where(F.col("hops") == depth)).isEmpty():
        visited_df = union_all(path_dfs)
        stride = max(1, depth // 2)
        extensions_df = visited_df.where(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        candidates_df = (
            frontier_df.select("source", F.col("target").alias("via"))
            .join(extensions_df, "via")
            .where(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        path_dfs.append(
            materialize(
                candidates_df.join(visited_df, ["source", "target"], "left_anti")
            )
        )
        depth += stride
    return union_all(path_dfs)


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning `node`, `weight_out`, `weight_in` and `score`.

    Edges must have a positive `weight`. Scores sum to 1, with an L1 error of at most `tolerance`.
    Teleportation and dangling nodes contribute the same amount to every node. That term only scales the
    solution, so it is set once per outer iteration, and each step is one join and sum with no global aggregate.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges_df = materialize(edges_df)
    nodes_df = materialize(_node_weights(edges_df))
    node_count, non_dangling_count = nodes_df.agg(
        F.count("*"), F.count_if(F.col("weight_out") > 0)
    ).first()
    if node_count == 0:
        return nodes_df.withColumn("score", F.lit(None).cast("double"))

    transitions_df = materialize(_transition_probabilities(edges_df, nodes_df, damping))
    state_df = nodes_df
    total_mass = 1.0
    non_dangling_mass = non_dangling_count / node_count
    ranks_df = nodes_df.withColumn("score", F.lit(1 / node_count))
    # Each outer iteration scales the error by at most this factor, so the latest delta bounds the remaining error.
    contraction_factor = damping**_RANK_STEPS_PER_PASS
    while True:
        scores_df = ranks_df
        teleport_score = (1 - damping * non_dangling_mass / total_mass) / node_count
        for _ in range(_RANK_STEPS_PER_PASS):
            contributions_df = scores_df.withColumnRenamed("node", "source").join(
                transitions_df, "source"
            )
            new_score = F.sum(F.col("score") * F.col("share")) + teleport_score
            scores_df = contributions_df.groupBy(F.col("target").alias("node")).agg(
                new_score.alias("score")
            )
        previous_df = state_df
        state_df = materialize(
            ranks_df.withColumnRenamed("score", "before").join(scores_df, "node")
        )
        release_materialized(previous_df)
        sum_exprs = (
            "sum(abs(score - before))",
            "sum(score)",
            "sum(if(weight_out > 0, score, 0))",
        )
        l1_delta, total_mass, non_dangling_mass = state_df.selectExpr(
            *sum_exprs
        ).first()
        ranks_df = state_df.drop("before").withColumn(
            "score", F.col("score") / total_mass
        )
        if (
            2 * l1_delta * contraction_factor / (1 - contraction_factor)
            <= tolerance * total_mass
        ):
            release_materialized(edges_df, transitions_df)
            return ranks_df


def _node_weights(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "stack(2, source, weight, 0 * weight, target, 0 * weight, weight) AS (node, out, in)"
    )
    return endpoints_df.groupBy("node").agg(
        F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in")
    )


def _transition_probabilities(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability. Zero-probability self-loops keep joins from dropping nodes."""
    weighted_df = edges_df.join(nodes_df.withColumnRenamed("node", "source"), "source")
    transition_dfs = [
        weighted_df.select(
            "source", "target", damping * F.col("weight") / F.col("weight_out")
        ),
        nodes_df.select("node", "node", F.lit(0.0)),
    ]
    return union_all(df.toDF("source", "target", "share") for df in transition_dfs)

"""Brute-force reference implementations of the graph algorithms."""

import numpy as np


def connected_components(node_sets):
    """Return the components formed by merging all sets that share a member."""
    components = []
    for members in map(frozenset, node_sets):
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if not component & members
        ] + [members.union(*overlapping)]
    return components


def fewest_hops(edges):
    """Return shortest path lengths as (source, target, hops), using a breadth-first search from each node."""
    paths = []
    for source in {start for start, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while frontier := {end for start, end in edges if start in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            paths += [(source, target, hops) for target in frontier]
    return paths


def page_rank(weights, damping=0.85):
    """Compute exact PageRank scores by solving the linear system. `weights` is keyed by (source, target)."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0) for source in nodes] for target in nodes],
        dtype=float,
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )

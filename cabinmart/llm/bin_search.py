"""Bin packing within a single shard: best-fit decreasing followed by a swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items largest first to the fullest bin they fit in."""
    bins = np.empty(len(sizes), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        # Bit r is set if some bin has exactly r free space; the lowest set bit at or above `size` is the best fit.
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return bins


def improve_by_swaps(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Apply moves and 1-for-1 or 2-for-1 swaps between underfull bins to increase the sum of squared bin loads.

    This objective favors shifting load from emptier bins to fuller ones, which concentrates free space in a few
    bins until they are empty. The search stops when no swap improves it or the bin count reaches its lower bound.
    """
    packing = _Packing(sizes, bins, capacity)
    min_bins = _bin_count_lower_bound(sizes, capacity)
    unvisited = set(packing.underfull().tolist())
    while unvisited:
        for bin_id in sorted(
            unvisited, key=lambda index: (-packing.fills[index], index)
        ):
            while (
                np.count_nonzero(packing.fills) > min_bins
                and (other_bin := packing.exchange(bin_id)) is not None
            ):
                unvisited.add(other_bin)
            unvisited.remove(bin_id)
    return packing.bins[: len(sizes)]


def _bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count: the total size must fit, and no two items over half capacity share a bin."""
    return max(-(-int(sizes.sum()) // capacity), np.count_nonzero(2 * sizes > capacity))


class _Packing:
    """Assignment of items to bins. Each bin has a fixed zero-size dummy item, so a move can be treated as a swap."""

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self.capacity, self.items = capacity, len(sizes)
        self.fills = np.bincount(bins, sizes).astype(np.int64)
        self.sizes = np.append(sizes, np.zeros_like(self.fills))
        self.bins = np.append(bins, np.arange(len(self.fills)))
        self.contents = defaultdict(set)
        for item, bin_id in enumerate(bins.tolist()):
            self.contents[bin_id].add(item)
        self.offered = np.flatnonzero(np.isin(self.bins, self.underfull()))

    def underfull(self) -> np.ndarray:
        return np.flatnonzero(self.fills % self.capacity)

    def exchange(self, bin_id: int) -> int | None:
        """Apply the best swap of up to two of this bin's items for one in another bin. Return that bin, or None."""
        load = self.fills[bin_id]
        if load in (0, self.capacity):
            return None
        other_bins = self.bins[self.offered]
        other_sizes = self.sizes[self.offered]
        other_loads = self.fills[other_bins]
        is_underfull = (other_loads > 0) & (other_loads < self.capacity)
        subsets_by_size = self._bundles(bin_id)
        subset_sizes = np.array([*sorted(subsets_by_size), self.capacity + 1])
        floor_sizes = np.repeat(subset_sizes[:-1], np.diff(subset_sizes))
        ceil_sizes = np.repeat(subset_sizes, np.diff(subset_sizes, prepend=-1))

        # The gain is convex in the load transferred, so only the largest or smallest feasible subset can be optimal.
        largest = floor_sizes.take(
            other_sizes + self.capacity - other_loads, mode="clip"
        )
        smallest = np.minimum(
            ceil_sizes.take(other_sizes + load - self.capacity, mode="clip"),
            other_sizes,
        )
        deltas = np.stack([np.maximum(largest, other_sizes), smallest]) - other_sizes
        gains = (
            deltas
            * (deltas + (other_loads - load))
            * (is_underfull & (other_bins != bin_id))
        )
        direction, best = divmod(int(gains.argmax()), len(other_bins))
        other_item = int(self.offered[best])
        other_bin = int(other_bins[best])
        self.offered = self.offered[is_underfull]
        if gains[direction, best] <= 0:
            return None
        for item in subsets_by_size[deltas[direction, best] + other_sizes[best]]:
            self._move(item, other_bin)
        if other_item < self.items:
            self._move(other_item, bin_id)
        return other_bin

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total size reachable with up to two of the bin's items to one subset with that total."""
        items_by_size = defaultdict(list)
        for item in sorted(self.contents[bin_id]):
            items_by_size[int(self.sizes[item])].append(item)
        candidates = [
            (size, item) for size, items in items_by_size.items() for item in items[:2]
        ]
        pairs = {
            size_a + size_b: (a, b)
            for (size_a, a), (size_b, b) in combinations(candidates, 2)
        }
        return {**pairs, **{size: (item,) for size, item in candidates}, 0: ()}

    def _move(self, item: int, target: int) -> None:
        source = self.bins[item]
        self.contents[source].remove(item)
        self.contents[target].add(item)
        self.fills[source] -= self.sizes[item]
        self.fills[target] += self.sizes[item]
        self.bins[item] = target

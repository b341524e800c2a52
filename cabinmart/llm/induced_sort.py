"""Build the suffix array and longest common prefix (LCP) array of a shard by external-memory induced sorting.

A suffix is L-type if it sorts after the next suffix and S-type if it sorts before; an S-type suffix preceded by an
L-type one is leftmost S-type (LMS). Once the LMS suffixes are sorted, one ascending pass through a priority queue
induces the order of all L-type suffixes, and one descending pass that of all S-type suffixes. The LMS suffixes are
sorted by naming the LMS substrings and recursing on the reduced string (SA-IS; Nong, Zhang and Chan, 2009). Each
tuple in the queue carries its LCP with its neighbour, and a run of equal symbols is induced in one step (Bingmann,
Fischer and Osipov, "Inducing suffix and LCP arrays in external memory", 2013).

Every text-sized array is allocated by the spill manager and processed in blocks, so memory stays bounded.
"""

from __future__ import annotations

import numpy as np

from cabinmart.llm.batches import differs_from_previous, concat_ranges
from cabinmart.llm.spill import DiskPriorityQueue, SpillManager

# A queue tuple is two packed integers: a key (bucket, rank of the inducing suffix) and a payload (position, LCP).
# The second field of each occupies this many low bits.
_LOW_BITS = 31
_LOW_MASK = (1 << _LOW_BITS) - 1


def sort_suffixes(
    text: np.ndarray, limit: int, workspace: SpillManager, alphabet_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor, capped at `limit`."""
    if len(text) >= _LOW_MASK:
        raise ValueError("A shard must be shorter than 2 GiB")
    if not len(text):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    level = _Level(text, alphabet_size, limit, workspace)
    lms_positions = level.valleys_among(range(len(text)))
    lms_by_substring = level.valleys_among(level.induce(lms_positions, None)[0])
    names, order, num_names = level.name_stretches(lms_positions, lms_by_substring)
    reduced_lcp = workspace.zeros(len(lms_positions), np.int32)
    if num_names < len(lms_positions):
        order, reduced_lcp = sort_suffixes(names, limit, workspace, num_names)
    return level.induce(*level.in_own_symbols(lms_positions, order, reduced_lcp))


class _Level:
    """The text, run lengths and bucket offsets for one recursion level."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, limit: int, workspace: SpillManager
    ):
        self.text = text
        self.limit = limit
        self.workspace = workspace
        self.run_to = self._run_lengths(text)
        self.run_from = self._run_lengths(text[::-1])[::-1]
        # Each symbol gets one bucket per leading run length of its induced suffixes, plus one for a pass's seeds.
        bucket_counts = workspace.zeros(alphabet_size + 1, np.int64)
        for block in workspace.blocks(len(text)):
            np.maximum.at(
                bucket_counts[1:], text[block], self.run_to[block].astype(np.int64) + 1
            )
        self.first_bucket = np.cumsum(bucket_counts, out=bucket_counts)

    def _run_lengths(self, text: np.ndarray) -> np.ndarray:
        """Return the length of the run of equal symbols ending at each position."""
        lengths = self.workspace.zeros(len(text), np.int32)
        for block in self.workspace.blocks(len(text)):
            offset = block.start
            positions = np.arange(offset, block.stop, dtype=np.int32)
            run_starts = positions * differs_from_previous(text[block])
            if offset and text[offset] == text[offset - 1]:
                run_starts[0] = offset - lengths[offset - 1]
            lengths[block] = positions - np.maximum.accumulate(run_starts) + 1
        return lengths

    def valleys_among(self, positions: range | np.ndarray) -> np.ndarray:
        text = self.text
        lms_positions = self.workspace.zeros(len(self.text) // 2, np.int32)
        num_lms = 0
        for block in self.workspace.blocks(len(positions)):
            candidates = (
                np.arange(block.start, block.stop)
                if isinstance(positions, range)
                else positions[block]
            )
            candidates = candidates[
                text.take(candidates - 1, mode="clip") > text[candidates]
            ]
            candidates = candidates[
                text.take(candidates + self.run_from[candidates], mode="clip")
                > text[candidates]
            ]
            lms_positions[num_lms : num_lms + len(candidates)] = candidates
            num_lms += len(candidates)
        return lms_positions[:num_lms]

    def name_stretches(
        self, lms: np.ndarray, lms_by_substring: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Name each LMS substring by its rank. Return the names, the LMS indices in name order and the name count."""
        names, order = (self.workspace.zeros(len(lms), np.int32) for _ in range(2))
        index_by_position = self.workspace.zeros(len(self.text) // 2 + 1, np.int32)
        for block in self.workspace.blocks(len(lms)):
            index_by_position[lms[block] // 2] = np.arange(block.start, block.stop)
        last_name = 0
        for block in self.workspace.blocks(len(lms), start=1):
            starts = lms_by_substring[block.start - 1 : block.stop]
            order[block.start - 1 : block.stop] = indices = index_by_position[
                starts // 2
            ]
            lengths = (
                np.where(
                    indices + 1 < len(lms),
                    lms.take(indices + 1, mode="clip"),
                    len(self.text),
                )
                - starts
                + 1
            )
            max_lcp = lengths[1:] * (lengths[1:] == lengths[:-1])
            differs = (
                self._extend(starts[:-1], starts[1:], np.zeros_like(max_lcp), max_lcp)
                < lengths[1:]
            )
            names[indices[1:]] = last_name + np.cumsum(differs)
            last_name += np.count_nonzero(differs)
        return names, order, last_name + 1

    def in_own_symbols(
        self, lms_positions: np.ndarray, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the reduced string's suffix and LCP arrays to sorted LMS positions and their LCPs in this text."""
        positions, lcp = (
            self.workspace.zeros(len(lms_positions), np.int32) for _ in range(2)
        )
        positions[:1] = lms_positions[order[:1]]
        for block in self.workspace.blocks(len(lms_positions), start=1):
            positions[block] = lms_positions[order[block]]
            known_lcp = np.minimum(
                lms_positions[order[block] + reduced_lcp[block]] - positions[block],
                self.limit,
            )
            prev_positions = positions[block.start - 1 : block.stop - 1]
            lcp[block] = self._extend(
                prev_positions,
                positions[block],
                known_lcp,
                np.full(len(known_lcp), self.limit),
            )
        return positions, lcp

    def _extend(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Extend the known LCP of each suffix pair one run at a time, up to `max_lcp`."""
        max_lcp = np.minimum(max_lcp, len(self.text) - np.maximum(left, right))
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            left_pos = left[active] + lcp[active]
            right_pos = right[active] + lcp[active]
            matches = self.text[left_pos] == self.text[right_pos]
            active = active[matches]
            lcp[active] += np.minimum(
                self.run_from[left_pos[matches]], self.run_from[right_pos[matches]]
            )
            active = active[lcp[active] < max_lcp[active]]
        return np.minimum(lcp, max_lcp)

    def induce(
        self, lms_positions: np.ndarray, lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Induce the order of all suffixes from the LMS suffixes, and their LCPs if the LMS LCPs are given."""
        l_type = _InductionPass(
            self, ascending=True, with_prefixes=lcp is not None
        ).run(lms_positions, lcp)
        return _InductionPass(self, ascending=False, with_prefixes=lcp is not None).run(
            *l_type
        )


class _InductionPass:
    """A pass that pops suffixes in order and pushes the run preceding each one if it sorts later in the pass."""

    def __init__(self, level: _Level, ascending: bool, with_prefixes: bool):
        self.level = level
        self.ascending = ascending
        self.with_prefixes = with_prefixes
        self.queue = DiskPriorityQueue(level.workspace)
        # Rank 0 is reserved for the empty suffix.
        self.next_rank = 1
        self.previous = np.array([[-1, 0]])
        self.last_inducer = level.workspace.zeros(
            int(level.first_bucket[-1]) * with_prefixes, np.int32
        )
        # Monotonic stack: ranks with an LCP below all later ones answer any range minimum query up to the current rank.
        self.low_ranks = np.zeros(0, np.int64)
        self.low_values = np.zeros(0, np.int32)

    def run(
        self, seeds: np.ndarray, seed_lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the L-type suffixes if ascending, otherwise all suffixes, and optional LCPs, in reverse pass order."""
        level = self.level
        workspace = self.level.workspace
        size = len(self.level.text)
        for block in workspace.blocks(len(seeds)):
            buckets = self._buckets(level.text[seeds[block]], seeded=True)
            block_lcp = seed_lcp[block] if self.with_prefixes else 0
            tuples = _pack_tuples(
                buckets, np.arange(block.start, block.stop), seeds[block], block_lcp
            )
            self.queue.push(tuples.take(self._by_bucket(buckets), axis=0))
        if self.ascending:
            self._push_runs(np.array([size]), np.array([0]))

        order = workspace.zeros(size, np.int32)
        lcp = workspace.zeros((size + 1) * self.with_prefixes, np.int32)
        num_written, num_popped = 0, 0
        while len(tuples := self.queue.peek(4 * num_popped + 256)):
            positions, popped_lcp, is_output = self._pop(tuples)
            num_popped = len(positions)
            end = num_written + len(positions[is_output])
            order[num_written:end] = positions[is_output]
            if self.with_prefixes:
                lcp[num_written:end] = popped_lcp[is_output]
            num_written = end
        return order[:num_written][::-1], (
            lcp[1 : num_written + 1][::-1] if self.with_prefixes else None
        )

    def _buckets(self, symbols: np.ndarray, seeded: bool = False) -> np.ndarray:
        """Return each symbol's first bucket in pass order, or its last bucket for seeds."""
        offsets = self.level.first_bucket
        boundaries = (offsets[1:] if self.ascending == seeded else offsets).take(
            symbols
        )
        return (boundaries if self.ascending else offsets[-1] - boundaries) - seeded

    def _by_bucket(self, buckets: np.ndarray) -> np.ndarray:
        return np.argsort(
            buckets.astype(np.min_scalar_type(self.level.first_bucket[-1])),
            kind="stable",
        )

    def _pop(
        self, tuples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | slice]:
        """Pop the tuples that sort before any newly induced suffix. Return positions, LCPs and an output selector."""
        text = self.level.text
        positions = tuples[:, 1] >> _LOW_BITS
        buckets = tuples[:, 0] >> _LOW_BITS
        symbols = text.take(positions)
        prev_symbols = text.take(positions - 1, mode="clip")
        inducers = np.flatnonzero(
            prev_symbols > symbols if self.ascending else prev_symbols < symbols
        )
        count = len(tuples)
        if len(inducers):
            count = int(
                np.searchsorted(buckets, self._buckets(prev_symbols[inducers]).min())
            )
            inducers = inducers[: np.searchsorted(inducers, count)]
        self.queue.drop(count)

        lcp = self._common_prefixes(tuples[:count]) if self.with_prefixes else None
        if len(inducers):
            self._push_runs(positions[inducers], self.next_rank + inducers)
        self.next_rank += count
        is_output = (
            buckets[:count] != self._buckets(symbols[:count], seeded=True)
            if self.ascending
            else slice(None)
        )
        return positions[:count], lcp, is_output

    def _common_prefixes(self, tuples: np.ndarray) -> np.ndarray:
        """Return LCPs, using the stored value within a bucket. Across buckets, only the leading run can match."""
        level = self.level
        with_previous = np.concatenate([self.previous, tuples])
        self.previous = tuples[-1:]
        lcp = (tuples[:, 1] & _LOW_MASK).astype(np.int32)
        buckets, positions = (with_previous >> _LOW_BITS).T
        boundaries = np.flatnonzero(buckets[1:] != buckets[:-1])
        left = positions[boundaries]
        right = positions[boundaries + 1]
        run_lengths = np.minimum(
            np.minimum(level.run_from[left], level.run_from[right]), level.limit
        )
        lcp[boundaries] = run_lengths * (
            (level.text[left] == level.text[right]) & (buckets[boundaries] >= 0)
        )

        is_minimum = differs_from_previous(
            np.minimum.accumulate(self.low_values[::-1])
        )[::-1]
        self.low_ranks = np.concatenate(
            [self.low_ranks[is_minimum], self.next_rank + np.arange(len(lcp))]
        )
        self.low_values = np.concatenate([self.low_values[is_minimum], lcp])
        return lcp

    def _push_runs(self, run_ends: np.ndarray, ranks: np.ndarray) -> None:
        """Push every suffix of the runs that end just before the suffixes of the given ranks."""
        lengths = self.level.run_to.take(run_ends - 1)
        offsets = concat_ranges(1, lengths)
        positions = np.repeat(run_ends, lengths) - offsets
        ranks = np.repeat(ranks, lengths)
        buckets = self._buckets(self.level.text.take(positions)) + offsets - 1
        order = self._by_bucket(buckets)
        buckets = buckets[order]
        ranks = ranks[order]
        lcp = 0
        if len(self.low_ranks):
            lcp = np.minimum(
                offsets[order] + self._least_since_last(buckets, ranks),
                self.level.limit,
            )
        self.queue.push(_pack_tuples(buckets, ranks, positions[order], lcp))

    def _least_since_last(self, buckets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each inducer's LCP with the previous inducer into the same bucket, using a range minimum query."""
        bucket_starts = np.flatnonzero(differs_from_previous(buckets))
        prev_ranks = np.concatenate([[0], ranks[:-1]])
        prev_ranks[bucket_starts] = self.last_inducer[buckets[bucket_starts]]
        self.last_inducer[buckets[bucket_starts]] = np.maximum.reduceat(
            ranks, bucket_starts
        )
        ranges = np.empty((len(ranks), 2), np.int64)
        ranges[:, 0], ranges[:, 1] = prev_ranks, ranks
        ranges += len(self.low_ranks) - self.low_ranks[-1]
        ranges[bucket_starts, 0] = np.searchsorted(
            self.low_ranks, prev_ranks[bucket_starts], "right"
        )
        return np.minimum.reduceat(
            np.concatenate([self.low_values, self.low_values[:1]]), ranges.ravel()
        )[::2]


def _pack_tuples(
    buckets: np.ndarray, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    tuples = np.empty((len(buckets), 2), np.int64)
    tuples[:, 0] = buckets << _LOW_BITS | ranks
    tuples[:, 1] = positions.astype(np.int64) << _LOW_BITS | lcp
    return tuples

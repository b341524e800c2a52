"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of chunks in which the queue serves its sorted pairs. More chunks make pushes cheaper but merges costlier.
_NUM_CHUNKS = 8
_MIN_CHUNK_SIZE = 1 << 10


@dataclass(frozen=True)
class SpillManager:
    """Spills arrays and queues larger than `memory_bytes` to `folder`. Without a folder, they stay in memory.

    Spill files are anonymous, so they are removed once no longer in use, even if the process is killed.
    """

    folder: str | None = None
    memory_bytes: int = 1 << 23

    @property
    def block_items(self) -> int:
        """The number of pairs of 64-bit values that fit in the memory budget."""
        return max(1, self.memory_bytes // 16)

    def zeros(self, shape: int | tuple[int, int], dtype: type) -> np.ndarray:
        if (
            self.folder is None
            or np.prod(shape) * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def blocks(self, end: int, start: int = 0) -> Iterator[slice]:
        return (
            slice(offset, min(offset + self.block_items, end))
            for offset in range(start, end, self.block_items)
        )


class DiskPriorityQueue:
    """A priority queue of (key, payload) pairs with unique keys, pushed and popped in bulk.

    The smallest pairs are held in a sorted front buffer. The rest are buffered in memory until they exceed the
    memory budget, then spilled to disk as a sorted run. Runs are only read sequentially.
    """

    def __init__(self, spill_manager: SpillManager):
        self._workspace = spill_manager
        self._front = np.zeros((0, 2), np.int64)
        self._waiting: list[np.ndarray] = []
        self._held = 0
        self._runs: list[np.ndarray] = []

    def push(self, pairs: np.ndarray) -> None:
        """Add (key, payload) rows, which must already be sorted by key."""
        if len(self._front) and (
            split := np.searchsorted(pairs[:, 0], self._front[-1, 0])
        ):
            self._front, pairs = _merged([self._front, pairs[:split]]), pairs[split:]
        self._waiting.append(pairs)
        self._held += len(pairs)
        if self._held > self._workspace.block_items:
            run = self._workspace.zeros((self._held, 2), np.int64)
            run[:] = _merged(self._waiting)
            self._runs.append(run)
            self._waiting, self._held = [], 0

    def peek(self, count: int) -> np.ndarray:
        """Return up to `count` of the smallest pairs in key order. The result is empty only if the queue is empty."""
        if not len(self._front) and (self._held or self._runs):
            self._refill()
        return self._front[:count]

    def drop(self, count: int) -> None:
        """Remove the `count` smallest pairs. `count` must not exceed the number returned by the last `peek`."""
        self._front = self._front[count:]

    def _refill(self) -> None:
        runs = [_merged([self._front, *self._waiting]), *self._runs]
        chunk_size = min(
            max(sum(map(len, runs)) // _NUM_CHUNKS, _MIN_CHUNK_SIZE),
            self._workspace.block_items,
        )
        cutoff_key = min(
            run[min(chunk_size // len(runs), len(run) - 1), 0]
            for run in runs
            if len(run)
        )
        splits = [
            np.searchsorted(run[: chunk_size + 1, 0], cutoff_key, "right")
            for run in runs
        ]
        self._front = _merged([run[:split] for run, split in zip(runs, splits)])
        in_memory, *on_disk = (run[split:] for run, split in zip(runs, splits))
        self._waiting, self._held = [in_memory], len(in_memory)
        self._runs = [run for run in on_disk if len(run)]


def _merged(runs: list[np.ndarray]) -> np.ndarray:
    pairs = np.concatenate(runs)
    return pairs.take(np.argsort(pairs[:, 0], kind="stable"), axis=0)

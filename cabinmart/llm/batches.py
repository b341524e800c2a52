"""NumPy helpers for processing batches within a task: text encoding, word hashing and ragged arrays.

A ragged array stores flat `values` and row offsets in `bounds`; row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length rows stored as flat values and row offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build one row per numeric list. Nulls become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0)
        return cls(
            np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def decoded(self) -> Iterator[str]:
        """Decode each row as UTF-8, replacing invalid bytes with U+FFFD."""
        return (str(row.data, "utf-8", "replace") for row in self.rows())

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row offsets and the given values."""
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def ending_with(self, value: int) -> RaggedArray:
        """Return a copy with `value` appended to each row."""
        return RaggedArray(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each row to a scalar with `ufunc`. Empty rows reduce to 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty], dtype=dtype)
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows.rows():
            row.sort()
        is_first = np.append(differs_from_previous(sorted_rows.values), True)
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def translated(self, table: bytes) -> RaggedArray:
        """Map each byte through a 256-entry translation table."""
        return self.holding(
            np.frombuffer(self.values.tobytes().translate(table), np.uint8)
        )

    def lower(self) -> RaggedArray:
        """Lowercase ASCII letters."""
        return self.translated(bytes(range(256)).lower())

    def to_arrow(self) -> pa.ListArray:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


def iter_slices(array: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into row slices of about `size` bytes or items. Structs are sized by their first field."""
    if pa.types.is_struct(array.type):
        return iter_slices(array.field(0), size)
    length_fn = (
        pc.list_value_length if hasattr(array.type, "value_type") else pc.binary_length
    )
    offsets = lengths_to_offsets(np.asarray(pc.fill_null(length_fn(array), 0)) + 1)[:-1]
    split_points = [
        *np.flatnonzero(differs_from_previous(offsets // size)).tolist(),
        len(array),
    ]
    return (slice(start, end) for start, end in pairwise(split_points))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate multipliers for a family of hash functions, deterministically across machines."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * HASH_MULTIPLIER
        )
        | 1
    )


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    lengths = ends - starts
    chunks = sliding_int_view(data, "<u8")
    hashes = mix64(
        lengths.astype(np.uint64) * HASH_MULTIPLIER
        ^ chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ chunks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    hashes[pending] = hash_long_spans(data, starts[pending], ends[pending])
    return hashes


def hash_long_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    return np.array(
        [
            xxhash.xxh3_64_intdigest(view[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        np.uint64,
    )


def find_runs(texts: RaggedArray, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and end offsets of each text's maximal runs of bytes where `mask` is true."""
    in_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=in_run[1:-1])
    in_run[texts.bounds] = False
    starts = np.flatnonzero(mask > in_run[:-1])
    ends = np.flatnonzero(mask > in_run[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.bounds)), ends


def find_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and end offsets of words, splitting on ASCII whitespace (space and bytes 9 to 13)."""
    return find_runs(texts, (texts.values != 32) & (texts.values - np.uint8(9) > 4))


def hash_words(texts: RaggedArray) -> RaggedArray:
    starts, ends = find_words(texts)
    return starts.holding(hash_spans(texts.values, starts.values, ends))


def hash_word_windows(words: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the `width`-word n-gram at each word, truncated at the end of its text, and flag the full-length ones."""
    remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for offset in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes[:-offset] += words.values[offset:] * (remaining[:-offset] > offset)
    return mix64(hashes), remaining >= width

"""Split texts into overlapping chunks so that identical substrings fall in chunks with the same anchor.

A byte window's anchor is the hash of its minimizer: the leftmost n-gram with the smallest hash
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). It depends only on
the window's contents, and adjacent windows usually share it. A chunk is a run of windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabinmart.llm.batches import (
    HASH_MULTIPLIER,
    RaggedArray,
    differs_from_previous,
    hash_long_spans,
    sliding_int_view,
    concat_ranges,
)

# Limit the window size and the number of windows per batch so that positions fit in 16 bits.
MAX_WINDOW_BYTES = _WINDOWS_AT_ONCE = 1 << 15
# Periodic text has the same anchor throughout. Splitting after this many periods produces identical chunks.
_HITS_PER_PIECE = 32


class Pieces(NamedTuple):
    """Parallel arrays of chunk metadata: source row, byte offset, length, anchor, anchor count and content hash."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray
    digest: np.ndarray


def split_by_minimizers(
    texts: RaggedArray, window_size: int, ngram_size: int
) -> Pieces:
    """Split texts into chunks that cover each window exactly once, anchored by n-grams. Both sizes are in bytes."""
    has_full_window = texts.lengths >= window_size
    if not has_full_window.any():
        return Pieces(*np.zeros((len(Pieces._fields), 0), np.int64))
    change_points, anchors = _find_minimizers(texts.values, window_size, ngram_size)
    start_limits = texts.bounds[1:] - window_size + 1
    boundaries = np.unique(
        np.concatenate(
            [
                change_points,
                texts.bounds[:-1][has_full_window],
                start_limits[has_full_window],
            ]
        )
    )
    rows = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + window_size - 1
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    run_starts = np.flatnonzero(
        differs_from_previous(anchors) | differs_from_previous(rows)
    )
    first_hits = np.flatnonzero(
        concat_ranges(0, np.diff(run_starts, append=len(rows))) % _HITS_PER_PIECE == 0
    )
    hit_counts = np.diff(first_hits, append=len(rows))
    rows = rows[first_hits]
    starts = starts[first_hits]
    ends = ends[first_hits + hit_counts - 1]
    digests = hash_long_spans(texts.values, starts, ends).view(np.int64)
    return Pieces(
        rows,
        starts - texts.bounds[rows],
        ends - starts,
        anchors[first_hits].view(np.int64),
        hit_counts,
        digests,
    )


def _find_minimizers(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose minimizer position differs from the previous window's."""
    batch_results = []
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_AT_ONCE):
        hashes = _hash_ngrams(
            data[offset : offset + _WINDOWS_AT_ONCE + window_size - 1], ngram_size
        )
        minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        for step in _doubling_steps(1, window_size - ngram_size + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        change_points = np.flatnonzero(differs_from_previous(minima))
        positions = (minima[change_points] & 0xFFFF).astype(np.int64)
        batch_results.append(
            (offset + change_points, offset + positions, hashes[positions])
        )
    change_points, positions, anchors = map(np.concatenate, zip(*batch_results))
    position_changed = differs_from_previous(positions)
    return change_points[position_changed], anchors[position_changed]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    hashes = sliding_int_view(data, "<u8")[: len(data) - width + 1] & np.uint64(
        (1 << 8 * width) - 1
    )
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> 32
    for step in _doubling_steps(width, ngram_size):
        hashes = hashes[:-step] * (HASH_MULTIPLIER + 2 * step) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the offsets that grow a span from `width` to `target_width`, at most doubling it at each step."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step

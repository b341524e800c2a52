"""Segment words into vocabulary pieces using suffix array matching.

The words in a batch are concatenated and their suffixes sorted. Binary search finds the range of suffixes that
start with each piece, and each match becomes a lattice edge. Edges are sorted by position and relaxed from left
to right, vectorized across all words.

For a unigram model, the edge with the highest cumulative score is selected (Viterbi). Byte-pair encoding (BPE)
does not maximise a score, but its output is the only path on which every adjacent pair of pieces is compatible:
encoding the pair on its own yields the same two pieces. For BPE, an edge is therefore selected if it is
compatible with the preceding piece.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cabinmart.llm.batches import (
    HASH_MULTIPLIER,
    RaggedArray,
    lengths_to_offsets,
    differs_from_previous,
    concat_ranges,
)

# Sentinel for an out-of-vocabulary character or the start of a word.
NO_PIECE = -1

_VERDICT_BITS = 22
# Late positions in the longest words have so few edges that a plain loop is faster than vectorized operations.
_FEW_EDGES = 24


class _Edges(NamedTuple):
    """Lattice edges, one per piece match. `positions` is relative to the word, `starts` and `ends` to the batch."""

    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Segmenter:
    """Word segmenter for a piece -> (id, score) vocabulary. Every character in a piece must itself be a piece."""

    def __init__(self, vocabulary: Mapping[str, tuple[int, float]], by_merging: bool):
        self._by_merging = by_merging
        self._score_of = {piece: score for piece, (_, score) in vocabulary.items()}
        self._pieces = list(vocabulary)
        self._ids = np.array(
            [*(piece_id for piece_id, _ in vocabulary.values()), NO_PIECE], np.int32
        )
        self._scores = np.array([*self._score_of.values(), 0], np.float32)
        self._lengths = np.array([*map(len, vocabulary), 1], np.int32)
        self._alphabet = np.unique(_code_points("".join(vocabulary)))
        self._letter_of = np.zeros(0x110000, np.uint16)
        self._letter_of[self._alphabet] = np.arange(1, len(self._alphabet) + 1)
        self._spelling = np.zeros((len(vocabulary), self._lengths.max()), np.uint16)
        char_mask = np.arange(self._spelling.shape[1]) < self._lengths[:-1, None]
        self._spelling[char_mask] = self._letter_of[_code_points("".join(vocabulary))]
        # Direct-mapped cache of recent piece pairs. Each entry is 2 * pair key, plus 1 if the pair is compatible.
        self._verdicts = np.full(1 << _VERDICT_BITS, -1, np.int64)
        self._recent_fit = lru_cache(1 << 16)(self._stay_apart)

    def segment(self, words: list[str]) -> tuple[RaggedArray, np.ndarray]:
        """Return each word's piece ids and each piece's last code point, which identifies NO_PIECE characters."""
        code_points = _code_points("".join(words))
        word_offsets = lengths_to_offsets([len(word) for word in words])
        last_piece = self._relax(
            self._edges_by_position(self._letter_of[code_points], word_offsets),
            len(code_points),
        )
        is_end = np.zeros(len(code_points) + 1, bool)
        starts = word_offsets[:-1]
        ends = word_offsets[1:]
        while len(ends):
            is_end[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        ends = np.flatnonzero(is_end)
        return (
            RaggedArray(
                self._ids[last_piece[ends]],
                np.searchsorted(ends, word_offsets, "right"),
            ),
            code_points[ends - 1],
        )

    def _edges_by_position(
        self, char_ids: np.ndarray, word_offsets: np.ndarray
    ) -> _Edges:
        """Build the lattice edges, sorted by start position within their word."""
        starts, pieces = self._occurrences(char_ids)
        oov_starts = np.flatnonzero(char_ids == 0).astype(np.int32)
        starts = np.append(starts, oov_starts)
        pieces = np.append(pieces, np.full_like(oov_starts, NO_PIECE))
        positions = concat_ranges(0, np.diff(word_offsets))
        remaining_chars = (
            np.repeat(np.diff(word_offsets), np.diff(word_offsets)) - positions
        ).astype(np.int32)
        valid_indices = np.flatnonzero(self._lengths[pieces] <= remaining_chars[starts])
        positions = positions.astype(np.min_scalar_type(positions.max()))[
            starts[valid_indices]
        ]
        order = np.argsort(positions, kind="stable")
        starts = starts[valid_indices][order]
        pieces = pieces[valid_indices][order]
        return _Edges(positions[order], starts, starts + self._lengths[pieces], pieces)

    def _occurrences(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece index of every vocabulary match."""
        depth = self._spelling.shape[1]
        is_present = np.bincount(char_ids, minlength=len(self._alphabet) + 1) > 0
        is_present[0] = True
        suffix_array = build_suffix_array((np.cumsum(is_present) - 1)[char_ids], depth)
        padded = np.append(char_ids, np.zeros(depth, np.uint16)).astype(">u2")
        suffixes = np.ndarray(len(char_ids), f"S{2 * depth}", padded, strides=(2,))[
            suffix_array
        ]

        candidates = np.flatnonzero(is_present[self._spelling].all(axis=1)).astype(
            np.int32
        )
        lower = self._spelling[candidates]
        lower, upper = (
            key.astype(">u2").view(suffixes.dtype)[:, 0]
            for key in (lower, np.where(lower, lower, 0xFFFF))
        )
        range_starts = np.searchsorted(suffixes, lower)
        counts = np.searchsorted(suffixes, upper, "right") - range_starts
        return suffix_array[concat_ranges(range_starts, counts)], np.repeat(
            candidates, counts
        )

    def _relax(self, edges: _Edges, num_chars: int) -> np.ndarray:
        """Return a backpointer per position: the last piece in the segmentation of the word prefix ending there."""
        last_piece = np.full(num_chars + 1, NO_PIECE, np.int32)
        best_scores = np.full(num_chars + 1, -np.inf, np.float32)
        counts = np.bincount(edges.positions)
        edge_offsets = lengths_to_offsets(
            counts[np.minimum.accumulate(counts) > _FEW_EDGES]
        ).tolist()
        for position, (first, end) in enumerate(pairwise(edge_offsets)):
            _, starts, ends, pieces = (field[first:end] for field in edges)
            if self._by_merging:
                is_selected = self._fit(
                    last_piece[starts] if position else np.full_like(pieces, NO_PIECE),
                    pieces,
                )
            else:
                path_scores = self._scores[pieces] + (
                    best_scores[starts] if position else 0
                )
                is_selected = path_scores > best_scores[ends]
                best_scores[ends[is_selected]] = path_scores[is_selected]
            last_piece[ends[is_selected]] = pieces[is_selected]

        for position, start, end, piece in zip(
            *(field[edge_offsets[-1] :].data for field in edges)
        ):
            if self._by_merging:
                is_selected = self._recent_fit(
                    last_piece.item(start) if position else NO_PIECE, piece
                )
            elif (
                is_selected := (
                    path_score := self._scores[piece]
                    + (best_scores[start] if position else 0)
                )
                > best_scores[end]
            ):
                best_scores[end] = path_score
            if is_selected:
                last_piece[end] = piece
        return last_piece

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left + np.int64(1)) * len(self._ids) + right + 1
        slots = (
            pair_keys.view(np.uint64) * HASH_MULTIPLIER >> 64 - _VERDICT_BITS
        ).view(np.int64)
        entries = self._verdicts.take(slots)
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            uncached_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            pairs = (divmod(key, len(self._ids)) for key in uncached_keys.tolist())
            is_compatible = [self._stay_apart(a - 1, b - 1) for a, b in pairs]
            self._verdicts[slots[cache_misses]] = entries[cache_misses] = (
                2 * uncached_keys + is_compatible
            )[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE over two pieces' characters (highest score, then leftmost) reproduces those pieces."""
        if right == NO_PIECE:
            return True
        expected = [self._pieces[piece] for piece in (left, right) if piece != NO_PIECE]
        parts = list("".join(expected))
        while True:
            candidates = (a + b for a, b in pairwise(parts))
            merges = [
                (-self._score_of[piece], i)
                for i, piece in enumerate(candidates)
                if piece in self._score_of
            ]
            if not merges:
                return parts == expected
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` symbols using prefix doubling. Suffixes are zero-padded at the end."""
    keys, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < min(depth, len(keys)):
        if keys.max() >> 31:
            order = np.argsort(keys)
            keys[order] = (
                np.cumsum(differs_from_previous(np.append(0, keys[order])))[1:] - 1
            )
        keys = keys * (keys.max() + 1) + np.append(
            keys[prefix_length:], np.zeros(prefix_length, np.int64)
        )
        prefix_length *= 2
    return np.argsort(keys).astype(np.int32)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

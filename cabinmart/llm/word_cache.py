"""A cache that tokenizes each distinct word once. Most words repeat, so this avoids most of the tokenization work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc

from cabinmart.llm.batches import RaggedArray, hash_spans

# At this size, deduplicating words within a slice leaves few to look up in the cache.
TOKENIZER_SLICE_BYTES = 1 << 21


class WordCache:
    """Caches the token ids of recent words, keyed by 64-bit hash. The cache is cleared once it exceeds `max_ids`."""

    def __init__(
        self, encode_words: Callable[[list[str]], RaggedArray], max_ids: int = 1 << 23
    ):
        self._encode_words = encode_words
        self._max_ids = max_ids
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)
        self._ids = RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def encode(
        self, data: np.ndarray, starts: RaggedArray, ends: np.ndarray
    ) -> RaggedArray:
        """Return the token ids of each text, given the start and end byte offsets of its words in `data`."""
        if max(len(self._ids.values), len(self._rows)) > self._max_ids:
            self._clear()
        dict_encoded = pc.dictionary_encode(hash_spans(data, starts.values, ends))
        unique_hashes = np.asarray(dict_encoded.dictionary)
        inverse_indices = np.asarray(dict_encoded.indices)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse_indices] = np.arange(len(inverse_indices))

        order = np.argsort(unique_hashes)
        positions = np.searchsorted(self._hashes, unique_hashes[order])
        misses = order[
            positions == np.searchsorted(self._hashes, unique_hashes[order], "right")
        ]
        if len(misses):
            spans = zip(
                starts.values[word_indices[misses]].tolist(),
                ends[word_indices[misses]].tolist(),
            )
            text = data.tobytes()
            self._add(
                unique_hashes[misses],
                self._encode_words(
                    [text[a:b].decode(errors="replace") for a, b in spans]
                ),
            )

        rows = np.empty(len(unique_hashes), np.int64)
        rows[order] = self._rows[np.searchsorted(self._hashes, unique_hashes[order])]
        ids_by_word = self._ids.take(rows).take(inverse_indices)
        return RaggedArray(ids_by_word.values, ids_by_word.bounds[starts.bounds])

    def _add(self, sorted_hashes: np.ndarray, ids: RaggedArray) -> None:
        positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, positions, sorted_hashes)
        self._rows = np.insert(
            self._rows, positions, len(self._rows) + np.arange(len(positions))
        )
        values = np.concatenate([self._ids.values, ids.values], dtype=np.int32)
        self._ids = RaggedArray(
            values, np.append(self._ids.bounds, self._ids.bounds[-1] + ids.bounds[1:])
        )

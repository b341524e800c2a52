"""A small character-level CNN that classifies a value together with its surrounding context.

Characters inside the value use separate embeddings from those in the context. A width-5 convolution is followed by
global max pooling and mean pooling over the value, and one hidden layer maps the pooled features to a logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cabinmart.llm.batches import RaggedArray, lengths_to_offsets

CHARS_BEFORE, CHARS_AFTER = 24, 8

_VALUE_CHARS = 56
_WINDOW_CHARS = CHARS_BEFORE + _VALUE_CHARS + CHARS_AFTER
_VALUE_FLAG = 128
_VALUE_FLAG_TABLE = bytes(code | _VALUE_FLAG for code in range(256))
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 24
_TRAIN_BATCH_SIZE = 48
_MAX_WINDOWS_PER_BATCH = 512

Example = tuple[str, str, str]


class Network(NamedTuple):
    """Model weights, or their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return one logit per (before, value, after) example. Long values use the maximum over their windows."""
        windows = _encode_windows(examples)
        batch_starts = range(0, len(windows.values), _MAX_WINDOWS_PER_BATCH)
        batch_logits = [
            _Activations(self, windows.values[i : i + _MAX_WINDOWS_PER_BATCH]).logits
            for i in batch_starts
        ]
        return windows.holding(np.concatenate([np.zeros(0), *batch_logits])).reduce(
            np.maximum
        )


def train_network(
    examples: Sequence[Example], labels: np.ndarray, steps: int = 400, seed: int = 0
) -> Network:
    """Minimise the log loss with Adam and learning rate decay. Deterministic for the same inputs and seed."""
    rng = np.random.default_rng(seed)
    windows = _encode_windows(examples)
    labels = np.repeat(labels, windows.lengths).astype(np.float32)
    network = _init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_TRAIN_BATCH_SIZE)
        grads = _Activations(network, windows.values[batch]).gradient(labels[batch])
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _encode_windows(examples: Sequence[Example]) -> RaggedArray:
    """Encode each example as enough fixed-width windows of character codes to cover its value."""
    windows, counts = [], []
    for example in examples:
        before, value, after = (part.encode("ascii", "replace") for part in example)
        encoded = (
            before[-CHARS_BEFORE:].rjust(CHARS_BEFORE)
            + value.translate(_VALUE_FLAG_TABLE)
            + after[:CHARS_AFTER]
        )
        last_start = max(0, len(value) - _VALUE_CHARS)
        starts = [*range(0, last_start, _VALUE_CHARS), last_start]
        windows += [
            encoded[start : start + _WINDOW_CHARS].ljust(_WINDOW_CHARS)
            for start in starts
        ]
        counts.append(len(starts))
    return RaggedArray(
        np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _WINDOW_CHARS),
        lengths_to_offsets(counts),
    )


def _init_network(rng: np.random.Generator) -> Network:
    def init_weights(fan_in: int, *output_shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_shape))

    # Characters of the same class get similar initial embeddings, so a few thousand training examples are enough.
    embedding = rng.normal(0, 0.3, (256, _EMBEDDING))
    for code in range(256):
        char = chr(code % _VALUE_FLAG)
        embedding[code, :4] = (
            char.isdigit(),
            char.isupper(),
            char.islower(),
            code >= _VALUE_FLAG,
        )
    conv_params = [init_weights(_WIDTH * _EMBEDDING, _FILTERS), np.zeros(_FILTERS)]
    dense_params = [
        init_weights(2 * _FILTERS, _HIDDEN),
        np.full(_HIDDEN, 0.1),
        init_weights(_HIDDEN),
    ]
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (embedding, *conv_params, *dense_params)
        )
    )


class _Activations:
    """Activations from one forward pass over a batch of windows."""

    def __init__(self, network: Network, codes: np.ndarray):
        self.network = network
        self.codes = codes
        self.places = _WINDOW_CHARS - _WIDTH + 1
        patch_codes = np.lib.stride_tricks.sliding_window_view(codes, _WIDTH, axis=1)
        self.patches = network.embedding.take(patch_codes, axis=0).reshape(
            -1, _WIDTH * _EMBEDDING
        )
        conv_output = self.patches @ network.filters + network.filter_bias
        self.maps = np.maximum(conv_output, 0).reshape(len(codes), -1, _FILTERS)
        value_mask = (patch_codes[:, None, :, _WIDTH // 2] >= _VALUE_FLAG).astype(
            np.float32
        )
        self.averaging = value_mask / np.maximum(
            value_mask.sum(axis=2, keepdims=True), 1
        )
        self.pooled = np.hstack(
            [self.maps.max(axis=1), (self.averaging @ self.maps)[:, 0]]
        )
        self.hidden = np.maximum(self.pooled @ network.hidden + network.hidden_bias, 0)
        self.logits = self.hidden @ network.output

    def gradient(self, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean log loss by backpropagation."""
        network, batch_size = self.network, len(labels)
        d_logits = (sigmoid(self.logits) - labels) / batch_size
        d_hidden = np.outer(d_logits, network.output) * (self.hidden > 0)
        d_max_pool, d_mean_pool = np.hsplit(d_hidden @ network.hidden.T, 2)
        d_maps = self.averaging.transpose(0, 2, 1) * d_mean_pool[:, None]
        d_maps[
            np.arange(batch_size)[:, None],
            self.maps.argmax(axis=1),
            np.arange(_FILTERS),
        ] += d_max_pool
        d_maps = (d_maps * (self.maps > 0)).reshape(-1, _FILTERS)

        d_patches = (d_maps @ network.filters.T).reshape(
            batch_size, self.places, _WIDTH, _EMBEDDING
        )
        d_chars = np.zeros((batch_size, _WINDOW_CHARS, _EMBEDDING), np.float32)
        for offset in range(_WIDTH):
            d_chars[:, offset : offset + self.places] += d_patches[:, :, offset]
        d_embedding = [
            np.bincount(self.codes.ravel(), column, 256)
            for column in d_chars.reshape(-1, _EMBEDDING).T
        ]
        conv_grads = [self.patches.T @ d_maps, d_maps.sum(axis=0)]
        dense_grads = [
            self.pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            self.hidden.T @ d_logits,
        ]
        return Network(np.stack(d_embedding, axis=1), *conv_grads, *dense_grads)

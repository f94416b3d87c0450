"""A byte-level convolutional network that assigns a single score to a text of any length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tollgauge.llm.training import sigmoid

NUM_FILTERS = 32
FILTER_BYTES = 5
HIDDEN_SIZE = 16
CHUNK_BYTES = 256
CHUNK_STRIDE = 240
CHUNKS_PER_BATCH = 16
REPEAT_LOOKBACK_BYTES = 32

# Special symbols for padding and repetition, numbered after the 256 byte values.
BEYOND_TEXT, ECHO = 256, 257

WEIGHT_SHAPES = {
    "filters": (FILTER_BYTES, ECHO + 1, NUM_FILTERS),
    "hidden": (NUM_FILTERS, HIDDEN_SIZE),
    "hidden_bias": (HIDDEN_SIZE,),
    "output": (2, HIDDEN_SIZE),
    "output_bias": (1,),
}
WEIGHT_SIZES = [math.prod(shape) for shape in WEIGHT_SHAPES.values()]


def layers(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Split a flat weight vector into per-layer views."""
    parts = np.split(weights, np.cumsum(WEIGHT_SIZES)[:-1])
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(WEIGHT_SHAPES.items(), parts)
    }


def initialize_weights(seed: int) -> np.ndarray:
    """Initialize filter and hidden weights randomly. The output layer is zero, so all initial log-odds are 0."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum(WEIGHT_SIZES), np.float32)
    for name, scale in (("filters", 0.1), ("hidden", NUM_FILTERS**-0.5)):
        layers(weights)[name][:] = rng.normal(0, scale, WEIGHT_SHAPES[name])
    return weights


def mark_repeated_bytes(text: bytes) -> np.ndarray:
    """Return the bytes of a text, with the last byte of each repeated 8-gram replaced by `ECHO`.

    An 8-gram is repeated if it also occurs up to `REPEAT_LOOKBACK_BYTES` bytes earlier. Max pooling gives the same
    activation for one occurrence of a word as for twenty in a row. The filters have already seen the replaced
    bytes, and the marker lets them learn repetition as a feature.
    """
    symbols = np.frombuffer(text, np.uint8).astype(np.int16)
    ngrams = np.ndarray(max(len(text) - 7, 0), np.uint64, text, strides=(1,)).copy()
    is_repeated = np.zeros(len(ngrams), bool)
    for distance in range(1, min(REPEAT_LOOKBACK_BYTES + 1, len(ngrams))):
        is_repeated[distance:] |= ngrams[distance:] == ngrams[:-distance]
    symbols[7:][is_repeated] = ECHO
    return symbols


def iter_chunk_batches(text: bytes) -> Iterator[np.ndarray]:
    """Yield batches of overlapping chunks of the padded text, as matrices with one chunk per column."""
    padding = np.full(FILTER_BYTES - 1, BEYOND_TEXT, np.int16)
    symbols = np.concatenate([padding, mark_repeated_bytes(text), padding])
    windows = sliding_window_view(symbols, min(CHUNK_BYTES, len(symbols)))
    starts = np.append(np.arange(0, len(windows) - 1, CHUNK_STRIDE), len(windows) - 1)
    for batch_start in range(0, len(starts), CHUNKS_PER_BATCH):
        yield np.ascontiguousarray(
            windows[starts[batch_start : batch_start + CHUNKS_PER_BATCH]].T, np.intp
        )


class ByteNetwork:
    """A 1D convolution over one-hot encoded bytes, followed by per-chunk max pooling and a hidden layer.

    The hidden activations are mean- and max-pooled across chunks to compute the log-odds. The mean represents the
    text as a whole, while the max lets a single bad passage affect the score.
    """

    def __init__(self, weights: np.ndarray):
        self.layers = layers(weights)

    def log_odds(self, text: bytes) -> float:
        """Run the forward pass and return the log-odds for the full text."""
        features = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in iter_chunk_batches(text)]
        )
        return self._combine(features)[2]

    def add_gradient(
        self, text: bytes, target: float, gradient: dict[str, np.ndarray]
    ) -> None:
        """Backpropagate the cross-entropy loss of one text and accumulate the result into `gradient` in place."""
        batch_outputs = [
            self._peaks_and_causes(batch) for batch in iter_chunk_batches(text)
        ]
        features, argmax_symbols = (
            np.concatenate(parts) for parts in zip(*batch_outputs)
        )
        hidden, pooled, log_odds = self._combine(features)

        error = sigmoid(log_odds) - target
        grad_mean, grad_max = error * self.layers["output"]
        grad_hidden = np.tile(grad_mean / len(hidden), (len(hidden), 1))
        grad_hidden[hidden.argmax(axis=0), np.arange(HIDDEN_SIZE)] += grad_max
        grad_hidden *= 1 - hidden**2
        grad_features = grad_hidden @ self.layers["hidden"].T * (features > 0)

        gradient["output_bias"] += error
        gradient["output"] += error * pooled
        gradient["hidden_bias"] += grad_hidden.sum(axis=0)
        gradient["hidden"] += np.maximum(features, 0).T @ grad_hidden
        indices = (
            np.arange(FILTER_BYTES),
            argmax_symbols,
            np.arange(NUM_FILTERS)[:, None],
        )
        np.add.at(
            gradient["filters"],
            indices,
            grad_features[:, :, None].astype(gradient["filters"].dtype),
        )

    def _convolve(self, batch: np.ndarray) -> np.ndarray:
        """Return activations of shape (position, chunk, filter). One-hot input reduces the product to a lookup."""
        num_positions = len(batch) - FILTER_BYTES + 1
        filters = self.layers["filters"]
        activations = filters[0].take(batch[:num_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += filters[offset].take(
                batch[offset : offset + num_positions], axis=0
            )
        return activations

    def _peaks_and_causes(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per chunk, and the input symbols that produced it."""
        activations = self._convolve(batch)
        positions = activations.argmax(axis=0)[:, :, None] + np.arange(FILTER_BYTES)
        return (
            activations.max(axis=0),
            batch[positions, np.arange(batch.shape[1])[:, None, None]],
        )

    def _combine(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        hidden = np.tanh(
            np.maximum(features, 0) @ self.layers["hidden"] + self.layers["hidden_bias"]
        )
        pooled = np.stack([hidden.mean(axis=0), hidden.max(axis=0)])
        return (
            hidden,
            pooled,
            float(
                (pooled * self.layers["output"]).sum() + self.layers["output_bias"][0]
            ),
        )

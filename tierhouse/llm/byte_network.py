"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks, which pass through a byte embedding, a 1D convolution and max pooling. A
hidden layer on the pooled features lets the model detect low diversity as well as unusual byte sequences. Its
activations are mean- and max-pooled across chunks to produce one probability per text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierhouse.llm.arrays import lengths_to_offsets, to_utf8_buffer

CHUNK_BYTES, CHUNK_STRIDE = 96, 88
_PADDING, _SYMBOLS = 256, 257
_EMBEDDING = 8
_FILTER_BYTES = 4
_FILTERS = 32
_HIDDEN = 16
_CHUNKS_IN_CACHE = 32
_BATCH_TEXTS = 32
_BATCH_CHUNKS = 6
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return the chunks, one per row, and each text's chunk offsets.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    data, text_offsets = to_utf8_buffer(texts)
    lengths = np.diff(text_offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    offsets = lengths_to_offsets(-(-last_start // CHUNK_STRIDE) + 1)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.minimum(
        (np.arange(len(text_ids)) - offsets[text_ids]) * CHUNK_STRIDE,
        last_start[text_ids],
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[text_offsets[text_ids] + starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = _PADDING
    return chunks, offsets


class ByteNetwork:
    """Byte-level CNN classifier. Predicts 0.5 for every text until it is fitted."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        fan_in = _FILTER_BYTES * _EMBEDDING
        weights = {
            "embedding": self._random.normal(0, 0.3, (_SYMBOLS, _EMBEDDING)),
            "filters": self._random.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            "filter_bias": np.full(_FILTERS, -0.6),
            "hidden": self._random.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(2 * _HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        max_activations = np.empty((len(chunks), _FILTERS))
        for start in range(0, len(chunks), _CHUNKS_IN_CACHE):
            batch = slice(start, start + _CHUNKS_IN_CACHE)
            max_activations[batch] = self._responses(chunks[batch]).max(axis=0)
        return self._combine(max_activations, offsets)[-1]

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, steps: int
    ) -> None:
        """Minimize log loss on chunked texts with Adam. Each step samples a mini-batch of texts and their chunks."""
        moment1 = {name: np.zeros_like(values) for name, values in self.weights.items()}
        moment2 = {name: np.zeros_like(values) for name, values in self.weights.items()}
        for step in range(1, steps + 1):
            batch = self._random.integers(len(examples), size=_BATCH_TEXTS)
            samples = [
                self._random.permutation(examples[index])[:_BATCH_CHUNKS]
                for index in batch
            ]
            gradients = self.gradients(
                np.concatenate(samples),
                lengths_to_offsets(list(map(len, samples))),
                labels[batch],
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for name, gradient in gradients.items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.01 * (gradient**2 - moment2[name])
                update = (
                    moment1[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight array."""
        weights, counts = self.weights, np.diff(offsets)
        text_ids = np.repeat(np.arange(len(labels)), counts)
        activations = self._responses(chunks)
        pooled, hidden, features, probabilities = self._combine(
            activations.max(axis=0), offsets
        )

        d_logits = (probabilities - labels) / len(labels)
        d_mean, d_max = np.hsplit(np.outer(d_logits, weights["output"]), 2)
        is_max = hidden == features[text_ids, _HIDDEN:]
        tie_counts = np.add.reduceat(is_max, offsets[:-1], dtype=int)
        d_hidden = (
            (d_mean / counts[:, None])[text_ids]
            + is_max * (d_max / tie_counts)[text_ids]
        ) * (1 - hidden**2)
        d_pooled = d_hidden @ weights["hidden"].T

        # Max pooling only backpropagates to each filter's argmax window. Accumulate by filter, position and byte.
        windows = sliding_window_view(chunks, _FILTER_BYTES, axis=1)
        max_windows = windows[
            np.arange(len(chunks))[:, None], activations.argmax(axis=0)
        ]
        taps = np.arange(_FILTERS * _FILTER_BYTES).reshape(_FILTERS, _FILTER_BYTES)
        d_taps = np.bincount(
            (taps * _SYMBOLS + max_windows).ravel(),
            d_pooled.repeat(_FILTER_BYTES),
            taps.size * _SYMBOLS,
        )
        d_taps = d_taps.reshape(taps.size, _SYMBOLS)
        return {
            "embedding": d_taps.T @ weights["filters"].T.reshape(taps.size, _EMBEDDING),
            "filters": (d_taps @ weights["embedding"]).reshape(_FILTERS, -1).T,
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        windows = sliding_window_view(chunks.T, _FILTER_BYTES, axis=0)
        embedded = (
            self.weights["embedding"]
            .take(windows, axis=0)
            .reshape(-1, _FILTER_BYTES * _EMBEDDING)
        )
        return (embedded @ self.weights["filters"]).reshape(-1, len(chunks), _FILTERS)

    def _combine(
        self, max_activations: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the layers after max pooling. Return two per-chunk activations, then per-text features and probabilities."""
        weights = self.weights
        pooled = max_activations + weights["filter_bias"]
        hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        features = np.hstack([means, np.maximum.reduceat(hidden, offsets[:-1])])
        logits = features @ weights["output"] + weights["output_bias"]
        return pooled, hidden, features, (1 + np.tanh(logits / 2)) / 2

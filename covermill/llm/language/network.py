"""A convolutional network over byte windows, implemented in NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling, and a softmax that outputs class
probabilities (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF

# Case does not affect the language, so map A-Z to a-z.
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BATCH_SIZE = 64
_MIN_TRAINING_STEPS = 200


@dataclass(frozen=True)
class NetworkShape:
    """Hyperparameters: ``window`` size in bytes, embedding ``dimensions``, kernel ``widths``, ``filters`` per width."""

    window: int = 128
    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters: int = 16


class ByteNetwork:
    """A byte-level CNN and its weights. All filters share one kernel matrix, with narrower filters zero-padded."""

    def __init__(self, shape: NetworkShape, num_classes: int, rng: np.random.Generator):
        self.shape = shape
        fan_in = np.repeat(shape.widths, shape.filters) * shape.dimensions
        self._in_filter = np.arange(fan_in.max())[:, None] < fan_in
        self.embedding = rng.standard_normal((256, shape.dimensions), np.float32) / 2
        self.kernel = (
            rng.standard_normal(self._in_filter.shape) * self._in_filter / fan_in**0.5
        ).astype(np.float32)
        self.kernel_bias = np.zeros(len(fan_in), np.float32)
        self.output = rng.standard_normal((len(fan_in), num_classes), np.float32) / len(
            fan_in
        )
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as :meth:`gradients`."""
        return [
            self.embedding,
            self.kernel,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the widest filter's byte patches, their embeddings and the feature maps, by position and window."""
        max_width = max(self.shape.widths)
        padded = np.full(
            (self.shape.window + max_width - 1, len(windows)), PADDING, np.uint8
        )
        padded[: self.shape.window] = _LOWERCASE_TABLE[windows.T]
        patches = sliding_window_view(padded, max_width, axis=0)
        inputs = self.embedding.take(patches, axis=0).reshape(
            self.shape.window, len(windows), -1
        )
        return patches, inputs, inputs @ self.kernel

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.kernel_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        result = np.empty((len(windows), len(self.output_bias)))
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            result[batch] = self._classify(self._convolve(windows[batch])[2])[1]
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss."""
        patches, inputs, feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        max_idx = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        grad_inputs = (grad_pooled[:, :, None] * self.kernel.T).reshape(
            -1, self.shape.dimensions
        )
        patches = patches[max_idx].ravel().astype(np.intp)
        grad_embedding = np.stack(
            [np.bincount(patches, column, 256) for column in grad_inputs.T], axis=1
        )
        grad_kernel = (
            np.einsum("wfi,wf->if", inputs[max_idx], grad_pooled) * self._in_filter
        )
        return [
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    shape: NetworkShape,
    epochs: int = 2,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train a network with Adam and a fixed seed. Some windows are truncated so that it also learns short texts."""
    rng = np.random.default_rng(0)
    network = ByteNetwork(shape, labels.max() + 1, rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    steps = max(_MIN_TRAINING_STEPS, math.ceil(epochs * len(labels) / _BATCH_SIZE))
    order = np.resize(rng.permutation(len(labels)), (steps, _BATCH_SIZE))
    for step, indices in enumerate(order, start=1):
        lengths = rng.integers(shape.window // 16, 2 * shape.window, (len(indices), 1))
        batch = np.where(np.arange(shape.window) < lengths, windows[indices], PADDING)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(batch, labels[indices])
        for weight, gradient, exp_avg, exp_avg_sq in zip(
            network.weights, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network

"""A small convolutional classifier for byte windows (based on Kim, 2014), implemented in NumPy.

The layers are a byte embedding, convolutions of several widths, global max pooling and a softmax
output. All widths share one matrix multiplication: narrower filters are padded to the maximum width,
with their extra taps masked to zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snowloom.llm.arrays import SENTINEL_BYTE, RaggedArray

# Small enough for the activations to fit in the CPU cache.
WINDOWS_PER_MATMUL = 24


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    window: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 16
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. ``kernel`` is indexed by tap, embedding dimension and filter."""

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of a byte matrix."""
        starts = range(0, len(windows), WINDOWS_PER_MATMUL)
        pooled = [
            self._responses(windows[start : start + WINDOWS_PER_MATMUL]).max(axis=0)
            for start in starts
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        n_taps, _, n_filters = self.kernel.shape
        activations = self._responses(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_features = grad_logits @ self.output.T * (features > 0)

        # Max pooling routes gradients only to the bytes at each filter's argmax. Sum per tap, byte value and filter.
        padded = _pad(windows, n_taps)
        argmax = activations.argmax(axis=0)
        grad_taps = np.zeros((n_taps, 256, n_filters), self.kernel.dtype)
        for tap in range(n_taps):
            np.add.at(
                grad_taps[tap],
                (np.take_along_axis(padded, argmax + tap, 1), np.arange(n_filters)),
                grad_features,
            )
        return ByteNetwork(
            embedding=(grad_taps @ self.kernel.transpose(0, 2, 1)).sum(axis=0),
            kernel=self.embedding.T @ grad_taps,
            filter_bias=grad_features.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by position, window and filter."""
        n_taps, embed_dim, n_filters = self.kernel.shape
        embedded = self.embedding.take(_pad(windows, n_taps), axis=0).reshape(
            len(windows), -1
        )
        patches = sliding_window_view(embedded, n_taps * embed_dim, axis=1)[
            :, ::embed_dim
        ].transpose(1, 0, 2)
        activations = np.ascontiguousarray(patches).reshape(
            -1, n_taps * embed_dim
        ) @ self.kernel.reshape(-1, n_filters)
        return activations.reshape(-1, len(windows), n_filters)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a matrix with one byte slice per row, padded to ``window_size``."""
    windows = sliding_window_view(np.pad(data, (0, window_size)), window_size)[starts]
    return np.where(
        np.arange(window_size) < sizes[:, None], windows, np.uint8(SENTINEL_BYTE)
    )


def fit(
    examples: RaggedArray, labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train with Adam on random windows of the examples. Many are truncated so the model also handles short texts."""
    rng = np.random.default_rng(config.seed)
    widths = np.repeat(config.widths, config.filters_per_width)
    tap_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]

    def init_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    embed_dim = config.embedding_size
    n_classes = labels.max() + 1
    kernel = init_normal(0.15, widths.max(), embed_dim, len(widths)) * tap_mask
    network = ByteNetwork(
        init_normal(1, 256, embed_dim),
        kernel,
        init_normal(0, len(widths)),
        init_normal(0.05, len(widths), n_classes),
        init_normal(0, n_classes),
    )
    moments = {
        name: np.zeros((2, *weights.shape), np.float32)
        for name, weights in vars(network).items()
    }
    lengths = examples.lengths
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(examples), size=config.batch_size)
        target_sizes = np.exp(
            rng.uniform(np.log(4), np.log(8 * config.window), config.batch_size)
        ).astype(np.int64)
        sizes = np.minimum(
            np.minimum(target_sizes, config.window), lengths[batch_indices]
        )
        starts = examples.offsets[batch_indices] + rng.integers(
            lengths[batch_indices] - sizes + 1
        )
        gradients = network.gradients(
            extract_windows(examples.values, starts, sizes, config.window),
            labels[batch_indices],
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, weights in vars(network).items():
            gradient, (exp_avg, exp_avg_sq) = getattr(gradients, name), moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weights -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
        kernel *= tap_mask
    return network


def _pad(windows: np.ndarray, n_taps: int) -> np.ndarray:
    return np.concatenate(
        [windows, np.full((len(windows), n_taps - 1), SENTINEL_BYTE, np.uint8)], axis=1
    )

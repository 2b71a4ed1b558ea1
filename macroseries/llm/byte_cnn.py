"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks so that every window of ``KERNEL_SIZE`` bytes fits within
one chunk. Each filter is max-pooled per chunk. The maximum and weighted mean across chunks, plus
the log text length, feed a single hidden layer followed by a sigmoid output.
"""

import io
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

KERNEL_SIZE = 5
STRIDE = 64
NUM_FILTERS = 32
HIDDEN_SIZE = 32

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
_PAD_BYTE = b"\xff"
# Number of chunks convolved at once, small enough for the activations to stay in the CPU cache.
_CHUNK_BATCH_SIZE = 48


class Chunks(NamedTuple):
    """Text chunks, one per row of ``data``, with the arrays that map them to their source texts."""

    data: np.ndarray
    owner: np.ndarray
    share: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Chunks":
        """Split texts into chunks without truncation. An empty text gets one chunk of padding."""
        sizes = np.maximum([len(text) for text in texts], 1)
        chunk_counts = -(-sizes // STRIDE)
        padded = (
            text.ljust((n + 1) * STRIDE, _PAD_BYTE)
            for text, n in zip(texts, chunk_counts)
        )
        buffer = np.frombuffer(b"".join(padded), np.uint8)
        text_ids = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_ids = np.arange(len(text_ids))
        offsets = np.cumsum(chunk_counts) - chunk_counts
        data = sliding_window_view(buffer, STRIDE + KERNEL_SIZE - 1)[
            (chunk_ids + text_ids) * STRIDE
        ]
        chunk_lengths = np.minimum(
            sizes[text_ids] - (chunk_ids - offsets[text_ids]) * STRIDE, STRIDE
        )
        return cls(
            data, text_ids, (chunk_lengths / sizes[text_ids])[:, None], offsets, sizes
        )


class ByteNetwork(NamedTuple):
    """Model weights. ``filters[k, b, f]`` weights byte ``b`` at offset ``k`` in filter ``f``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights, with an output layer that predicts ``prior`` for any text."""
        # The negative mean offsets max pooling so that pooled features start near zero.
        return cls(
            rng.normal(-0.5, 0.5, (KERNEL_SIZE, 256, NUM_FILTERS)).astype(np.float32),
            rng.normal(0, NUM_FILTERS**-0.5, (2 * NUM_FILTERS + 1, HIDDEN_SIZE)),
            np.zeros(HIDDEN_SIZE),
            np.zeros(HIDDEN_SIZE),
            np.array([np.log(prior / (1 - prior))]),
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "ByteNetwork":
        """Deserialize weights produced by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy archive for reuse in later runs."""
        np.savez(archive := io.BytesIO(), **self._asdict())
        return archive.getvalue()

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = Chunks.of(texts)
        pooled = np.concatenate(
            [self._convolve(batch).max(0) for batch in _split_into_batches(chunks)]
        )
        return self._combine(chunks, pooled)[-1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        chunks = Chunks.of(texts)
        pooled, max_positions = map(
            np.concatenate, zip(*map(self._peaks, _split_into_batches(chunks)))
        )
        features, hidden, predictions = self._combine(chunks, pooled)

        grad_logits = (predictions - labels) / len(texts)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_features = (grad_hidden @ self.hidden.T)[chunks.owner]
        max_mask = (pooled == features[chunks.owner, :NUM_FILTERS]).astype(float)
        max_mask /= np.add.reduceat(max_mask, chunks.firsts)[chunks.owner]
        grad_pooled = grad_features[:, :NUM_FILTERS] * max_mask
        grad_pooled += grad_features[:, NUM_FILTERS:-1] * chunks.share

        grad_filters = np.empty_like(self.filters)
        for offset in range(KERNEL_SIZE):
            input_bytes = np.take_along_axis(
                chunks.data, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_indices = (input_bytes * NUM_FILTERS + np.arange(NUM_FILTERS)).ravel()
            grad_filters[offset].flat = np.bincount(
                flat_indices, grad_pooled.ravel(), 256 * NUM_FILTERS
            )
        return ByteNetwork(
            grad_filters,
            features.T @ grad_hidden,
            grad_hidden.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, batch: np.ndarray) -> np.ndarray:
        """Return activations indexed by position, chunk and filter."""
        bytes_by_position = batch.T.astype(np.intp, order="C")
        activations = self.filters[0].take(bytes_by_position[:STRIDE], axis=0)
        for offset in range(1, KERNEL_SIZE):
            activations += self.filters[offset].take(
                bytes_by_position[offset : offset + STRIDE], axis=0
            )
        return activations

    def _peaks(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = self._convolve(batch)
        return activations.max(0), activations.argmax(0)

    def _combine(self, chunks: Chunks, pooled: np.ndarray) -> tuple[np.ndarray, ...]:
        max_pooled = np.maximum.reduceat(pooled, chunks.firsts)
        mean_pooled = np.add.reduceat(pooled * chunks.share, chunks.firsts)
        features = np.column_stack(
            [max_pooled, mean_pooled, np.log10(chunks.sizes / 1000)]
        )
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        logits = hidden @ self.output + self.output_bias
        return features, hidden, 0.5 + 0.5 * np.tanh(logits / 2)


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    weight_decay: float = 0.1,
) -> ByteNetwork:
    """Train with AdamW and linear learning rate decay.

    If either class is missing, return an untrained network that predicts the smoothed class prior.
    """
    rng = np.random.default_rng(seed)
    targets = np.asarray(labels, float)
    network = ByteNetwork.untrained((targets.sum() + 1) / (len(targets) + 2), rng)
    if len(np.unique(targets)) < 2:
        return network
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        batch = rng.choice(len(texts), min(batch_size, len(texts)), replace=False)
        grads = network.gradient([texts[index] for index in batch], targets[batch])
        lr = learning_rate * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= lr * (update + weight_decay * weights)
    return network


def _split_into_batches(chunks: Chunks) -> list[np.ndarray]:
    return np.split(
        chunks.data, range(_CHUNK_BATCH_SIZE, len(chunks.data), _CHUNK_BATCH_SIZE)
    )

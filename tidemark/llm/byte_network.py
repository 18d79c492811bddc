"""A small convolutional network over bytes, trained and applied in numpy.

Bytes are embedded, filtered at several widths, pooled by their maximum over a window of
fixed length and classed by softmax.
"""

from __future__ import annotations

import dataclasses

import numpy as np

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8


def windows_of(data: bytes) -> np.ndarray:
    """The whole text as windows of fixed length; the last one is filled up with zeros."""
    n = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


@dataclasses.dataclass
class ByteNetwork:
    """Parameters by name: embedding, filters and biases of each width, and the output layer."""
    classes: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, classes: list[str], seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        weights = {"embedding": draw.normal(0, 0.5, (256, EMBEDDING))}
        for w in WIDTHS:
            weights[f"filter{w}"] = draw.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
            weights[f"bias{w}"] = np.zeros(FILTERS)
        weights["out"] = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(classes)))
        weights["out_bias"] = np.zeros(len(classes))
        return cls(classes, {k: v.astype(np.float32) for k, v in weights.items()})

    def _features(self, windows: np.ndarray, width: int) -> np.ndarray:
        """The embedded bytes under each position of a filter of ``width``, side by side."""
        embedded = self.weights["embedding"][windows].reshape(len(windows), -1)
        n = WINDOW - width + 1
        return np.lib.stride_tricks.as_strided(
            embedded, (len(windows), n, width * EMBEDDING),
            (embedded.strides[0], EMBEDDING * embedded.itemsize, embedded.itemsize)).reshape(-1, width * EMBEDDING)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest answer of every filter in each window (at least 0), and where it was."""
        tops, places = [], []
        for w in WIDTHS:
            answers = (self._features(windows, w) @ self.weights[f"filter{w}"]).reshape(len(windows), -1, FILTERS)
            places.append(answers.argmax(axis=1))
            tops.append(np.take_along_axis(answers, places[-1][:, None], axis=1)[:, 0] + self.weights[f"bias{w}"])
        return np.maximum(np.concatenate(tops, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of every class for each window."""
        return self._softmax(self.pooled(windows)[0])

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean cross-entropy by every parameter."""
        pooled, places = self.pooled(windows)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        out = {"out": pooled.T @ error, "out_bias": error.sum(axis=0),
               "embedding": np.zeros_like(self.weights["embedding"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for k, w in enumerate(WIDTHS):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            # Only the position that won the pooling has a gradient.
            under = windows[np.arange(len(windows))[:, None, None], places[k][:, :, None] + np.arange(w)]
            seen = self.weights["embedding"][under].reshape(len(windows), FILTERS, -1)
            out[f"filter{w}"] = np.einsum("bfe,bf->ef", seen, own)
            out[f"bias{w}"] = own.sum(axis=0)
            to_bytes = own[:, :, None] * self.weights[f"filter{w}"].T[None]
            np.add.at(out["embedding"], under.reshape(-1), to_bytes.reshape(-1, EMBEDDING))
        return out


def train(windows: np.ndarray, labels: np.ndarray, classes: list[str], epochs: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit a network by Adam; a rising share of the run goes at a falling rate."""
    network, draw = ByteNetwork.new(classes, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step, steps = 0, epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for a in range(0, len(order), batch):
            step += 1
            now = rate * (1 - step / (steps + 1))
            for k, g in network.gradients(windows[order[a:a + batch]], labels[order[a:a + batch]]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                network.weights[k] -= (now * (mean[k] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network

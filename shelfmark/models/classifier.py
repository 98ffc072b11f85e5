"""A classifier made up of an encoder and a linear softmax head with its own label mapping."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from shelfmark.models.arrays import TILE_ROWS, affine, slices
from shelfmark.models.encoders import Encoder
from shelfmark.settings import require

# A classifier is sent to every task, so its size has to be bounded. A PartitionedModel has no such limit.
MAX_PARAMETERS = 1 << 27

# Approximate number of logits computed and reduced per block, sized to fit the CPU cache.
_BLOCK_SCORES = 1 << 16


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis, in place."""
    logits -= logits.max(axis=-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=-1, keepdims=True)
    return logits


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative log-probability of each row's label. Overwrites ``logits``."""
    logits -= logits.max(axis=1, keepdims=True)
    target_logits = logits[np.arange(len(logits)), labels]
    return np.log(np.exp(logits, out=logits).sum(axis=1)) - target_logits


def top_k_indices(logits: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` top logits per row, breaking ties by lowest index. Overwrites ``logits``."""
    indices = np.empty((len(logits), min(k, logits.shape[1])), np.int64)
    for rank in range(indices.shape[1]):
        indices[:, rank] = logits.argmax(axis=1)
        logits[np.arange(len(logits)), indices[:, rank]] = -np.inf
    return indices


@dataclass(frozen=True, eq=False)
class Head:
    """A linear classification head. Row ``i`` of the arrays holds the ``cat_id``, weights and bias for label ``i``."""

    categories: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return affine(vectors, self.weights, self.bias)

    def logit_blocks(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield logits in blocks of rows to avoid allocating the full rows-by-classes matrix."""
        block_size = TILE_ROWS * max(
            1, _BLOCK_SCORES // (TILE_ROWS * len(self.categories))
        )
        return (
            (rows, self.logits(vectors[rows]))
            for rows in slices(len(vectors), block_size)
        )

    def best(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most likely category for each vector, breaking ties by lowest label."""
        predictions = np.empty(len(vectors), np.int64)
        for rows, logits in self.logit_blocks(vectors):
            predictions[rows] = self.categories[logits.argmax(axis=1)]
        return predictions

    def top(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` categories (or all, if there are fewer) and their probabilities."""
        shape = (len(vectors), min(k, len(self.categories)))
        labels = np.empty(shape, np.int64)
        confidences = np.empty(shape)
        for rows, logits in self.logit_blocks(vectors):
            labels[rows] = top_k_indices(logits.copy(), k)
            confidences[rows] = np.take_along_axis(
                softmax(logits), labels[rows], axis=1
            )
        return self.categories[labels], confidences

    def outcomes(
        self, vectors: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's predicted category and its cross-entropy loss against the true label."""
        predictions = np.empty(len(vectors), np.int64)
        losses = np.empty(len(vectors))
        for rows, logits in self.logit_blocks(vectors):
            predictions[rows] = self.categories[logits.argmax(axis=1)]
            losses[rows] = cross_entropy(logits, labels[rows])
        return predictions, losses


@dataclass(frozen=True, eq=False)
class Classifier:
    encoder: Encoder
    head: Head

    def __post_init__(self) -> None:
        require(
            len(self.head.categories) > 0, "a classifier needs at least one category"
        )
        count = self.parameter_count()
        require(
            count <= MAX_PARAMETERS,
            f"{count:,} parameters are too large to send to every task; partition them",
        )

    @property
    def parameters(self) -> dict[str, np.ndarray]:
        return {
            **self.encoder.parameters,
            "head.weights": self.head.weights,
            "head.bias": self.head.bias,
        }

    def trainable(self, frozen: tuple[str, ...]) -> dict[str, np.ndarray]:
        """Return the parameters whose names match no ``frozen`` prefix. Each prefix must match some parameter."""
        for prefix in frozen:
            has_match = any(name.startswith(prefix) for name in self.parameters)
            require(
                has_match,
                f"frozen names no parameter with {prefix!r}; there are {', '.join(self.parameters)}",
            )
        return {
            name: values
            for name, values in self.parameters.items()
            if not name.startswith(tuple(frozen))
        }

    def parameter_count(self, frozen: tuple[str, ...] = ()) -> int:
        return sum(values.size for values in self.trainable(frozen).values())

    def with_parameters(self, parameters: dict[str, np.ndarray]) -> "Classifier":
        encoder = replace(
            self.encoder,
            parameters={name: parameters[name] for name in self.encoder.parameters},
        )
        return Classifier(
            encoder,
            Head(
                self.head.categories,
                parameters["head.weights"],
                parameters["head.bias"],
            ),
        )

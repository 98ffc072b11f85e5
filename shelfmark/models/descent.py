"""Gradient descent on a task-local copy of a model."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmark.models.arrays import as_rows
from shelfmark.models.classifier import Classifier, softmax
from shelfmark.models.encoders import ALL_ROWS, Gradients
from shelfmark.settings import TrainingConfig

# Adagrad's initial accumulator value. It keeps rows with small gradients from taking full-size steps.
_INITIAL_SQUARES = 0.1
# Biases use a larger value: their gradients depend on per-batch class counts, which are subject to sampling noise.
_INITIAL_BIAS_SQUARES = 64.0


class Candidates(NamedTuple):
    """The head rows scored in a step, their logit corrections, and each example's target index among those rows."""

    rows: np.ndarray | slice
    offsets: np.ndarray | int
    truth: np.ndarray


class ClassPool(NamedTuple):
    """The head ``rows`` available for negative sampling: all ``total`` classes, or a uniform sample of them."""

    rows: np.ndarray
    total: int

    def candidates(
        self, labels: np.ndarray, n_samples: int, rng: np.random.Generator
    ) -> Candidates:
        """Select the batch's true classes plus ``n_samples`` random classes for a sampled softmax.

        Each negative is weighted by ``total / n_samples``, which gives an unbiased estimate of the softmax denominator.
        See Jean et al., "On Using Very Large Target Vocabulary for Neural Machine Translation", ACL 2015.
        """
        if n_samples >= self.total:
            return Candidates(ALL_ROWS, 0, labels)
        positives, target_indices = np.unique(labels, return_inverse=True)
        negatives = np.setdiff1d(
            rng.choice(self.rows, n_samples, replace=False),
            positives,
            assume_unique=True,
        )
        offsets = np.repeat(
            np.float32([0, np.log(self.total / n_samples)]),
            [len(positives), len(negatives)],
        )
        return Candidates(
            np.concatenate([positives, negatives]), offsets, target_indices
        )


def loss_gradients(
    model: Classifier,
    features: pa.Array,
    candidates: Candidates,
    dropout_mask: np.ndarray | int = 1,
) -> tuple[Gradients, np.ndarray]:
    """Return the gradients of the batch's summed cross-entropy and its mean vector, with ``dropout_mask`` applied."""
    vectors, backward = model.encoder.forward(features)
    vectors = vectors * dropout_mask
    weights = model.head.weights[candidates.rows]
    logits = vectors @ weights.T
    logits += model.head.bias[candidates.rows] + candidates.offsets
    errors = softmax(logits)
    errors[np.arange(len(errors)), candidates.truth] -= 1
    head_gradients = {
        "head.weights": (candidates.rows, errors.T @ vectors),
        "head.bias": (candidates.rows, errors.sum(axis=0)),
    }
    return backward((errors @ weights) * dropout_mask) | head_gradients, vectors.mean(
        axis=0
    )


class AdagradOptimizer:
    """Row-wise Adagrad in single precision, with one step size per parameter row.

    ``values`` holds the trainable parameters. ``squares`` accumulates squared gradients and is positive for updated
    rows. Lookup table rows are copied lazily from the initial model when a batch first reads them. If that model
    holds only a subset of a larger model's classes, ``pool`` specifies which of them may be sampled.
    """

    def __init__(
        self,
        start: Classifier,
        settings: TrainingConfig,
        rng: np.random.Generator,
        pool: ClassPool | None = None,
    ) -> None:
        self._start = start.parameters
        self._copied = {
            name: np.zeros(len(self._start[name]), bool)
            for name in start.encoder.lookup_tables
        }
        self._own = {
            name: (
                np.zeros(param.shape, np.float32)
                if name in self._copied
                else param.astype(np.float32)
            )
            for name, param in self._start.items()
        }
        self._pool = pool or ClassPool(
            np.arange(len(start.head.bias)), len(start.head.bias)
        )
        self._rates = {name: settings.rate_of(name) for name in self._start}
        self.model = start.with_parameters(self._own)
        self.values = {
            name: as_rows(param)
            for name, param in self.model.trainable(settings.frozen).items()
        }
        self.squares = {
            name: np.zeros(len(param), np.float32)
            for name, param in self.values.items()
        }
        self.settings, self.rng = settings, rng

    def logits(self, features: pa.Array) -> np.ndarray:
        """Compute class logits using the current weights."""
        self._copy_rows(features)
        return self.model.head.logits(self.model.encoder.encode(features))

    def changes(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield each trainable parameter's name, updated row indices and deltas from the initial values."""
        for name, values in self.values.items():
            rows = np.flatnonzero(self.squares[name])
            yield name, rows, values[rows] - as_rows(self._start[name])[rows]

    def step(self, features: pa.Array, labels: np.ndarray) -> None:
        self._copy_rows(features)
        shape = (len(labels), self.model.encoder.width)
        dropout = self.settings.dropout
        dropout_mask = (
            (self.rng.random(shape, np.float32) >= dropout) / np.float32(1 - dropout)
            if dropout
            else 1
        )
        candidates = self._pool.candidates(
            labels, self.settings.sampled_classes, self.rng
        )
        gradients, mean_vector = loss_gradients(
            self.model, features, candidates, dropout_mask
        )
        # A pretrained encoder's hidden states share a large mean component that would dominate their differences.
        # Update each layer as if its inputs were centered, and shift its bias to cancel the effect at the mean.
        for layer, input_mean in (
            self.model.encoder.input_centers(features) | {"head": mean_vector}
        ).items():
            (rows, weight_gradient), (_, bias_gradient) = gradients.pop(
                f"{layer}.weights"
            ), gradients.pop(f"{layer}.bias")
            delta = self._move(
                f"{layer}.weights",
                rows,
                weight_gradient - np.outer(bias_gradient, input_mean),
            )
            self._move(
                f"{layer}.bias", rows, bias_gradient, shift=-as_rows(delta @ input_mean)
            )
        for name, (rows, gradient) in gradients.items():
            self._move(name, rows, gradient)

    def _copy_rows(self, features: pa.Array) -> None:
        for name, rows in self.model.encoder.rows_read(features).items():
            if len(rows := rows[~self._copied[name].take(rows)]):
                self._own[name][rows], self._copied[name][rows] = (
                    self._start[name][rows],
                    True,
                )

    def _move(
        self,
        name: str,
        rows: np.ndarray | slice,
        gradient: np.ndarray,
        shift: np.ndarray | None = None,
    ) -> np.ndarray:
        """Apply an Adagrad update, unless the parameter is frozen, and return the delta."""
        gradient = as_rows(gradient)
        if name not in self.values:
            return np.zeros_like(gradient)
        accumulator = self.squares[name]
        initial_value = (
            _INITIAL_BIAS_SQUARES if name.endswith(".bias") else _INITIAL_SQUARES
        )
        accumulator[rows] += (
            np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        )
        delta = gradient * as_rows(
            -self._rates[name] / np.sqrt(initial_value + accumulator[rows])
        )
        if shift is not None:
            delta = shift + delta
        self.values[name][rows] += delta
        return delta

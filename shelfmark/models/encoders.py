"""Encoders that map each product to a fixed-width vector."""

import hashlib
import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from shelfmark.functions.logits import all_finite
from shelfmark.functions.text import model_text
from shelfmark.models.arrays import sum_rows, to_matrix, flatten_lists
from shelfmark.models.tokenizers import Tokenizer

# Sparse gradients: parameter name -> (row indices, gradient for those rows).
Gradients = dict[str, tuple[np.ndarray | slice, np.ndarray]]
Backward = Callable[[np.ndarray], Gradients]
ALL_ROWS = slice(None)


@dataclass(frozen=True, eq=False, kw_only=True)
class Encoder(ABC):
    """Base encoder with three stages: ``input``, ``features`` and ``forward``. Training runs the first two once."""

    kind: ClassVar[str]
    feature_type: ClassVar[str]
    lookup_tables: ClassVar[tuple[str, ...]] = ()
    parameters: dict[str, np.ndarray] = field(default_factory=dict)

    @property
    @abstractmethod
    def input_columns(self) -> tuple[str, ...]:
        """The columns that ``input`` reads."""

    @abstractmethod
    def input(self) -> Column:
        """Return the column expression to encode, which is null for products that cannot be encoded."""

    @abstractmethod
    def features(self, inputs: pa.Array) -> pa.Array:
        """Extract features that do not depend on model parameters. The result has the Spark type ``feature_type``."""

    @abstractmethod
    def forward(self, features: pa.Array) -> tuple[np.ndarray, Backward]:
        """Return the encoded vectors and a backward function that maps their gradient to parameter gradients."""

    def encode(self, features: pa.Array) -> np.ndarray:
        """Run the forward pass and return only the vectors."""
        return self.forward(features)[0]

    def vectors(self, inputs: pa.Array) -> np.ndarray:
        return self.encode(self.features(inputs))

    def rows_read(self, features: pa.Array) -> dict[str, np.ndarray]:
        """Return the row indices that ``forward`` reads from each of the ``lookup_tables``."""
        return {}

    def input_centers(self, features: pa.Array) -> dict[str, np.ndarray]:
        """Return the mean input of each layer (``<layer>.weights``, ``<layer>.bias``) fed by frozen hidden states."""
        return {}


@dataclass(frozen=True, eq=False, kw_only=True)
class CachedVectors(Encoder):
    """Reads vectors precomputed by an external encoder from the ``embedding`` column."""

    kind = "cached_vectors"
    feature_type = "array<float>"
    input_columns = ("embedding",)
    width: int

    def usable(self) -> Column:
        return expr(f"array_size(embedding) = {self.width}") & all_finite("embedding")

    def input(self) -> Column:
        return when(self.usable(), col("embedding"))

    def features(self, inputs: pa.Array) -> pa.Array:
        return inputs

    def forward(self, features: pa.Array) -> tuple[np.ndarray, Backward]:
        return to_matrix(features, self.width), lambda gradient: {}


@dataclass(frozen=True, eq=False, kw_only=True)
class TextEncoder(Encoder):
    """Base class for encoders that tokenize ``text_columns``."""

    feature_type = "array<int>"
    tokenizer: Tokenizer
    text_columns: tuple[str, ...] = ("source_name",)

    @property
    @abstractmethod
    def width(self) -> int:
        """The dimension of the output vectors."""

    @property
    def input_columns(self) -> tuple[str, ...]:
        return self.text_columns

    def input(self) -> Column:
        return self.tokenizer.input(model_text(*self.text_columns))

    def features(self, inputs: pa.Array) -> pa.Array:
        return self.tokenizer(inputs)

    def digest(self) -> str:
        """Return a fingerprint of the encoder's vocabulary, tokenizer settings and weights."""
        hasher = hashlib.sha256(
            json.dumps(
                self.tokenizer.__getstate__(), default=np.ndarray.tolist
            ).encode()
        )
        for weight_bytes in self._weights():
            hasher.update(weight_bytes)
        return f"{self.kind}:{hasher.hexdigest()}"

    def _weights(self) -> list[bytes]:
        return [values.tobytes() for values in self.parameters.values()]


@dataclass(frozen=True, eq=False, kw_only=True)
class TokenAverage(TextEncoder):
    """Mean-pools token vectors from the ``embeddings`` parameter. A text with no tokens gets the zero vector."""

    kind = "token_average"
    lookup_tables = ("embeddings",)

    @property
    def width(self) -> int:
        return self.parameters["embeddings"].shape[1]

    def forward(self, features: pa.Array) -> tuple[np.ndarray, Backward]:
        embeddings, (token_ids, counts) = self.parameters["embeddings"], flatten_lists(
            features
        )
        divisor = np.maximum(counts, 1).astype(embeddings.dtype)[:, None]

        def backward(gradient: np.ndarray) -> Gradients:
            text_indices = np.arange(len(counts)).repeat(counts)
            return {
                "embeddings": embedding_gradient(
                    token_ids, gradient / divisor, text_indices
                )
            }

        return sum_rows(embeddings, token_ids, counts) / divisor, backward

    def rows_read(self, features: pa.Array) -> dict[str, np.ndarray]:
        return {"embeddings": flatten_lists(features)[0]}


def embedding_gradient(
    token_ids: np.ndarray, gradient: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token IDs and the sum of ``gradient[row_indices]`` over each token's occurrences."""
    order = token_ids.argsort(kind="stable")
    sorted_ids = token_ids[order].astype(np.intp)
    is_boundary = np.ones(len(token_ids) + 1, bool)
    np.not_equal(sorted_ids[1:], sorted_ids[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return sorted_ids[boundaries[:-1]], sum_rows(
        gradient, row_indices[order], boundaries[1:] - boundaries[:-1]
    )

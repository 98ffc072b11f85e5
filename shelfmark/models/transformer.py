"""Text encoder backed by a user-supplied pretrained transformer."""

from dataclasses import dataclass, field, fields
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfmark.models.arrays import affine, from_matrix, sizes, slices, to_matrix
from shelfmark.models.encoders import ALL_ROWS, Backward, Gradients, TextEncoder

_TOKENS_PER_CALL = 4096


@dataclass(frozen=True, eq=False, kw_only=True)
class Transformer(TextEncoder):
    """A BERT-style backbone run by ONNX Runtime, plus a pooler (dense layer with tanh) on the [CLS] hidden state.

    ONNX Runtime does not compute gradients, so the backbone is always frozen, and training runs it once per product
    instead of once per epoch. ``pooler.weights`` and ``pooler.bias`` are fine-tuned unless they are also frozen.

    Attributes:
        graph: serialized ONNX model that takes ``input_ids`` and returns the last hidden states as its first output.
    """

    kind = "transformer"
    feature_type = "array<float>"
    graph: bytes = field(repr=False)

    @property
    def width(self) -> int:
        return len(self.parameters["pooler.bias"])

    @cached_property
    def _session(self):
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "transformers need the onnxruntime package on every executor"
            ) from error
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph, options, providers=["CPUExecutionProvider"]
        )

    def __getstate__(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def _weights(self) -> list[bytes]:
        return [self.graph, *(values.tobytes() for values in self.parameters.values())]

    def features(self, inputs: pa.Array) -> pa.Array:
        """Return the [CLS] hidden state of each text. Texts are batched by token count to avoid padding."""
        tokens = self.tokenizer(inputs)
        lengths = sizes(tokens)
        input_names = [node.name for node in self._session.get_inputs()]
        states = np.empty(
            (len(tokens), self.parameters["pooler.weights"].shape[1]), np.float32
        )
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for batch in slices(len(rows), 1 + _TOKENS_PER_CALL // length):
                ids = to_matrix(tokens.take(rows[batch]), length).astype(np.int64)
                feed = {
                    "input_ids": ids,
                    "attention_mask": np.ones_like(ids),
                    "token_type_ids": np.zeros_like(ids),
                }
                states[rows[batch]] = self._session.run(
                    None, {name: feed[name] for name in input_names}
                )[0][:, 0]
        return from_matrix(states)

    def forward(self, features: pa.Array) -> tuple[np.ndarray, Backward]:
        weights = self.parameters["pooler.weights"]
        states = to_matrix(features, weights.shape[1])
        pooled = np.tanh(affine(states, weights, self.parameters["pooler.bias"]))

        def backward(grad_output: np.ndarray) -> Gradients:
            grad = grad_output * (1 - pooled**2)
            return {
                "pooler.weights": (ALL_ROWS, grad.T @ states),
                "pooler.bias": (ALL_ROWS, grad.sum(axis=0)),
            }

        return pooled, backward

    def input_centers(self, features: pa.Array) -> dict[str, np.ndarray]:
        return {
            "pooler": to_matrix(
                features, self.parameters["pooler.weights"].shape[1]
            ).mean(axis=0)
        }

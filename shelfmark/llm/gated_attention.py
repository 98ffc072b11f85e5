"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous group of instance vectors with a single label. The model encodes each instance, pools the
encodings of each bag into an attention-weighted mean, and scores the result with a logistic output layer.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfmark.llm.batches import concat_ranges, start_offsets

_MIN_VARIANCE = 0.05**2


@dataclass(frozen=True)
class TrainingConfig:
    hidden: int = 32
    attention: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.2
    weight_decay: float = 1e-3
    seed: int = 0


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class AttentionModel:
    center: np.ndarray
    spread: np.ndarray
    parameters: dict[str, np.ndarray]
    training_bags: int

    def predict(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight. Bags must be non-empty."""
        outputs = self._forward(instances, bag_sizes)
        return outputs.scores, outputs.weights

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy loss for each parameter."""
        p = self.parameters
        outputs = self._forward(instances, bag_sizes)
        d_logits = (outputs.scores - labels) / len(labels)
        d_instance_logits = np.repeat(d_logits, bag_sizes) * outputs.weights
        d_energy = d_instance_logits * (
            (outputs.encoded - np.repeat(outputs.pooled, bag_sizes, axis=0)) @ p["head"]
        )
        d_gated = np.outer(d_energy, p["energy"])
        d_relevance = d_gated * outputs.gate * (1 - outputs.relevance**2)
        d_gate = d_gated * outputs.relevance * outputs.gate * (1 - outputs.gate)
        d_encoded = (
            np.outer(d_instance_logits, p["head"])
            + d_relevance @ p["relevance"].T
            + d_gate @ p["gate"].T
        )
        d_hidden = d_encoded * (1 - outputs.encoded**2)
        return {
            "encoder": outputs.inputs.T @ d_hidden,
            "encoder_bias": d_hidden.sum(axis=0),
            "relevance": outputs.encoded.T @ d_relevance,
            "gate": outputs.encoded.T @ d_gate,
            "energy": d_energy @ (outputs.relevance * outputs.gate),
            "head": d_logits @ outputs.pooled,
            "head_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        p = self.parameters
        starts = start_offsets(bag_sizes)
        inputs = (instances - self.center) / self.spread
        encoded = np.tanh(inputs @ p["encoder"] + p["encoder_bias"])
        relevance = np.tanh(encoded @ p["relevance"])
        gate = _sigmoid(encoded @ p["gate"])
        energy = (relevance * gate) @ p["energy"]
        weights = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, starts), bag_sizes)
        )
        weights /= np.repeat(np.add.reduceat(weights, starts), bag_sizes)
        pooled = np.add.reduceat(encoded * weights[:, None], starts)
        return _ForwardPass(
            inputs,
            encoded,
            relevance,
            gate,
            weights,
            pooled,
            _sigmoid(pooled @ p["head"] + p["head_bias"]),
        )


def fit_attention(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> AttentionModel:
    """Train with SGD and linear learning rate decay. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(config.seed)
    num_features = instances.shape[1]

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=0.5 / np.sqrt(shape[0]), size=shape)

    parameters = {
        "encoder": init_weights(num_features, config.hidden),
        "encoder_bias": np.zeros(config.hidden),
        "relevance": init_weights(config.hidden, config.attention),
        "gate": init_weights(config.hidden, config.attention),
        "energy": init_weights(config.attention),
        "head": np.zeros(config.hidden),
        "head_bias": np.zeros(1),
    }
    if not len(labels):
        return AttentionModel(
            np.zeros(num_features), np.ones(num_features), parameters, training_bags=0
        )
    mean = instances.mean(axis=0, dtype=np.float64)
    variance = (
        np.einsum("ij,ij->j", instances, instances, dtype=np.float64) / len(instances)
        - mean**2
    )
    std = np.sqrt(np.maximum(variance, _MIN_VARIANCE))
    model = AttentionModel(mean, std, parameters, training_bags=len(labels))
    starts = start_offsets(bag_sizes)
    for step in range(config.steps):
        idx = rng.integers(len(labels), size=min(config.bags_per_step, len(labels)))
        gradients = model.gradients(
            instances[concat_ranges(starts[idx], bag_sizes[idx])],
            bag_sizes[idx],
            labels[idx],
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for name, param in parameters.items():
            param -= learning_rate * (gradients[name] + config.weight_decay * param)
    return model

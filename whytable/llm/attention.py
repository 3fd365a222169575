"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag has one label and any number of instances ``x``. Each is encoded as ``h = tanh(xE)`` and gets
the attention weight ``softmax(w @ (tanh(hV) * sigmoid(hU)))`` within its bag. The bag's score is a
logistic function of the attention-weighted sum of the encodings ``h``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from whytable.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges

# Clip standardised features to this bound so that a single outlier cannot saturate the encoder.
_MAX_Z_SCORE = 6.0
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for AdamW (Adam with decoupled weight decay)."""

    encoding_size: int = 24
    attention_size: int = 12
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class GatedAttention:
    """Gated-attention model. Methods take instances concatenated by bag, and bag sizes (> 0)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(
        self, instances: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        forward = self._forward(instances, sizes)
        return forward.scores, forward.attention

    def gradients(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss over the bags."""
        w = self.weights
        bag_ids = lengths_to_run_ids(sizes)
        inputs, encoded, content, gate, attention, pooled, scores = self._forward(
            instances, sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, w["output"])[bag_ids]
        d_relevance = attention * np.sum(d_pooled * (encoded - pooled[bag_ids]), axis=1)
        d_gated = np.outer(d_relevance, w["relevance"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = attention[:, None] * d_pooled
        d_encoded += d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoder = d_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "relevance": d_relevance @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, instances: np.ndarray, sizes: np.ndarray) -> _ForwardPass:
        w = self.weights
        bag_ids = lengths_to_run_ids(sizes)
        offsets = lengths_to_offsets(sizes)[:-1]
        inputs = np.clip(
            (instances - self.mean) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        relevance = (content * gate) @ w["relevance"]
        attention = np.exp(relevance - np.maximum.reduceat(relevance, offsets)[bag_ids])
        attention /= np.add.reduceat(attention, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return _ForwardPass(inputs, encoded, content, gate, attention, pooled, scores)


def init_model(n_features: int, training: TrainingConfig) -> GatedAttention:
    """Initialise a model with random hidden weights. It scores every bag 0.5 until trained."""
    rng = np.random.default_rng(training.seed)
    encoding_size = training.encoding_size
    attention_size = training.attention_size

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    weights = {
        "encoder": init_weights(n_features, encoding_size),
        "encoder_bias": np.zeros(encoding_size),
        "content": init_weights(encoding_size, attention_size),
        "gate": init_weights(encoding_size, attention_size),
        "relevance": init_weights(attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }
    return GatedAttention(np.zeros(n_features), np.ones(n_features), weights)


def train(
    instances: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig,
) -> GatedAttention:
    """Jointly train the encoder, attention and output layers on bag-level labels."""
    model = init_model(instances.shape[1], training)
    if not len(labels):
        return model
    model.mean = instances.mean(axis=0, dtype=float)
    model.scale = np.maximum(instances.std(axis=0), _MIN_SCALE)
    rng = np.random.default_rng(training.seed)
    offsets = lengths_to_offsets(sizes)
    moments = {
        name: np.zeros((2, *param.shape)) for name, param in model.weights.items()
    }
    for step in range(1, training.steps + 1):
        bag_ids = rng.integers(len(labels), size=training.bags_per_step)
        batch = instances[concat_ranges(offsets[bag_ids], sizes[bag_ids])]
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for name, gradient in model.gradients(
            batch, sizes[bag_ids], labels[bag_ids]
        ).items():
            m, v = moments[name]
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            param = model.weights[name]
            param -= learning_rate * (update + training.weight_decay * param)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

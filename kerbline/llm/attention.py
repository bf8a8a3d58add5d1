"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018), trained on bag-level labels.

Each instance is embedded, then weighted within its bag by a tanh branch (``signal``) and a sigmoid ``gate``. The
weighted mean of the embeddings is scored. Bags are ragged slices of one feature matrix and must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets, row_indices, concat_ranges, sigmoid

_EMBEDDING_WIDTH = 32
_ATTENTION_WIDTH = 16
_BATCH_SIZE = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class _Activations(NamedTuple):
    embedded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """Weights of the gated attention network."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, seed: int = 0) -> "AttentionModel":
        """Initialise a model with a zeroed output layer, so every bag scores 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / shape[0] ** 0.5

        return cls(
            embedding=init_weights(num_features, _EMBEDDING_WIDTH),
            embedding_bias=np.zeros(_EMBEDDING_WIDTH, np.float32),
            signal=init_weights(_EMBEDDING_WIDTH, _ATTENTION_WIDTH),
            gate=init_weights(_EMBEDDING_WIDTH, _ATTENTION_WIDTH),
            relevance=init_weights(_ATTENTION_WIDTH),
            output=np.zeros(_EMBEDDING_WIDTH, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> _Activations:
        """Compute activations, including per-instance ``attention`` and per-bag ``scores`` (probability of label 1)."""
        starts = offsets[:-1]
        bag_indices = row_indices(offsets)
        embedded = np.tanh(features @ self.embedding + self.embedding_bias)
        signal = np.tanh(embedded @ self.signal)
        gate = sigmoid(embedded @ self.gate)
        logits = (signal * gate) @ self.relevance
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_indices])
        attention = weights / np.add.reduceat(weights, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * embedded, starts)
        return _Activations(
            embedded,
            signal,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "AttentionModel":
        """Compute the gradient of the mean bag-level log loss with respect to each weight."""
        embedded, signal, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        bag_indices = row_indices(offsets)
        grad_output = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_output, self.output)[bag_indices]
        grad_logits = attention * ((embedded - pooled[bag_indices]) * grad_pooled).sum(
            axis=1
        )
        grad_gated = np.outer(grad_logits, self.relevance)
        grad_signal = grad_gated * gate * (1 - signal**2)
        grad_gate = grad_gated * signal * gate * (1 - gate)
        grad_embedded = (
            attention[:, None] * grad_pooled
            + grad_signal @ self.signal.T
            + grad_gate @ self.gate.T
        )
        grad_embedded *= 1 - embedded**2
        return AttentionModel(
            embedding=features.T @ grad_embedded,
            embedding_bias=grad_embedded.sum(axis=0),
            signal=embedded.T @ grad_signal,
            gate=embedded.T @ grad_gate,
            relevance=grad_logits @ (signal * gate),
            output=grad_output @ pooled,
            output_bias=grad_output.sum(keepdims=True),
        )


def train(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> AttentionModel:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    model = AttentionModel.untrained(features.shape[1], seed)
    rng = np.random.default_rng(seed)
    bag_sizes = np.diff(offsets)
    feature_mean = features.mean(axis=0, dtype=np.float32)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bag_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = (
            features[concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])]
            - feature_mean
        )
        gradients = model.gradient(
            batch, lengths_to_offsets(bag_sizes[bag_indices]), labels[bag_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model._replace(
        embedding_bias=model.embedding_bias - feature_mean @ model.embedding
    )

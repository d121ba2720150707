"""A multiple-instance learning classifier with gated attention (Ilse, Tomczak and Welling, ICML 2018)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rowtide.llm.batches import start_offsets


class _ForwardPass(NamedTuple):
    """Forward-pass activations. `pooled` and `scores` are per bag; the rest are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Encodes each instance, applies attention pooling per bag, and classifies the pooled embedding.

    Bags are passed as concatenated rows in `features`, with the size of each bag in `lengths`.
    """

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, hidden: int, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialize random weights with a zero output layer, so that every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_weights(hidden, hidden // 2),
            init_weights(hidden, hidden // 2),
            init_weights(hidden // 2),
        )
        return cls(
            init_weights(input_dim, hidden),
            np.zeros(hidden),
            *attention,
            np.zeros(hidden),
            np.zeros(1),
        )

    def forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardPass:
        starts = start_offsets(lengths)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        relevance = (content * gate) @ self.relevance
        attention = np.exp(
            relevance - np.repeat(np.maximum.reduceat(relevance, starts), lengths)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), lengths)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return _ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean per-bag cross-entropy loss with respect to each weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, lengths
        )
        grad_logit = (scores - labels) / len(labels)
        weighted_grad = np.repeat(grad_logit, lengths) * attention
        grad_relevance = weighted_grad * (
            encoded @ self.output - np.repeat(pooled @ self.output, lengths)
        )
        grad_content = (
            grad_relevance[:, None] * self.relevance * gate * (1 - content**2)
        )
        grad_gate = (
            grad_relevance[:, None] * self.relevance * content * gate * (1 - gate)
        )
        grad_encoded = (
            weighted_grad[:, None] * self.output
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            features.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            grad_relevance @ (content * gate),
            grad_logit @ pooled,
            grad_logit.sum(keepdims=True),
        )


def train(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    input_dim: int,
    hidden: int = 32,
    steps: int = 1500,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-4,
    seed: int = 0,
) -> GatedAttention:
    """Train on bag labels with Adam and linear learning rate decay. Returns an untrained model if `bags` is empty."""
    rng = np.random.default_rng(seed)
    model = GatedAttention.untrained(input_dim, hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1) if bags else ():
        indices = rng.integers(len(bags), size=batch_size)
        batch = [bags[i] for i in indices]
        grads = model.gradients(
            np.concatenate(batch), np.array(list(map(len, batch))), labels[indices]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            grad += weight_decay * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* of instances has one label. Each instance ``x`` is encoded as ``h = tanh(xE)``. Attention weights
are the per-bag softmax of ``(tanh(hV) * sigmoid(hU)) w``, and a logistic unit scores the weighted mean
of the encodings. Bags are passed as a single instance matrix and an array of bag sizes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripmart.llm.training import sigmoid
from tripmart.llm.words import lengths_to_offsets, concat_ranges

_BAGS_PER_BATCH = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
# Adam's decay rates for the first and second moments of the gradient (beta1, beta2).
_MEAN_DECAY, _VARIANCE_DECAY = 0.9, 0.999


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class AttentionNetwork(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        exp_scores = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, offsets), bag_sizes)
        )
        attention = exp_scores / np.repeat(
            np.add.reduceat(exp_scores, offsets), bag_sizes
        )
        pooled = np.add.reduceat(encoded * attention[:, None], offsets)
        probability = sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Return the gradients of the mean cross-entropy loss over bags, with the same structure as the network."""
        acts = self.forward(instances, bag_sizes)
        d_logit = (acts.probability - labels) / len(labels)
        d_weighted = np.repeat(d_logit, bag_sizes) * acts.attention
        d_scores = d_weighted * (
            acts.encoded @ self.classifier
            - np.repeat(acts.pooled @ self.classifier, bag_sizes)
        )
        d_gated = np.outer(d_scores, self.relevance)
        d_content = d_gated * acts.gate * (1 - acts.content**2)
        d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
        d_encoded = (
            np.outer(d_weighted, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - acts.encoded**2)
        return AttentionNetwork(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=acts.encoded.T @ d_content,
            gate=acts.encoded.T @ d_gate,
            relevance=(acts.content * acts.gate).T @ d_scores,
            classifier=acts.pooled.T @ d_logit,
            classifier_bias=d_logit.sum(keepdims=True),
        )


def init_network(
    num_features: int, width: int, rng: np.random.Generator
) -> AttentionNetwork:
    """Initialize a network with random hidden weights and a zero classifier, so it predicts 0.5 for every bag."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    attention = (
        init_weights(width, width // 2),
        init_weights(width, width // 2),
        init_weights(width // 2),
    )
    return AttentionNetwork(
        init_weights(num_features, width),
        np.zeros(width),
        *attention,
        np.zeros(width),
        np.zeros(1),
    )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    width: int,
    steps: int,
    seed: int,
) -> AttentionNetwork:
    """Train the network end to end with Adam, using random mini-batches of bags and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = init_network(instances.shape[1], width, rng)
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    offsets = lengths_to_offsets(bag_sizes)
    for step in range(1, steps + 1 if len(labels) else 0):
        bags = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        grads = network.gradient(
            instances[concat_ranges(offsets[bags], bag_sizes[bags])],
            bag_sizes[bags],
            labels[bags],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - _VARIANCE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for weights, grad, mean, variance in zip(
            network, grads, means, variances, strict=True
        ):
            grad += _WEIGHT_DECAY * weights
            mean += (1 - _MEAN_DECAY) * (grad - mean)
            variance += (1 - _VARIANCE_DECAY) * (grad**2 - variance)
            weights -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return network

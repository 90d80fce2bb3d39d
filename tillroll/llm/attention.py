"""A small network that classifies bags of instances using gated attention.

From Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018. Instances are
the rows of a matrix, stored contiguously by bag, and `sizes` gives each bag's size (at least one).
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import sizes_to_offsets, parent_indices, local_indices, sigmoid

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16
TRAINING_STEPS = 600
BAGS_PER_STEP = 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 3e-4
# Exponential decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = (0.9, 0.999)


class Weights(NamedTuple):
    """The parameters of the network, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass:
    """A forward pass over a batch of bags, with per-bag `scores` and per-instance `attention` weights."""

    def __init__(self, weights: Weights, instances: np.ndarray, sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._bags = parent_indices(sizes)
        starts = sizes_to_offsets(sizes)[:-1]
        self._encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = sigmoid(self._encoded @ weights.gate)
        attention_scores = (self._content * self._gate) @ weights.attention
        attention_scores = np.exp(
            attention_scores - np.maximum.reduceat(attention_scores, starts)[self._bags]
        )
        self.attention = (
            attention_scores / np.add.reduceat(attention_scores, starts)[self._bags]
        )
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy between the scores and `labels`."""
        weights = self._weights
        content = self._content
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        weighted_errors = errors[self._bags] * self.attention
        grad_attention_logits = weighted_errors * (
            (self._encoded - self._pooled[self._bags]) @ weights.output
        )
        grad_product = np.outer(grad_attention_logits, weights.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, weights.output)
            + grad_content @ weights.content.T
            + grad_gate @ weights.gate.T
        )
        grad_encoder = grad_encoded * (1 - self._encoded**2)
        return Weights(
            encoder=self._instances.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=self._encoded.T @ grad_content,
            gate=self._encoded.T @ grad_gate,
            attention=(content * gate).T @ grad_attention_logits,
            output=self._pooled.T @ errors,
            output_bias=errors.sum(keepdims=True),
        )


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights so that attention is uniform and every bag scores 0.5."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    return Weights(
        encoder=init_layer(n_features, HIDDEN_UNITS),
        encoder_bias=np.zeros(HIDDEN_UNITS),
        content=init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        gate=init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        attention=np.zeros(ATTENTION_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )


def fit_weights(
    instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Weights:
    """Train on bag-level labels only, using Adam with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    if not len(labels):
        return weights
    # Training is more stable on centred features; the mean is folded into the bias at the end.
    feature_means = instances.mean(axis=0, dtype=float)
    starts = sizes_to_offsets(sizes)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, TRAINING_STEPS + 1):
        bags = rng.choice(len(labels), min(BAGS_PER_STEP, len(labels)), replace=False)
        rows = np.repeat(starts[bags], sizes[bags]) + local_indices(sizes[bags])
        gradients = ForwardPass(
            weights, instances[rows] - feature_means, sizes[bags]
        ).gradients(labels[bags])
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient = gradient + WEIGHT_DECAY * param
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights._replace(
        encoder_bias=weights.encoder_bias - feature_means @ weights.encoder
    )

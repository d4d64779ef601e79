"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a document and its instances are passages. Each passage x is encoded as h = tanh(xW + b). Its attention
weight is the per-bag softmax of dot(w, tanh(hV) * sigmoid(hU)), where * is element-wise. The bag's score is a
logistic function of the attention-weighted sum of its encodings. Only bags have labels; passage relevance is learnt.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelflens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Default Adam hyperparameters (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedAttention(NamedTuple):
    """Model parameters. Bag ``i`` contains the passages ``offsets[i] : offsets[i + 1]`` and must not be empty."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, n_features: int, hidden_size: int, prior: float, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialise a model that predicts ``prior`` for every bag."""
        shapes = (
            (n_features, hidden_size),
            (hidden_size, hidden_size // 2),
            (hidden_size, hidden_size // 2),
            (hidden_size // 2,),
        )
        encoder, *attention_params = (
            rng.normal(0, 0.5 * shape[0] ** -0.5, shape) for shape in shapes
        )
        return cls(
            encoder,
            np.zeros(hidden_size),
            *attention_params,
            np.zeros(hidden_size),
            np.log([prior / (1 - prior)]),
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def attend(self, encodings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the attention weight of each passage. Weights sum to one within each bag."""
        logits = (
            np.tanh(encodings @ self.content) * sigmoid(encodings @ self.gate)
        ) @ self.relevance
        bag_ids = lengths_to_parent_indices(np.diff(offsets))
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets[:-1])[bag_ids])
        return exp_logits / np.add.reduceat(exp_logits, offsets[:-1])[bag_ids]

    def score(
        self, encodings: np.ndarray, attention: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            np.add.reduceat(attention[:, None] * encodings, offsets[:-1]) @ self.output
            + self.output_bias
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encodings = self.encode(features)
        bag_ids = lengths_to_parent_indices(np.diff(offsets))
        attention = self.attend(encodings, offsets)
        errors = (self.score(encodings, attention, offsets) - labels) / len(labels)

        passage_scores = encodings @ self.output
        grad_scores = errors[bag_ids] * attention
        grad_logits = grad_scores * (
            passage_scores
            - np.add.reduceat(attention * passage_scores, offsets[:-1])[bag_ids]
        )
        content = np.tanh(encodings @ self.content)
        gate = sigmoid(encodings @ self.gate)
        grad_product = np.outer(grad_logits, self.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encodings = (
            np.outer(grad_scores, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivations = grad_encodings * (1 - encodings**2)
        return GatedAttention(
            encoder=features.T @ grad_preactivations,
            encoder_bias=grad_preactivations.sum(axis=0),
            content=encodings.T @ grad_content,
            gate=encodings.T @ grad_gate,
            relevance=grad_logits @ (content * gate),
            output=grad_scores @ encodings,
            output_bias=errors.sum(keepdims=True),
        )


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    epochs: int,
    batch_size: int,
    learning_rate: float,
    weight_decay: float,
    seed: int,
) -> GatedAttention:
    """Train all parameters jointly with Adam and linear learning rate decay. Each epoch uses every bag in full.

    ``features`` are bytes and are centred and scaled for training. That normalisation is folded into the returned
    encoder, so it accepts raw features.
    """
    rng = np.random.default_rng(seed)
    bag_sizes = np.diff(offsets)
    model = GatedAttention.initial(
        features.shape[1], hidden_size, (labels.sum() + 1) / (len(labels) + 2), rng
    )
    feature_mean = features.sum(axis=0) / max(len(features), 1)
    scale = 1 / 64
    permutations = (rng.permutation(len(labels)) for _ in range(epochs))
    batches = [
        order[start : start + batch_size]
        for order in permutations
        for start in range(0, len(labels), batch_size)
    ]

    moments = [np.zeros((2, *param.shape)) for param in model]
    for step, batch in enumerate(batches, start=1):
        inputs = (
            features[concat_ranges(offsets[batch], bag_sizes[batch])] - feature_mean
        ) * scale
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - _BETA_2**step) ** 0.5
            / (1 - _BETA_1**step)
        )
        grads = model.gradients(
            inputs, lengths_to_offsets(bag_sizes[batch]), labels[batch]
        )
        for param, grad, (first_moment, second_moment) in zip(model, grads, moments):
            grad += weight_decay * param
            first_moment += (1 - _BETA_1) * (grad - first_moment)
            second_moment += (1 - _BETA_2) * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    encoder = model.encoder * scale
    return model._replace(
        encoder=encoder, encoder_bias=model.encoder_bias - feature_mean @ encoder
    )

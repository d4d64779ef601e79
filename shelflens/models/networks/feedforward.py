"""Feedforward networks: a regressor over product features and a bag-of-words classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelflens.domain import MARKS
from shelflens.models.networks.layers import (
    EMBEDDING,
    ForwardPass,
    Weights,
    init_linear_weights,
)


@dataclass(frozen=True)
class DenseNetwork:
    """A regressor over product features and, if ``embedding_size`` is set, a learned embedding of one id.

    Inputs are centred on ``feature_means`` and the output bias is initialised to ``target_mean``. Ratings and brand
    encodings cluster tightly around 4.8, so the first epochs would otherwise be spent learning that offset.
    """

    hidden: tuple[int, ...]
    activation: str = "relu"
    dropout: float = 0.0
    batch_norm: bool = False
    embedding_size: int = 0
    feature_means: tuple[float, ...] = ()
    target_mean: float = 0.0

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        sizes = (self.embedding_size + len(self.feature_means), *self.hidden)
        weights = {
            "output.weight": np.zeros((sizes[-1], 1), np.float32),
            "output.bias": np.float32([self.target_mean]),
        }
        for layer, size in enumerate(self.hidden):
            weights |= init_linear_weights(rng, f"hidden{layer}", sizes[layer], size)
            if self.batch_norm:
                norm_init = {"weight": 1, "bias": 0, "mean": 0, "variance": 1}
                weights |= {
                    f"norm{layer}.{key}": np.full(size, value, np.float32)
                    for key, value in norm_init.items()
                }
        return weights

    def forward(
        self, ctx: ForwardPass, ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        x = features[:, : len(self.feature_means)] - np.array(
            self.feature_means, features.dtype
        )
        if self.embedding_size:
            x = np.hstack([ctx.embed(ids[:, 0]), x])
            ctx.on_backward(lambda grad: grad[:, : self.embedding_size])
        for layer in range(len(self.hidden)):
            x = ctx.linear(f"hidden{layer}", x)
            if self.batch_norm:
                x = ctx.batch_norm(f"norm{layer}", x)
            x = ctx.dropout(ctx.activate(self.activation, x), self.dropout)
        return ctx.linear("output", x)


@dataclass(frozen=True)
class PooledNetwork:
    """A mark classifier over mean-pooled word embeddings (Iyyer et al., 2015)."""

    embedding_size: int = 128
    hidden: int = 64
    dropout: float = 0.2

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        hidden = init_linear_weights(rng, "hidden", self.embedding_size, self.hidden)
        return hidden | init_linear_weights(rng, "output", self.hidden, len(MARKS))

    def forward(
        self, ctx: ForwardPass, ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Compute logits, mean-pooling as term frequencies times the embedding table to avoid per-token copies."""
        table, (seq_idx, positions) = ctx.weights[EMBEDDING], np.nonzero(ids)
        term_freqs = np.zeros((len(ids), len(table)), table.dtype)
        token_weights = (1 / np.bincount(seq_idx)[seq_idx]).astype(table.dtype)
        np.add.at(
            term_freqs.ravel(),
            seq_idx * len(table) + ids[seq_idx, positions],
            token_weights,
        )
        ctx.on_backward(
            lambda grad: ctx.gradients.update({EMBEDDING: term_freqs.T @ grad})
        )
        hidden = ctx.activate("relu", ctx.linear("hidden", term_freqs @ table))
        return ctx.linear("output", ctx.dropout(hidden, self.dropout))

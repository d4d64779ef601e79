"""A CNN mark classifier over word embeddings with max-over-time pooling (Kim, 2014)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, islice, pairwise

import numpy as np

from shelflens.domain import MARKS
from shelflens.models.networks.layers import (
    EMBEDDING,
    ForwardPass,
    Weights,
    init_linear_weights,
)


@dataclass(frozen=True)
class ConvolutionalNetwork:
    embedding_size: int = 128
    filters: int = 64
    widths: tuple[int, ...] = (3, 4, 5)
    dropout: float = 0.4

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        weights = init_linear_weights(
            rng, "output", self.filters * len(self.widths), len(MARKS)
        )
        for width in self.widths:
            weights |= init_linear_weights(
                rng, f"conv{width}", width * self.embedding_size, self.filters
            )
        return weights

    def forward(
        self, ctx: ForwardPass, ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Compute logits, scoring each window as the sum of its filter tap responses (one tap per kernel position).

        One matmul computes every distinct word's response to every tap, and a second computes all tap gradients.
        """
        table = np.vstack(
            [ctx.weights[EMBEDDING], np.zeros_like(ctx.weights[EMBEDDING][:1])]
        )
        kernels = [
            ctx.weights[f"conv{width}.weight"].reshape(width, -1, self.filters)
            for width in self.widths
        ]
        taps = np.hstack([tap for kernel in kernels for tap in kernel])
        responses = (table @ taps).reshape(-1, self.filters)

        length_order = np.argsort(-np.count_nonzero(ids, axis=1), kind="stable")
        seq_idx, windows = self._windows(ids[length_order], border=len(table) - 1)
        scores = np.zeros(
            (len(self.widths), len(seq_idx), self.filters), responses.dtype
        )
        for width_scores, tap_rows in zip(scores, windows):
            for rows in tap_rows:
                width_scores += responses.take(rows, axis=0)
        maxima = scores[:, : len(ids)].copy()
        for start, end in pairwise(
            [*np.flatnonzero(seq_idx == 0)[1:].tolist(), len(seq_idx)]
        ):
            running_max = maxima[:, : end - start]
            np.maximum(running_max, scores[:, start:end], out=running_max)
        seq_idx, maxima = length_order[seq_idx], maxima.take(
            np.argsort(length_order), axis=1
        )

        @ctx.on_backward
        def _(grad: np.ndarray) -> None:
            grad_responses = np.zeros((len(table), taps.shape[1]), responses.dtype)
            for index, width_grad in enumerate(np.hsplit(grad, len(self.widths))):
                argmax, filter_idx, grad_maxima = _max_pool_gradients(
                    scores[index], maxima[index], seq_idx, width_grad
                )
                flat_idx = (
                    windows[index].take(argmax, axis=1) * self.filters + filter_idx
                )
                np.add.at(
                    grad_responses.ravel(),
                    flat_idx.ravel(),
                    np.tile(grad_maxima, len(flat_idx)),
                )
            grad_taps = iter(np.hsplit(table.T @ grad_responses, sum(self.widths)))
            for width, grad_bias in zip(
                self.widths, grad.sum(axis=0).reshape(-1, self.filters)
            ):
                ctx.gradients[f"conv{width}.weight"] = np.vstack(
                    list(islice(grad_taps, width))
                )
                ctx.gradients[f"conv{width}.bias"] = grad_bias
            # Sum tap by tap. A different order would round differently and change the model trained from a given seed.
            grad_by_tap = grad_responses.reshape(len(table), -1, self.filters).swapaxes(
                0, 1
            )
            ctx.gradients[EMBEDDING] = (grad_by_tap @ np.concatenate(kernels).mT).sum(
                axis=0
            )[:-1]

        pooled = np.hstack(
            [
                values + ctx.weights[f"conv{width}.bias"]
                for width, values in zip(self.widths, maxima)
            ]
        )
        return ctx.linear(
            "output", ctx.dropout(ctx.activate("relu", pooled), self.dropout)
        )

    def _windows(
        self, ids: np.ndarray, border: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each window's sequence index and, per width and tap, its row in the response matrix.

        Sequences are mostly padding and all-padding windows are identical, so only one window of padding is kept.
        Windows are ordered by position. Sequences are sorted longest first, so each position covers a prefix of them.
        """
        margin = max(self.widths) // 2
        n_taps = sum(self.widths)
        lengths = np.minimum(
            np.count_nonzero(ids, axis=1) + max(self.widths), ids.shape[1]
        )
        padded = np.full((len(ids), ids.shape[1] + 2 * margin), border)
        np.copyto(
            padded[:, margin : margin + ids.shape[1]],
            ids,
            where=np.arange(ids.shape[1]) < lengths[:, None],
        )
        positions, seq_idx = np.nonzero(np.arange(lengths[0] + 1)[:, None] <= lengths)
        windows = []
        for width, first_tap in zip(self.widths, accumulate(self.widths, initial=0)):
            # Even widths yield length + 1 output positions. Odd widths repeat their last window in the extra position.
            starts = (
                seq_idx * padded.shape[1]
                + np.minimum(positions, lengths[seq_idx] - width % 2)
                + (margin - width // 2)
            )
            offsets = np.arange(width)[:, None]
            windows.append(
                padded.take(starts + offsets) * n_taps + (first_tap + offsets)
            )
        return seq_idx, windows


def _max_pool_gradients(
    scores: np.ndarray, maxima: np.ndarray, seq_idx: np.ndarray, grad: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the window, filter and gradient of each maximum with a nonzero gradient. Ties go to the last window."""
    n_filters = scores.shape[1]
    argmax = np.full(grad.size, -1)
    flat_idx = np.flatnonzero(
        scores == np.where(grad != 0, maxima, np.nan).take(seq_idx, axis=0)
    )
    windows = flat_idx // n_filters
    argmax[flat_idx + (seq_idx[windows] - windows) * n_filters] = windows
    matched_idx = np.flatnonzero(argmax >= 0)
    return argmax[matched_idx], matched_idx % n_filters, grad.take(matched_idx)

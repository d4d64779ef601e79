"""A mark classifier over the first ([CLS]) token of a transformer encoder (Devlin et al., 2019)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from shelflens.domain import MARKS, MAX_SEQUENCE_SUBWORDS
from shelflens.models.networks.layers import ForwardPass, Weights, softmax

_NORM_EPSILON = 1e-12
_OUTPUT_INIT_STD = 0.02

# Lookup table for the normal CDF. Three Taylor terms interpolate between grid points to about 1e-14.
_GRID_END, _GRID_STEPS = 9, 512
_GRID = np.arange(-_GRID_END * _GRID_STEPS, _GRID_END * _GRID_STEPS + 1) / _GRID_STEPS
_NORMAL_CDF_TABLE = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in _GRID])
# Evaluate long expressions in chunks of this many values so that intermediates stay in the CPU cache.
_CACHE_CHUNK_SIZE = 8_192


class _TokenSubset(NamedTuple):
    """The indices of a subset of a batch's ``total`` tokens."""

    chosen: np.ndarray
    total: int


@dataclass(frozen=True)
class TransformerNetwork:
    """A transformer classifier. Sequences over ``length`` tokens are truncated, keeping the final separator token."""

    embedding_size: int
    blocks: int
    heads: int
    length: int = MAX_SEQUENCE_SUBWORDS
    dropout: float = 0.1

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        """Initialise only the output layer. All other weights come from a pretrained encoder."""
        weight = _OUTPUT_INIT_STD * rng.standard_normal(
            (self.embedding_size, len(MARKS)), np.float32
        )
        return {
            "output.weight": weight,
            "output.bias": np.zeros(len(MARKS), np.float32),
        }

    def forward(
        self, ctx: ForwardPass, ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Compute logits, packing all sequences into one array to avoid computation on padding.

        Only each sequence's first token feeds the output, so the last block skips the others.
        """
        last_idx = np.count_nonzero(ids, axis=1)[:, None] - 1
        columns = np.arange(ids.shape[1])
        mask = (columns < np.minimum(last_idx, self.length - 1)) | (columns == last_idx)
        positions = (mask.cumsum(axis=1) - 1)[mask]
        lengths = mask.sum(axis=1)

        x = _add_position_embeddings(ctx, ctx.embed(ids[mask]), positions)
        x = ctx.dropout(
            ctx.normalize("embedding_norm", x, 1, _NORM_EPSILON), self.dropout
        )
        first_tokens = _TokenSubset(lengths.cumsum() - lengths, len(x))
        for block in range(self.blocks):
            subset = first_tokens if block == self.blocks - 1 else None
            attention_fn = self._attend_from_first if subset else self._attend

            def self_attention(x: np.ndarray) -> np.ndarray:
                attended = attention_fn(
                    ctx, ctx.linear(f"{block}.attention", x), lengths
                )
                return self._dropout(
                    ctx, ctx.linear(f"{block}.merge", attended), subset
                )

            def feed_forward(x: np.ndarray) -> np.ndarray:
                hidden = _gelu(ctx, ctx.linear(f"{block}.expand", x))
                return self._dropout(ctx, ctx.linear(f"{block}.reduce", hidden), subset)

            x = _residual_layer_norm(
                ctx,
                f"{block}.merge_norm",
                x,
                self_attention,
                subset.chosen if subset else slice(None),
            )
            x = _residual_layer_norm(
                ctx, f"{block}.reduce_norm", x, feed_forward, slice(None)
            )
        if not self.blocks:
            ctx.on_backward(
                lambda grad: np.repeat(grad, lengths, axis=0)
                * (positions == 0)[:, None]
            )
            x = x[first_tokens.chosen]

        pooled = np.tanh(ctx.linear("pooler", x))
        ctx.on_backward(lambda grad: grad * (1 - pooled * pooled))
        return ctx.linear("output", ctx.dropout(pooled, self.dropout))

    def _dropout(
        self, ctx: ForwardPass, x: np.ndarray, subset: _TokenSubset | None
    ) -> np.ndarray:
        """Apply dropout. If ``x`` is a ``subset`` of the tokens, use the mask they would get in the full batch."""
        if not (subset and ctx.rng and self.dropout):
            return ctx.dropout(x, self.dropout)
        noise = ctx.rng.random((subset.total, x.shape[1]), np.float32)[subset.chosen]
        return ctx.scale(x, (noise >= self.dropout) / x.dtype.type(1 - self.dropout))

    def _attend_from_first(
        self, ctx: ForwardPass, projected: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the ``_attend`` output for only the first token of each sequence, with the same dropout mask."""
        qkv = projected.reshape(len(projected), 3, self.heads, -1)
        starts = lengths.cumsum() - lengths
        repeat_per_token = partial(np.repeat, repeats=lengths, axis=0)
        segment_sum = partial(np.add.reduceat, indices=starts)
        scale = qkv.shape[-1] ** -0.5
        query = repeat_per_token(qkv[starts, 0] * scale)
        key = qkv[:, 1]
        value = qkv[:, 2]
        scores = np.einsum("thd,thd->th", query, key)
        probs = np.exp(scores - repeat_per_token(np.maximum.reduceat(scores, starts)))
        probs /= repeat_per_token(segment_sum(probs))
        masked_probs = probs
        if ctx.rng and self.dropout:
            noise = np.empty(probs.shape, np.float32)
            for token_idx, mask in _bucket_by_length(lengths):
                bucket_noise = ctx.rng.random(
                    (len(mask), self.heads, mask.shape[1], mask.shape[1]), np.float32
                )
                noise[token_idx[mask]] = bucket_noise[:, :, 0].swapaxes(1, 2)[mask]
            masked_probs = probs * (noise >= self.dropout) / (1 - self.dropout)

        @ctx.on_backward
        def _(grad: np.ndarray) -> np.ndarray:
            grad_attended = repeat_per_token(grad).reshape(value.shape)
            grad_qkv = np.zeros_like(qkv)
            weighted_grad = (
                np.einsum("thd,thd->th", grad_attended, value) * masked_probs
            )
            grad_scores = (
                weighted_grad - probs * repeat_per_token(segment_sum(weighted_grad))
            )[:, :, None]
            grad_qkv[starts, 0] = segment_sum(grad_scores * key) * scale
            grad_qkv[:, 1], grad_qkv[:, 2] = (
                grad_scores * query,
                masked_probs[:, :, None] * grad_attended,
            )
            return grad_qkv.reshape(projected.shape)

        return segment_sum(masked_probs[:, :, None] * value).reshape(len(lengths), -1)

    def _attend(
        self, ctx: ForwardPass, projected: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute multi-head self-attention from concatenated QKV projections, padding sequences per length bucket."""
        qkv = projected.reshape(len(projected), 3, self.heads, -1)
        attended = np.empty_like(qkv[:, 0])
        scale = qkv.shape[-1] ** -0.5
        buckets = []
        for token_idx, mask in _bucket_by_length(lengths):
            query, key, value = qkv[token_idx].transpose(2, 0, 3, 1, 4)
            scores = scale * query @ key.mT
            probs = softmax(
                scores if mask.all() else np.where(mask[:, None, None], scores, -np.inf)
            )
            dropout_mask = ctx.dropout_factors(probs, self.dropout)
            attended[token_idx[mask]] = (
                (probs * dropout_mask if ctx.rng else probs) @ value
            ).swapaxes(1, 2)[mask]
            buckets.append((token_idx, mask, query, key, value, probs, dropout_mask))

        @ctx.on_backward
        def _(grad: np.ndarray) -> np.ndarray:
            grad_qkv = np.empty_like(qkv)
            for token_idx, mask, query, key, value, probs, dropout_mask in buckets:
                grad_attended = (
                    grad.reshape(attended.shape)[token_idx] * mask[:, :, None, None]
                ).swapaxes(1, 2)
                grad_probs = grad_attended @ value.mT * dropout_mask
                grad_scores = (
                    scale
                    * probs
                    * (grad_probs - (grad_probs * probs).sum(axis=-1, keepdims=True))
                )
                bucket_grad = np.stack(
                    [
                        grad_scores @ key,
                        grad_scores.mT @ query,
                        (probs * dropout_mask).mT @ grad_attended,
                    ]
                )
                grad_qkv[token_idx[mask]] = bucket_grad.transpose(1, 3, 0, 2, 4)[mask]
            return grad_qkv.reshape(projected.shape)

        return attended.reshape(len(attended), -1)


def _bucket_by_length(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the padded token indices and the non-padding mask for each power-of-two length bucket."""
    starts = lengths.cumsum() - lengths
    bucket_ids = np.ceil(np.log2(lengths))
    for in_bucket in (bucket_ids == bucket_id for bucket_id in np.unique(bucket_ids)):
        positions = np.arange(lengths[in_bucket].max())
        mask = positions < lengths[in_bucket, None]
        yield starts[in_bucket, None] + positions * mask, mask


def _residual_layer_norm(
    ctx: ForwardPass,
    name: str,
    x: np.ndarray,
    sublayer: Callable[[np.ndarray], np.ndarray],
    rows: np.ndarray | slice,
) -> np.ndarray:
    """Apply layer normalisation to ``x[rows] + sublayer(x)``. ``sublayer`` must return only the selected ``rows``."""
    residual_grads = []

    @ctx.on_backward
    def _(grad: np.ndarray) -> np.ndarray:
        grad[rows] += residual_grads.pop()
        return grad

    sublayer_output = sublayer(x)

    @ctx.on_backward
    def _(grad: np.ndarray) -> np.ndarray:
        residual_grads.append(grad)
        return grad

    return ctx.normalize(name, x[rows] + sublayer_output, 1, _NORM_EPSILON)


def _add_position_embeddings(
    ctx: ForwardPass, x: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    table = ctx.weights["position"]

    @ctx.on_backward
    def _(grad: np.ndarray) -> np.ndarray:
        grad_table = (np.arange(len(table))[:, None] == positions).astype(
            grad.dtype
        ) @ grad
        ctx.gradients |= {"position": grad_table, "segment": grad.sum(axis=0)}
        return grad

    return x + table[positions] + ctx.weights["segment"]


def _gelu(ctx: ForwardPass, x: np.ndarray) -> np.ndarray:
    """Apply the exact form of GELU, which pretrained encoders expect."""
    clipped = np.clip(x, -_GRID_END, _GRID_END)
    cdf = np.empty_like(x)
    pdf = np.empty_like(x)
    cdf_table = _NORMAL_CDF_TABLE.astype(x.dtype)
    chunk_rows = math.ceil(_CACHE_CHUNK_SIZE / x.shape[1])
    for start in range(0, len(x), chunk_rows):
        rows = slice(start, start + chunk_rows)
        cdf[rows], pdf[rows] = _normal_cdf_and_pdf(clipped[rows], cdf_table)
    ctx.on_backward(lambda grad: grad * (cdf + clipped * pdf))
    return x * cdf


def _normal_cdf_and_pdf(
    x: np.ndarray, cdf_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal CDF and PDF for values within the range of the lookup table."""
    nearest, squares = np.rint(x * _GRID_STEPS), x * x
    delta = x - nearest * (1 / _GRID_STEPS)
    pdf = np.exp(squares * -0.5) / math.sqrt(2 * math.pi)
    cdf = cdf_table.take(nearest.astype(np.intp) + _GRID_END * _GRID_STEPS, mode="clip")
    cdf += pdf * delta * (1 + delta * (x * 0.5 + delta * (squares - 1) / 6))
    return cdf, pdf

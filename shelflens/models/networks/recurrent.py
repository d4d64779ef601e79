"""A bidirectional LSTM mark classifier over word embeddings."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

from shelflens.domain import MARKS
from shelflens.models.networks.layers import (
    EMBEDDING,
    ForwardPass,
    Weights,
    init_linear_weights,
)

# BLAS multiplies up to this many rows directly. With more, it would first copy the weights at every timestep.
_MATMUL_CHUNK_ROWS = 48


@dataclass(frozen=True)
class RecurrentNetwork:
    embedding_size: int = 128
    units: int = 128
    dropout: float = 0.4

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        weights = init_linear_weights(rng, "output", 2 * self.units, len(MARKS))
        for direction in ("forward", "backward"):
            weights |= init_linear_weights(
                rng, direction, self.embedding_size + self.units, 4 * self.units
            )
        return weights

    def forward(
        self, ctx: ForwardPass, ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        length_order = np.argsort(-np.count_nonzero(ids, axis=1), kind="stable")
        ids_by_step = ids[length_order].T
        states, backward_fns = zip(
            _read(ctx, "forward", ids_by_step),
            _read(ctx, "backward", ids_by_step[::-1]),
        )

        @ctx.on_backward
        def _(grad: np.ndarray) -> None:
            for backward_fn, direction_grad in zip(
                backward_fns, np.hsplit(grad[length_order], 2)
            ):
                backward_fn(direction_grad)

        return ctx.linear(
            "output",
            ctx.dropout(np.hstack(states)[np.argsort(length_order)], self.dropout),
        )


def _resize_states(states: np.ndarray, n_rows: int) -> np.ndarray:
    """Resize ``states`` to ``n_rows`` rows, repeating the last row as needed."""
    return (
        states
        if n_rows == len(states)
        else states[np.minimum(np.arange(n_rows), len(states) - 1)]
    )


def _resize_states_gradient(grad: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the gradient with respect to the ``n_rows`` input states of ``_resize_states``."""
    if len(grad) == n_rows:
        return grad
    return np.vstack([grad[: n_rows - 1], grad[n_rows - 1 :].sum(axis=0)])


def _split_by_gate(matrix: np.ndarray) -> np.ndarray:
    """Stack the columns by gate as i, f, o and g, halving the first three. Each gate is contiguous for speed."""
    gates = np.stack([np.hsplit(matrix, 4)[gate] for gate in (0, 1, 3, 2)])
    gates[:3] *= 0.5
    return gates


@cache
def _chunk_slices(n_rows: int) -> list[slice]:
    """Split ``n_rows`` into nearly equal slices of at most ``_MATMUL_CHUNK_ROWS`` rows."""
    n_chunks = math.ceil(n_rows / _MATMUL_CHUNK_ROWS)
    return [
        slice(n_rows * chunk // n_chunks, n_rows * (chunk + 1) // n_chunks)
        for chunk in range(n_chunks)
    ]


def _read(
    ctx: ForwardPass, name: str, ids_by_step: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
    """Run one LSTM over time-major ids. Return its final hidden states and a function to backpropagate their gradient.

    In the reverse direction, all sequences start with the same padding and therefore the same states. Sequences are
    sorted longest first, so those still in padding are the trailing rows and share a single computed row.
    """
    table = ctx.weights[EMBEDDING]
    input_weight, hidden_weight = np.split(
        ctx.weights[f"{name}.weight"], [table.shape[1]]
    )
    units = len(hidden_weight)
    # A single tanh computes the i, f, g and o gates, since sigmoid(z) = tanh(z / 2) / 2 + 1 / 2.
    input_proj = table @ input_weight
    input_proj += ctx.weights[f"{name}.bias"]
    input_proj, gate_weights = _split_by_gate(input_proj), _split_by_gate(hidden_weight)

    n_rows = np.minimum(
        np.maximum.accumulate(np.count_nonzero(ids_by_step, axis=1) + 1),
        ids_by_step.shape[1],
    )
    # Training stores every timestep's gates and input states in reverse order. Inference reuses one timestep's rows.
    buffer_rows = n_rows.sum() if ctx.rng else n_rows[-1]
    all_gates, states = (
        np.empty((buffer_rows, width), input_proj.dtype) for width in (4 * units, units)
    )

    h = c = np.zeros((1, units), input_proj.dtype)
    saved_steps = []
    for step_ids, size, start in zip(
        ids_by_step, n_rows.tolist(), (buffer_rows - n_rows.cumsum()).tolist()
    ):
        rows = slice(start, start + size) if ctx.rng else slice(size)
        n_prev, states[rows], c_prev = (
            len(h),
            _resize_states(h, size),
            _resize_states(c, size),
        )
        gates = all_gates[rows].reshape(4, -1, units)
        for chunk in _chunk_slices(size):
            np.matmul(states[rows][chunk], gate_weights, out=gates[:, chunk])
        gates += input_proj.take(step_ids[:size], axis=1)
        np.tanh(gates, out=gates)
        centred_gates, g = gates[:3], gates[3]
        centred_gates *= 0.5
        i, f, h = centred_gates + 0.5
        c = f * c_prev
        i *= g
        c += i
        tanh_c = np.tanh(c)
        h *= tanh_c
        if ctx.rng:
            saved_steps.append((rows, n_prev, c_prev, gates, tanh_c))

    def backpropagate(grad: np.ndarray) -> None:
        dh, dc = _resize_states_gradient(grad, len(h)), 0
        smallest_normal = np.finfo(states.dtype).smallest_normal
        # Each timestep's gates are read only once more, so their gradients reuse the same buffer.
        dz = all_gates
        while saved_steps:
            rows, n_prev, c_prev, gates, tanh_c = saved_steps.pop()
            i, f, o = gates[:3] + 0.5
            dc = dc + dh * o * (1 - tanh_c * tanh_c)
            di, df, do, dg = grad_gates = np.square(gates)
            np.subtract(0.25, grad_gates[:3], out=grad_gates[:3])
            np.subtract(1, dg, out=dg)
            di *= dc * gates[3]
            df *= dc * c_prev
            dg *= dc * i
            do *= dh * tanh_c
            np.concatenate([di, df, dg, do], axis=1, out=dz[rows])
            dh = _resize_states_gradient(dz[rows] @ hidden_weight.T, n_prev)
            dc = _resize_states_gradient(dc * f, n_prev)
            # Flush denormals to zero: they are very slow to compute with and too small to affect a weight.
            for values in (dh, dc):
                values[np.abs(values) < smallest_normal] = 0
        ids = ids_by_step[::-1][np.arange(ids_by_step.shape[1]) < n_rows[::-1, None]]
        # Skip padding, whose embedding stays fixed at zero during training.
        word_ids, dz_words = ids[ids > 0], dz[ids > 0]
        ctx.gradients[f"{name}.weight"] = np.vstack(
            [table[word_ids].T @ dz_words, states.T @ dz]
        )
        ctx.gradients[f"{name}.bias"] = dz.sum(axis=0)
        ctx.add_to_embedding(word_ids, dz_words @ input_weight.T)

    return _resize_states(h, ids_by_step.shape[1]), backpropagate

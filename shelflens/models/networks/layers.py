"""Shared network layers and their backward passes."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np

Weights = dict[str, np.ndarray]

EMBEDDING = "embedding"

# Published constants for SELU (Klambauer et al., 2017) and the GELU tanh approximation (Hendrycks and Gimpel, 2016).
_SELU_SCALE = 1.0507009873554805
_SELU_ALPHA = 1.6732632423543772
_GELU_SCALE = 0.7978845608028654
_GELU_CUBIC = 0.044715


class Network(Protocol):
    """A network architecture. It holds only hyperparameters; weights are passed in. Id 0 is always padding."""

    embedding_size: int

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        """Initialise all weights except the embedding table."""

    def forward(
        self, ctx: ForwardPass, ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return one row of outputs per example."""


def init_linear_weights(
    rng: np.random.Generator, name: str, n_inputs: int, n_outputs: int
) -> Weights:
    values = rng.uniform(
        -(n_inputs**-0.5), n_inputs**-0.5, (n_inputs + 1, n_outputs)
    ).astype(np.float32)
    return {f"{name}.weight": values[:-1], f"{name}.bias": values[-1]}


def _relu(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(x, 0), x > 0


def _gelu(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cdf = 0.5 + 0.5 * np.tanh(_GELU_SCALE * x * (1 + _GELU_CUBIC * x * x))
    return x * cdf, cdf + 2 * _GELU_SCALE * x * cdf * (1 - cdf) * (
        1 + 3 * _GELU_CUBIC * x * x
    )


def _selu(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    exp_term = _SELU_ALPHA * np.exp(np.minimum(x, 0))
    return _SELU_SCALE * np.where(
        x > 0, x, exp_term - _SELU_ALPHA
    ), _SELU_SCALE * np.where(x > 0, 1, exp_term)


# Each activation returns its values and elementwise derivatives.
ACTIVATIONS = {"relu": _relu, "gelu": _gelu, "selu": _selu}


def softmax(logits: np.ndarray) -> np.ndarray:
    probs = logits - logits.max(axis=-1, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=-1, keepdims=True)
    return probs


class ForwardPass:
    """The context for one batch's forward pass. Passing ``rng`` enables training mode and backpropagation.

    With ``rowwise``, identical rows produce bit-identical outputs regardless of their position in the batch, which an
    optimised matmul does not guarantee.
    """

    def __init__(
        self,
        weights: Weights,
        rng: np.random.Generator | None = None,
        rowwise: bool = False,
    ) -> None:
        self.weights = weights
        self.rng = rng
        self.rowwise = rowwise
        self.gradients: Weights = {}
        self.steps: list[Callable[[np.ndarray], np.ndarray | None]] = []

    def on_backward(
        self, backward_fn: Callable[[np.ndarray], np.ndarray | None]
    ) -> None:
        """Register a function that maps a layer's output gradient to its input gradient."""
        if self.rng:
            self.steps.append(backward_fn)

    def backward(self, grad: np.ndarray) -> Weights:
        while self.steps:
            grad = self.steps.pop()(grad)
        return self.gradients

    def add_to_embedding(self, ids: np.ndarray, grad: np.ndarray) -> None:
        grad_table = self.gradients.setdefault(
            EMBEDDING, np.zeros(self.weights[EMBEDDING].shape, grad.dtype)
        )
        flat_idx = ids.reshape(-1, 1) * grad_table.shape[1] + np.arange(
            grad_table.shape[1]
        )
        np.add.at(grad_table.ravel(), flat_idx.ravel(), grad.ravel())

    def embed(self, ids: np.ndarray) -> np.ndarray:
        self.on_backward(lambda grad: self.add_to_embedding(ids, grad))
        return self.weights[EMBEDDING][ids]

    def linear(self, name: str, x: np.ndarray) -> np.ndarray:
        weight = self.weights[f"{name}.weight"]

        @self.on_backward
        def _(grad: np.ndarray) -> np.ndarray:
            self.gradients |= {
                f"{name}.weight": x.T @ grad,
                f"{name}.bias": grad.sum(axis=0),
            }
            return grad @ weight.T

        outputs = np.einsum("ij,jk->ik", x, weight) if self.rowwise else x @ weight
        outputs += self.weights[f"{name}.bias"]
        return outputs

    def activate(self, activation: str, x: np.ndarray) -> np.ndarray:
        values, derivatives = ACTIVATIONS[activation](x)
        self.on_backward(lambda grad: grad * derivatives)
        return values

    def scale(self, x: np.ndarray, factors: np.ndarray) -> np.ndarray:
        self.on_backward(lambda grad: grad * factors)
        return x * factors

    def dropout_factors(self, x: np.ndarray, rate: float) -> np.ndarray | int:
        return (
            (self.rng.random(x.shape, np.float32) >= rate) / x.dtype.type(1 - rate)
            if self.rng and rate
            else 1
        )

    def dropout(self, x: np.ndarray, rate: float) -> np.ndarray:
        return self.scale(x, self.dropout_factors(x, rate)) if self.rng and rate else x

    def normalize(
        self, name: str, x: np.ndarray, axis: int, epsilon: float
    ) -> np.ndarray:
        """Standardise along an axis, then apply a learned scale and shift."""
        z = x - x.mean(axis, keepdims=True)
        std = np.sqrt((z * z).mean(axis, keepdims=True) + epsilon)
        z /= std
        weight = self.weights[f"{name}.weight"]

        @self.on_backward
        def _(grad: np.ndarray) -> np.ndarray:
            self.gradients |= {
                f"{name}.weight": (grad * z).sum(axis=0),
                f"{name}.bias": grad.sum(axis=0),
            }
            dz = grad * weight
            return (
                dz
                - dz.mean(axis, keepdims=True)
                - z * (dz * z).mean(axis, keepdims=True)
            ) / std

        return z * weight + self.weights[f"{name}.bias"]

    def batch_norm(
        self, name: str, x: np.ndarray, momentum: float = 0.1, epsilon: float = 1e-5
    ) -> np.ndarray:
        """Apply batch normalisation. Training uses batch statistics and updates the running ones used for inference."""
        running_mean = self.weights[f"{name}.mean"]
        running_var = self.weights[f"{name}.variance"]
        if not self.rng:
            z = (x - running_mean) / np.sqrt(running_var + epsilon)
            return z * self.weights[f"{name}.weight"] + self.weights[f"{name}.bias"]
        if len(x) > 1:
            running_mean += momentum * (x.mean(axis=0) - running_mean)
            running_var += momentum * (x.var(axis=0, ddof=1) - running_var)
        return self.normalize(name, x, 0, epsilon)

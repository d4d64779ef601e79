"""What one task does with its share of the examples: predict them, or train on each of them once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelflens.models.networks.layers import EMBEDDING, Network, ForwardPass, Weights
from shelflens.models.objectives import Objective

_PREDICTION_BATCH_SIZE = 128

# Adam's usual constants (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class Examples:
    """Network inputs. Example i has ``ids[offsets[i]:offsets[i + 1]]`` and ``features[i]``; either may be empty."""

    ids: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    length: int | None = None

    @classmethod
    def of_texts(cls, id_lists: pa.Array, length: int | None) -> Examples:
        offsets = id_lists.offsets.to_numpy()
        return cls(
            id_lists.flatten().to_numpy(),
            offsets - offsets[0],
            np.empty((len(id_lists), 0)),
            length,
        )

    def padded_ids(self, rows: np.ndarray) -> np.ndarray:
        """The rows' ids, padded with 0 to ``length``, or else to the longest of them."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        places = np.arange(self.length or max(sizes.max(), 1))
        real = places < sizes[:, None]
        padded = np.zeros(real.shape, np.int64)
        padded[real] = self.ids[(starts[:, None] + places)[real]]
        return padded


def _forward(
    network: Network, batch: ForwardPass, examples: Examples, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The outputs for some rows, and the embedding rows they used. The network is shown only those."""
    if not network.embedding_size:
        no_ids = np.empty((len(rows), 0), np.int64)
        return network.forward(batch, no_ids, examples.features[rows]), no_ids.ravel()
    ids = examples.padded_ids(rows)
    table = batch.weights[EMBEDDING]
    present = np.zeros(len(table), bool)
    places = np.empty(len(table), np.int64)
    present[0] = present[ids] = True
    used = np.flatnonzero(present)
    places[used] = np.arange(len(used))
    batch.weights = {**batch.weights, EMBEDDING: table[used]}
    return network.forward(batch, places[ids], examples.features[rows]), used


def _split_into_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def predict(
    network: Network, weights: Weights, examples: Examples, rowwise: bool = False
) -> np.ndarray:
    """One row of outputs per example. Examples of similar sizes share a batch, so that it needs little padding."""
    by_size = np.argsort(np.diff(examples.offsets), kind="stable")
    batches = _split_into_batches(by_size, _PREDICTION_BATCH_SIZE)
    outputs = [
        _forward(network, ForwardPass(weights, rowwise=rowwise), examples, batch)[0]
        for batch in batches
    ]
    return np.vstack(outputs)[np.argsort(by_size)]


@dataclass(frozen=True)
class Trial:
    """A network and the settings to train it with. ``weight_decay`` is an L2 term in the gradient."""

    architecture: str
    network: Network
    epochs: int
    patience: int
    learning_rate: float = 0.001
    weight_decay: float = 0.0
    batch_size: int = 64
    variant: str = ""

    @property
    def name(self) -> str:
        """Unique within a search: a preset has no ``variant``, and each grid point has its own."""
        return (
            f"{self.architecture}_{self.variant}" if self.variant else self.architecture
        )

    def rate_at(self, progress: float) -> float:
        """The learning rate once that share of all ``epochs`` is done."""
        return self.learning_rate


@dataclass(frozen=True)
class LinearDecayTrial(Trial):
    """A trial whose learning rate falls linearly to 0."""

    def rate_at(self, progress: float) -> float:
        return self.learning_rate * (1 - progress)


def train_minibatches(
    trial: Trial,
    objective: Objective,
    weights: Weights,
    examples: Examples,
    labels: np.ndarray,
    rng: np.random.Generator,
    moments: Weights,
    steps_before: int = 0,
    stretch: tuple[float, float] = (0.0, 1.0),
) -> tuple[float, np.ndarray]:
    """Update the entries of ``weights`` and Adam's ``moments`` by shuffled batches. Returns the summed loss and tally.

    Of the embedding table, only the rows in a batch move, and never the padding row. ``stretch`` is the share of the
    whole training that is done before these rows, and after them.
    """
    for name in weights.keys() - moments.keys():
        moments[name] = np.zeros((2, *weights[name].shape), weights[name].dtype)
    total_loss = 0.0
    tally = 0
    batches = _split_into_batches(rng.permutation(len(labels)), trial.batch_size)
    shares_done = np.linspace(*stretch, len(batches), endpoint=False).tolist()
    dense = None
    for step, (chosen, progress) in enumerate(
        zip(batches, shares_done), start=steps_before + 1
    ):
        batch = ForwardPass(weights, rng)
        outputs, used = _forward(trial.network, batch, examples, chosen)
        loss, slope = objective.loss(outputs, labels[chosen])
        total_loss = total_loss + loss * len(chosen)
        tally = tally + objective.tally(outputs, labels[chosen])

        rate = (
            trial.rate_at(progress) * (1 - _BETA_2**step) ** 0.5 / (1 - _BETA_1**step)
        )
        gradients = batch.backward(slope)
        if EMBEDDING in gradients:
            rows, own = weights[EMBEDDING].take(used[1:], axis=0), moments[
                EMBEDDING
            ].take(used[1:], axis=1)
            _adam_step(
                rows, own, gradients.pop(EMBEDDING)[1:], rate, trial.weight_decay
            )
            weights[EMBEDDING][used[1:]], moments[EMBEDDING][:, used[1:]] = rows, own
        dense = dense or _flatten_parameters(list(gradients), weights, moments)
        _adam_step(
            *dense,
            np.concatenate([own.ravel() for own in gradients.values()]),
            rate,
            trial.weight_decay,
        )
    return total_loss, tally


def _flatten_parameters(
    names: list[str], weights: Weights, moments: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """The named tensors' values end to end, and their moments. The entries of both dictionaries become views of these.

    Most tensors are so small that a step of their own would cost more in calls than in arithmetic.
    """
    values = np.concatenate([weights[name].ravel() for name in names])
    both = np.hstack([moments[name].reshape(2, -1) for name in names])
    end = 0
    for name in names:
        shape = weights[name].shape
        start = end
        end = end + weights[name].size
        weights[name], moments[name] = values[start:end].reshape(shape), both[
            :, start:end
        ].reshape(2, *shape)
    return values, both


def _adam_step(
    values: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    rate: float,
    decay: float,
) -> None:
    if decay:
        gradient = gradient + decay * values
    mean, square = moments[0], moments[1]
    step = (1 - _BETA_1) * gradient
    spread = (1 - _BETA_2) * gradient
    mean *= _BETA_1
    mean += step
    spread *= gradient
    square *= _BETA_2
    square += spread
    np.sqrt(square, out=spread)
    spread += _EPSILON
    np.multiply(mean, rate, out=step)
    step /= spread
    values -= step

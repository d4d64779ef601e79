"""Loss functions and evaluation metrics for the networks.

Metrics are computed from the additive statistics returned by ``tally``, which can be summed over batches and blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from shelflens.models.networks.layers import softmax


@dataclass(frozen=True)
class SquaredError:
    def loss(self, outputs: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the batch's mean loss and its gradient with respect to the outputs."""
        errors = outputs - labels[:, None].astype(outputs.dtype)
        return float(np.mean(errors * errors)), 2 * errors / len(labels)

    def tally(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        errors = outputs[:, 0] - labels
        return np.array([len(errors), errors @ errors, np.abs(errors).sum()])

    def metrics(self, stats: np.ndarray) -> dict[str, float]:
        n, sum_squared_error, sum_absolute_error = stats.tolist()
        return {"rmse": math.sqrt(sum_squared_error / n), "mae": sum_absolute_error / n}

    def badness(self, metrics: dict[str, float]) -> float:
        """Return the score minimised by early stopping and model selection, or NaN if there are no validation rows."""
        return metrics.get("val_rmse", math.nan)


@dataclass(frozen=True)
class CrossEntropy:
    """Class-weighted cross-entropy loss over zero-based labels."""

    class_weights: tuple[float, ...]

    def loss(self, outputs: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        weights = np.array(self.class_weights, outputs.dtype)[labels]
        weights /= weights.sum()
        probs = softmax(outputs)
        one_hot = np.eye(outputs.shape[1], dtype=bool)[labels]
        return (
            float(weights @ -np.log(probs[one_hot] + 1e-30)),
            (probs - one_hot) * weights[:, None],
        )

    def tally(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        n_classes = outputs.shape[1]
        return np.bincount(
            labels * n_classes + outputs.argmax(axis=1), minlength=n_classes * n_classes
        ).reshape(n_classes, n_classes)

    def metrics(self, stats: np.ndarray) -> dict[str, float]:
        occurrences = stats.sum(axis=0) + stats.sum(axis=1)
        is_present = occurrences > 0
        return {
            "macro_f1": float(
                np.mean(2 * np.diag(stats)[is_present] / occurrences[is_present])
            )
        }

    def badness(self, metrics: dict[str, float]) -> float:
        return -metrics.get("val_macro_f1", math.nan)


@dataclass(frozen=True)
class CrossEntropyWithMeanLoss(CrossEntropy):
    """Also reports the unweighted mean loss. ``tally`` appends a column of per-label loss to the confusion matrix."""

    def tally(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        losses = -np.log(softmax(outputs)[np.arange(len(labels)), labels] + 1e-30)
        return np.column_stack(
            [
                super().tally(outputs, labels),
                np.bincount(labels, losses, outputs.shape[1]),
            ]
        )

    def metrics(self, stats: np.ndarray) -> dict[str, float]:
        confusion_matrix = stats[:, :-1]
        losses = stats[:, -1]
        return super().metrics(confusion_matrix) | {
            "loss": float(losses.sum() / confusion_matrix.sum())
        }


Objective = SquaredError | CrossEntropy

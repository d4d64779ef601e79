"""Multinomial logistic regression on sparse features, fitted by L-BFGS with one Spark job per gradient evaluation.

MLlib's estimator always optimises over standardised features. For rare terms the penalty dominates the data, so
dividing by their tiny standard deviations makes the problem ill-conditioned, and reaching the same loss takes several
times as many jobs. Here each task sums the gradients of all its blocks and emits only the terms that occur in them.
The result is a standard MLlib model.

The more the data dominate the penalty, the more the curvature of the loss varies across terms and classes, and the
more jobs are needed if it is assumed constant. Large fits therefore periodically recompute a Hessian preconditioner.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, size, unwrap_udt, xxhash64

from shelflens.models.blocks import Block, Blocks, compute_block_count, packed
from shelflens.models.tables import HeldTable

BLOCK_BYTES = 2 << 20

# Approximate size in a block of each row and of each sparse vector entry.
_ROW_BYTES, _ENTRY_BYTES = 12, 16
# Above this many blocks, computing the gradients takes far longer than aggregating them across tasks.
_COSTLY_PASS_BLOCKS = 128
_WINDOW = 10
_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4
# Approximate second derivative of the log loss, used only to scale the search directions.
_CURVATURE = 0.02
# Maximum ratio of total sample weight to penalty for which the constant approximation is used.
ROUGH_CURVATURE_WEIGHT = 100_000
# L-BFGS history sizes. The longer one is used when a Spark job costs far more than applying the corrections.
_MEMORY, _LONG_MEMORY = 10, 30
# Recompute the preconditioner before these iterations. Curvature changes fastest early on, so the intervals grow.
_HESSIAN_UPDATE_ITERATIONS = frozenset({0, 3, *(8 << shift for shift in range(10))})

# Multiplies a gradient by an approximation of the inverse Hessian.
Preconditioner = Callable[[np.ndarray], np.ndarray]


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    n_classes: int,
    penalty: float,
    max_iterations: int,
    block_bytes: int = BLOCK_BYTES,
    n_tasks: int | None = None,
) -> LogisticRegressionModel:
    """Minimise the weighted sum of log losses plus ``penalty`` times half the sum of squared coefficients.

    ``examples`` must have distinct (label, features) rows and a ``weight`` column, with ``features`` as a sparse vector.
    Intercepts are not penalised. The block count depends on the data size in bytes. The task count depends on the
    cluster and does not affect the result.
    """
    vector = unwrap_udt("features")
    key = xxhash64("label", "features").alias("key")
    # Model the intercept as an extra constant feature on every row.
    terms = array_append(vector["indices"], n_features)
    values = array_append(vector["values"], 1.0)
    sparse_df = examples.select(
        key, "label", "weight", terms.alias("terms"), values.alias("values")
    )
    (n_bytes,) = sparse_df.agg(F.sum(_ROW_BYTES + _ENTRY_BYTES * size("terms"))).first()
    penalties = np.append(np.full(n_features, float(penalty)), 0)[:, None]

    n_blocks = compute_block_count(n_bytes, block_bytes)
    with packed(
        sparse_df,
        n_blocks,
        ["key"],
        _build_block,
        n_tasks,
        costly=n_blocks > _COSTLY_PASS_BLOCKS,
    ) as cached_blocks:
        blocks = cached_blocks.summed_on_executors()
        _, sum_squares = _aggregate_by_term(blocks, _squares, np.zeros_like(penalties))

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums, gradient = _aggregate_by_term(blocks, _log_loss, weights)
            return (
                sums["loss"] + np.sum(penalties * weights**2) / 2,
                gradient + penalties * weights,
            )

        def get_diagonal_preconditioner(_: np.ndarray) -> Preconditioner:
            return partial(
                np.multiply,
                1 / np.maximum(penalties + _CURVATURE * sum_squares, _TOLERANCE),
            )

        # The intercept's weighted sum of squares equals the total sample weight.
        use_hessian = (
            n_classes > 1 and sum_squares[-1, 0] > ROUGH_CURVATURE_WEIGHT * penalty
        )
        get_hessian_preconditioner = partial(_measured_scaling, blocks, penalties)
        get_preconditioner, memory = (
            (get_hessian_preconditioner, _LONG_MEMORY)
            if use_hessian
            else (get_diagonal_preconditioner, _MEMORY)
        )
        weights = minimize_lbfgs(
            objective,
            np.zeros((n_features + 1, n_classes)),
            get_preconditioner,
            max_iterations,
            memory,
        )
    return build_logistic_model(weights[:-1], weights[-1])


def build_logistic_model(
    coefficients: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Build an MLlib model from ``coefficients`` of shape (n_features, n_classes) and per-class ``intercepts``."""
    (n_features, n_classes), model_cls = coefficients.shape, LogisticRegressionModel
    matrix = DenseMatrix(n_classes, n_features, coefficients.ravel())
    java_args = (
        model_cls._randomUID(),
        matrix,
        Vectors.dense(intercepts),
        n_classes,
        True,
    )
    return model_cls(
        model_cls._new_java_obj(
            f"org.apache.spark.ml.classification.{model_cls.__name__}", *java_args
        )
    )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    get_preconditioner: Callable[[np.ndarray], Preconditioner],
    max_iterations: int,
    memory: int = _MEMORY,
) -> np.ndarray:
    """Minimise ``objective`` with preconditioned L-BFGS (Liu and Nocedal, 1989), starting from ``x``.

    Stops early once the relative improvement over the last ``_WINDOW`` iterations is at most ``_TOLERANCE``.
    """
    dot = partial(np.einsum, "ij,ij->")
    value, gradient = objective(x)
    corrections = deque(maxlen=memory)
    recent_values = deque([math.inf], maxlen=_WINDOW)
    for iteration in range(max_iterations):
        if iteration in _HESSIAN_UPDATE_ITERATIONS:
            precondition = get_preconditioner(x)
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(corrections):
            alphas.append(dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        direction = precondition(direction)
        if corrections:
            _, grad_diff, curvature = corrections[-1]
            direction *= curvature / dot(grad_diff, precondition(grad_diff))
        for step, grad_diff, curvature in corrections:
            direction += (alphas.pop() - dot(grad_diff, direction) / curvature) * step

        while -dot(gradient, direction) > _TOLERANCE**2 * value:
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + _SUFFICIENT_DECREASE * dot(gradient, direction):
                break
            direction /= 4
        else:
            return x
        corrections.append(
            (
                direction,
                new_gradient - gradient,
                dot(direction, new_gradient - gradient),
            )
        )
        x = x + direction
        value = new_value
        gradient = new_gradient
        if recent_values[0] - value <= _TOLERANCE * value:
            break
        recent_values.append(value)
    return x


def _measured_scaling(
    blocks: Blocks, penalties: np.ndarray, weights: np.ndarray
) -> Preconditioner:
    """Return a block-diagonal preconditioner that inverts each term's (n_classes, n_classes) part of the Hessian."""
    n_terms, n_classes = weights.shape
    (row_idx, col_idx), hessians = np.triu_indices(n_classes, 1), np.zeros(
        (n_terms, n_classes, n_classes)
    )
    hessians[:, row_idx, col_idx] = hessians[:, col_idx, row_idx] = -_aggregate_by_term(
        blocks, _rivalries, weights
    )[1]
    diagonals = np.maximum(penalties, _TOLERANCE) - hessians.sum(axis=2)
    hessians += diagonals[:, None] * np.eye(n_classes)
    # Softmax is invariant to shifting all classes equally. Add curvature in that direction to damp rounding errors.
    hessians += diagonals.mean(axis=1)[:, None, None] / n_classes
    return partial(np.einsum, "tij,tj->ti", np.linalg.inv(hessians))


def _aggregate_by_term(
    blocks: Blocks, map_block: Callable, weights: np.ndarray
) -> tuple[dict, np.ndarray]:
    sums, updates = blocks.sweep(
        map_block, None, {"terms": HeldTable(np.arange(len(weights)), weights)}
    )
    totals = np.zeros((len(weights), updates["terms"].vectors.shape[1]))
    totals[updates["terms"].row_ids] = updates["terms"].vectors
    return sums, totals


def _build_block(rows: pa.Table) -> Block:
    terms, values = (rows[name].combine_chunks() for name in ("terms", "values"))
    row_ids, local_indices = np.unique(terms.flatten(), return_inverse=True)
    entries = {
        "terms": local_indices.astype(np.min_scalar_type(len(row_ids))),
        "values": values.flatten().to_numpy(),
    }
    sizes = terms.value_lengths().to_numpy()
    return {
        "row_ids": row_ids,
        "sizes": sizes,
        **entries,
        **{c: rows[c].to_numpy() for c in ("label", "weight")},
    }


def _weighted_term_sums(
    block: Block, factors: Iterable[np.ndarray], values: np.ndarray
) -> list[np.ndarray]:
    """For each array of per-row weights in ``factors``, return the weighted sum of ``values`` by term."""
    terms = block["terms"].astype(np.intp)
    row_indices = np.repeat(np.arange(len(block["sizes"])), block["sizes"])
    return [
        np.bincount(terms, row_weights[row_indices] * values) for row_weights in factors
    ]


def _log_probabilities(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return log probabilities with one row per class. Softmax is shift-invariant, so the first logit is fixed at 0."""
    terms = block["terms"].astype(np.intp)
    offsets = block["sizes"].cumsum() - block["sizes"]
    logits = np.zeros((weights.shape[1], len(offsets)))
    for class_logits, class_coefficients in zip(logits[1:], weights.T[1:]):
        np.add.reduceat(
            (class_coefficients - weights[:, 0])[terms] * block["values"],
            offsets,
            out=class_logits,
        )
    logits -= logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _squares(block: Block, *_: object) -> tuple[dict, dict]:
    return {}, {
        "terms": np.column_stack(
            _weighted_term_sums(block, [block["weight"]], block["values"] ** 2)
        )
    }


def _rivalries(
    block: Block, _: None, tables: dict[str, np.ndarray]
) -> tuple[dict, dict]:
    """Return the negated off-diagonal Hessian entries of the loss for each term and pair of classes."""
    probabilities = np.exp(_log_probabilities(block, tables["terms"]))
    products = (
        p_i * p_j * block["weight"] for p_i, p_j in combinations(probabilities, 2)
    )
    return {}, {
        "terms": np.column_stack(
            _weighted_term_sums(block, products, block["values"] ** 2)
        )
    }


def _log_loss(
    block: Block, _: None, tables: dict[str, np.ndarray]
) -> tuple[dict, dict]:
    log_probs = _log_probabilities(block, tables["terms"])
    one_hot = np.arange(len(log_probs))[:, None] == block["label"]
    # Residuals sum to zero across classes, so the first class's gradient is the negated sum of the others.
    class_gradients = _weighted_term_sums(
        block, (np.exp(log_probs[1:]) - one_hot[1:]) * block["weight"], block["values"]
    )
    gradient = np.column_stack(
        [-sum(class_gradients, np.zeros(len(block["row_ids"]))), *class_gradients]
    )
    return {"loss": -np.sum(log_probs * one_hot * block["weight"])}, {"terms": gradient}

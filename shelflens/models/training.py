"""Data-parallel network training with early stopping.

An epoch consists of *rounds*, each a single Spark job over a few blocks. Each block trains a local *replica* of the
weights on its own rows with Adam. The mean weight delta is then applied with Nesterov momentum, which compensates
for the progress lost to averaging (Chen and Huo, 2016; Douillard et al., 2023). Adam's moments are also averaged
and carried into the next round. Each embedding row is averaged only over the replicas that used it.

The numbers of rounds and replicas both scale with the square root of the row count, so more data adds sequential
steps as well as parallelism. Validation runs as one additional job per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflens.domain import NoTrainingDataError
from shelflens.models.blocks import (
    BLOCK_ROWS,
    Block,
    Blocks,
    PrePickledFunction,
    compute_block_count,
    packed_in_rounds,
)
from shelflens.models.minibatches import Examples, Trial, predict, train_minibatches
from shelflens.models.networks.layers import EMBEDDING, Weights
from shelflens.models.objectives import Objective
from shelflens.models.tables import Table, to_matrix
from shelflens.workspace import run_concurrently

_MAX_MOMENTUM = 0.9
# Batch normalisation running statistics are not learned, so they are averaged without momentum.
_RUNNING_STAT_SUFFIXES = ".mean", ".variance"


def embedding_row_width(embedding_size: int) -> int:
    """Return the width of an embedding row: the vector, Adam's mean second moment, last replica count and velocity.

    Everything except the vector is initialised to zero. The velocity is not sent to tasks.
    """
    return 2 * embedding_size + 2


def compute_epoch_schedule(n_blocks: int) -> tuple[int, int]:
    """Return the rounds per epoch and the replicas per round, with about twice as many replicas as rounds."""
    n_rounds = max(1, round(math.sqrt(n_blocks / 2)))
    return n_rounds, math.ceil(n_blocks / n_rounds)


@dataclass(frozen=True)
class State:
    """The weights after a round, plus the optimiser state needed to resume training."""

    weights: Weights
    embedding: Table | None = None
    moments: Weights = field(default_factory=dict)
    velocity: Weights = field(default_factory=dict)
    steps: int = 0


@dataclass
class FitResult:
    """A trial's progress: per-epoch metrics, the ``latest`` state, and the best epoch's state (``kept``)."""

    trial: Trial
    latest: State | None
    kept: State | None = None
    history: list[dict[str, float]] = field(default_factory=list)
    best_epoch: int = 0
    badness: float = math.inf
    stale_epochs: int = 0

    @property
    def best(self) -> dict[str, float]:
        return self.history[self.best_epoch - 1]

    @property
    def finished(self) -> bool:
        return (
            len(self.history) >= self.trial.epochs
            or self.stale_epochs >= self.trial.patience
        )

    @property
    def settings(self) -> dict[str, object]:
        settings = asdict(self.trial)
        return {
            "lr": settings.pop("learning_rate"),
            **settings.pop("network"),
            **settings,
        }

    @property
    def summary(self) -> dict[str, float]:
        scores = {
            f"best_{name}": value
            for name, value in self.best.items()
            if name.startswith("val_")
        }
        return scores | {"best_epoch": self.best_epoch}

    def close_epoch(self, metrics: dict[str, float], objective: Objective) -> None:
        """Record an epoch's metrics and update the early stopping state.

        Ties and NaN do not count as improvements. Without validation rows, the latest epoch is treated as the best.
        """
        self.history.append(metrics)
        val_error = objective.badness(metrics)
        improved = val_error < self.badness or not any(
            name.startswith("val_") for name in metrics
        )
        self.stale_epochs = 0 if improved else self.stale_epochs + 1
        if improved or not self.best_epoch:
            self.kept, self.best_epoch, self.badness = (
                self.latest,
                len(self.history),
                min(self.badness, val_error),
            )


def select_best_fit(fits: Sequence[FitResult]) -> FitResult:
    """Return the fit with the best validation score, taking the first on ties."""
    return min(fits, key=lambda fit: fit.badness)


@dataclass(frozen=True)
class Trainer:
    """Runs distributed training. Create one with ``trainer_for``.

    ``fingerprint`` identifies the keys, ids and labels of the examples. Training metrics are accumulated while the
    weights are being updated. With ``rescore_train``, all except the loss are recomputed at the end of each epoch,
    like the validation metrics.
    """

    rounds: Sequence[Blocks]
    val: Blocks
    objective: Objective
    length: int | None
    seed: int
    fingerprint: str
    rescore_train: bool = False
    _visits: dict[int, list[PrePickledFunction]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def train(
        self,
        fits: Sequence[FitResult],
        after_epoch: Callable[[FitResult], None] = lambda fit: None,
    ) -> list[FitResult]:
        """Train all fits to completion concurrently. The ``after_epoch`` callback blocks that fit's next epoch."""

        def train_to_completion(fit: FitResult) -> FitResult:
            while not fit.finished:
                self._run_epoch(fit)
                after_epoch(fit)
            return fit

        return run_concurrently(
            self.val.frame.sparkSession,
            *[partial(train_to_completion, fit) for fit in fits],
        )

    def _visits_of(self, trial: Trial) -> list[PrePickledFunction]:
        """Return ``_train_block`` and ``_validate_block`` bound to a trial, cached by ``id(trial)``.

        The cached functions hold a reference to the trial, so its id cannot be reused by another object.
        """
        if id(trial) not in self._visits:
            bound_args = trial, self.objective, self.length
            self._visits[id(trial)] = [
                PrePickledFunction(partial(fn, *bound_args))
                for fn in (_train_block, _validate_block)
            ]
        return self._visits[id(trial)]

    def _run_epoch(self, fit: FitResult) -> None:
        state, embedding_size, objective = (
            fit.latest,
            fit.trial.network.embedding_size,
            self.objective,
        )
        (train_fn, validate_fn), seed = self._visits_of(fit.trial), [
            self.seed,
            len(fit.history) + 1,
        ]
        n_rows = loss = train_stats = 0
        total_rounds = len(self.rounds) * fit.trial.epochs
        for round_idx, blocks in enumerate(
            self.rounds, start=len(self.rounds) * len(fit.history)
        ):
            round_fn = partial(
                train_fn,
                seed,
                stretch=(round_idx / total_rounds, (round_idx + 1) / total_rounds),
            )
            sums, table_sums = blocks.sweep(
                round_fn,
                (state.weights, state.moments, state.steps),
                _get_task_tables(state, embedding_size + 2),
            )
            if sums:
                # Only the epoch's final state is retained, so copy the embedding table once and then update it in place.
                state = _synchronize_state(
                    state,
                    sums,
                    table_sums.get(EMBEDDING),
                    reuse=state is not fit.latest,
                )
                n_rows = n_rows + sums["n"]
                loss = loss + sums["loss"]
                train_stats = train_stats + sums["tally"]

        val_stats, _ = self.val.sweep(
            validate_fn, state.weights, _get_task_tables(state, embedding_size)
        )
        if self.rescore_train:
            round_results = (
                blocks.sweep(
                    validate_fn, state.weights, _get_task_tables(state, embedding_size)
                )
                for blocks in self.rounds
            )
            train_stats = sum(
                stats for sums, _ in round_results for stats in sums.values()
            )
        metrics = {}
        for split, stats in {"train": train_stats, **val_stats}.items():
            metrics |= {
                f"{split}_{name}": value
                for name, value in objective.metrics(stats).items()
            }
        fit.latest = state
        fit.close_epoch(
            metrics | {"train_loss": loss / n_rows, "steps": state.steps}, objective
        )


@contextmanager
def trainer_for(
    examples: DataFrame,
    objective: Objective,
    seed: int,
    length: int | None = None,
    block_rows: int = BLOCK_ROWS,
    n_tasks: int | None = None,
    costly: bool = False,
) -> Iterator[Trainer]:
    """Yield a trainer for the train and validation splits of ``examples``. Test rows are excluded.

    ``examples`` must have a unique ``key``, ``split``, ``label``, and the array columns ``ids`` and ``features``.
    ``length`` is the sequence length to pad the ids to, if the networks need a fixed one. ``block_rows`` is the number
    of rows each replica trains on between synchronisations. ``n_tasks`` and ``costly`` (see ``packed``) do not affect
    the results.
    """
    agg_exprs = (
        "count(*)",
        "count_if(split = 'train')",
        "bit_xor(xxhash64(key, split, label, ids))",
    )
    n_rows, n_train, checksum = (
        examples.filter("split IN ('train', 'val')").selectExpr(*agg_exprs).first()
    )
    if not n_train:
        raise NoTrainingDataError("There are no train examples.")
    # The validation split has far fewer rows, so use smaller blocks to keep the cores busy.
    n_val_blocks = compute_block_count(n_rows - n_train, math.ceil(block_rows / 2))
    schedules = {
        "train": compute_epoch_schedule(compute_block_count(n_train, block_rows)),
        "val": (1, n_val_blocks),
    }
    with ExitStack() as stack:

        def pack_split(split: str) -> list[Blocks]:
            split_df = examples.filter(f"split = '{split}'").drop("split")
            return stack.enter_context(
                packed_in_rounds(
                    split_df, *schedules[split], ["key"], _build_block, n_tasks, costly
                )
            )

        rounds, (val,) = run_concurrently(
            examples.sparkSession, *[partial(pack_split, split) for split in schedules]
        )
        yield Trainer(
            rounds, val, objective, length, seed, f"{n_rows} rows, checksum {checksum}"
        )


def _get_task_tables(state: State, width: int) -> dict[str, Table]:
    return (
        {} if state.embedding is None else {EMBEDDING: state.embedding.leading(width)}
    )


def _outer_step(
    values: np.ndarray,
    velocity: np.ndarray | int,
    delta: np.ndarray,
    n_replicas: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one Nesterov momentum step and return the new values and velocity.

    The momentum scales a constant delta by the rounded square root of the replica count. One replica therefore
    reduces to plain Adam, and two to simple averaging.
    """
    momentum = np.minimum(1 - 1 / np.rint(np.sqrt(n_replicas)), _MAX_MOMENTUM).astype(
        values.dtype
    )
    velocity = momentum * velocity + delta
    return values + delta + momentum * velocity, velocity


def _synchronize_state(
    state: State, sums: dict, embedding_sums: Table | None, reuse: bool
) -> State:
    n_rows = np.float32(sums["n"])
    weights = {}
    velocity = {}
    for name, values in state.weights.items():
        delta = sums["changes"][name] / n_rows
        n_replicas = 1 if name.endswith(_RUNNING_STAT_SUFFIXES) else sums["lanes"]
        weights[name], velocity[name] = _outer_step(
            values, state.velocity.get(name, 0), delta, n_replicas
        )
    embedding = (
        None
        if embedding_sums is None
        else state.embedding.updated(embedding_sums, _synchronize_embedding_rows, reuse)
    )
    moments = {name: total / n_rows for name, total in sums["moments"].items()}
    return State(
        weights,
        embedding,
        moments,
        velocity,
        state.steps + round(sums["steps"] / sums["lanes"]),
    )


def _synchronize_embedding_rows(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    embedding_size = sums.shape[1] - 2
    deltas, second_moments, n_replicas = np.hsplit(
        sums, [embedding_size, embedding_size + 1]
    )
    vectors, velocity = _outer_step(
        rows[:, :embedding_size],
        rows[:, embedding_size + 2 :],
        deltas / n_replicas,
        n_replicas,
    )
    return np.hstack([vectors, second_moments / n_replicas, n_replicas, velocity])


def _build_block(rows: pa.Table) -> Block:
    sequences = Examples.of_texts(rows["ids"].combine_chunks(), None)
    row_ids = np.union1d(0, sequences.ids).astype(np.int64)
    return {
        "row_ids": row_ids,
        "ids": np.searchsorted(row_ids, sequences.ids).astype(np.int32),
        "offsets": sequences.offsets,
        "features": to_matrix(rows["features"], len(rows["features"][0])).astype(
            np.float32
        ),
        "labels": rows["label"].to_numpy(),
    }


def _train_block(
    trial: Trial,
    objective: Objective,
    length: int | None,
    seed: list[int],
    block: Block,
    state: tuple,
    tables: Weights,
    stretch: tuple[float, float],
) -> tuple[dict, Weights]:
    """Train one replica on a block. Dense tensors are scaled by the row count, so their sums give weighted means."""
    (initial_weights, initial_moments, steps), embedding_size, labels = (
        state,
        trial.network.embedding_size,
        block["labels"],
    )
    weights, moments = (
        {name: values.copy() for name, values in tensors.items()}
        for tensors in (initial_weights, initial_moments)
    )
    if embedding_size:
        vectors = tables[EMBEDDING][:, :embedding_size].astype(np.float32)
        weights[EMBEDDING], moments[EMBEDDING] = vectors.copy(), np.zeros(
            (2, *vectors.shape), np.float32
        )
        moments[EMBEDDING][1] = tables[EMBEDDING][:, [embedding_size]]

    examples = Examples(block["ids"], block["offsets"], block["features"], length)
    n_rows = len(labels)
    rng = np.random.default_rng([*seed, block["number"]])
    loss, stats = train_minibatches(
        trial, objective, weights, examples, labels, rng, moments, steps, stretch
    )

    sums = {
        "n": n_rows,
        "lanes": 1,
        "steps": math.ceil(n_rows / trial.batch_size),
        "loss": loss,
        "tally": stats,
    }
    sums["changes"] = {
        name: (weights[name] - values) * n_rows
        for name, values in initial_weights.items()
    }
    sums["moments"] = {name: moments[name] * n_rows for name in initial_weights}
    if not embedding_size:
        return sums, {}
    embedding_update = (
        weights[EMBEDDING] - vectors,
        moments[EMBEDDING][1].mean(axis=1),
        np.ones(len(vectors), np.float32),
    )
    return sums, {EMBEDDING: np.column_stack(embedding_update)}


def _validate_block(
    trial: Trial,
    objective: Objective,
    length: int | None,
    block: Block,
    weights: Weights,
    tables: Weights,
) -> tuple[dict, Weights]:
    examples = Examples(block["ids"], block["offsets"], block["features"], length)
    weights = weights | {
        name: vectors.astype(np.float32) for name, vectors in tables.items()
    }
    return {
        "val": objective.tally(
            predict(trial.network, weights, examples), block["labels"]
        )
    }, {}

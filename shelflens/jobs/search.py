"""Resumable hyperparameter searches for neural networks, with per-epoch logging to the experiment store.

Each epoch's checkpoint is written first and then committed by its log entry. A failure therefore loses at most the
epochs in progress, and a partially written epoch is simply retrained. Training is deterministic, so a resumed search
produces exactly the same result as an uninterrupted one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_entries,
    nanvl,
    struct,
    when,
)

from shelflens.models.minibatches import Trial
from shelflens.models.storage import load_state, save_state
from shelflens.models.training import FitResult, State, Trainer, select_best_fit
from shelflens.sizing import collect_bounded
from shelflens.sources.run_store import FINISHED, Run, RunStore
from shelflens.workspace import run_concurrently

EPOCHS_SCHEMA = """task STRING, run_no INT, epoch INT, attempt INT, architecture STRING, train_loss DOUBLE, val_score DOUBLE,
    is_best BOOLEAN, selected BOOLEAN"""

_MAX_LOG_ROWS = 1_000_000


class SearchInterrupted(Exception):
    """Raised when a search reaches its ``stop_after`` run and epoch."""


@dataclass(frozen=True)
class Search:
    """A resumable search. Its runs are checkpointed every epoch, and rerunning with the same ``name`` resumes them.

    ``stop_after`` is a 1-based (run, epoch) pair. If it is set, earlier runs finish first, and the search is then
    interrupted as soon as that epoch is committed.
    """

    name: str
    stop_after: tuple[int, int] | None = None


class ModelFamily(Protocol):
    """Interface for the trainable networks of one task."""

    trainer: Trainer

    def begin(self, trial: Trial) -> FitResult:
        """Return the trial's initial fit, before any training."""

    def grid(self, best_trial: Trial) -> list[Trial]:
        """Return the hyperparameter grid for tuning the best preset."""


class SearchLog:
    """Runs and logs one attempt of a search. If ``search`` is None, epochs are logged but not checkpointed.

    ``run_factory`` creates the run for a trial, and ``save_model`` writes a finished fit's model to a given path.
    """

    def __init__(
        self,
        store: RunStore,
        experiment: str,
        family: ModelFamily,
        run_factory: Callable[[Trial], Run],
        save_model: Callable[[FitResult, str], None],
        search: Search | None = None,
    ) -> None:
        self.store = store
        self.family = family
        self.new_run = run_factory
        self.save = save_model
        self.search = search
        self._name = search.name if search else uuid.uuid4().hex
        self._runs: dict[str, Run] = {}
        self._stored_settings: dict[str, dict[str, str]] = {}
        self._stored_metrics: dict[str, dict[int, dict[str, float]]] = defaultdict(
            lambda: defaultdict(dict)
        )
        if search:
            self._read_log(experiment)
        epoch_metrics = (
            metrics
            for steps in self._stored_metrics.values()
            for metrics in steps.values()
        )
        self._attempt = 1 + max(
            (metrics.get("attempt", 0) for metrics in epoch_metrics), default=0
        )

    def run(self, presets: Sequence[Trial], tune: bool) -> list[FitResult]:
        """Fit the presets and, if ``tune`` is set, run a grid search around the best one."""
        fits = self._fit(presets)
        return (
            fits + self._fit(self.family.grid(select_best_fit(fits).trial))
            if tune
            else fits
        )

    def model_path(self, fit: FitResult) -> str:
        return self._artifact(fit, "model")

    def _read_log(self, experiment: str) -> None:
        runs = (
            _get_search_runs(self.store, self._name)
            .filter(col("experiment") == experiment)
            .select("run_id", "settings")
        )
        for run in collect_bounded(runs, _MAX_LOG_ROWS, "runs").to_pylist():
            self._stored_settings[run["run_id"]] = dict(run["settings"])
        metrics_df = self.store.metrics().filter(
            col("run_id").isin(list(self._stored_settings))
        )
        # A finished run has logged both 0 and 1 for FINISHED, so sort by value to let the 1 overwrite the 0.
        for row in (
            collect_bounded(metrics_df, _MAX_LOG_ROWS, "metrics")
            .sort_by("metric_value")
            .to_pylist()
        ):
            self._stored_metrics[row["run_id"]][row["step"]][row["metric"]] = row[
                "metric_value"
            ]

    def _fit(self, trials: Sequence[Trial]) -> list[FitResult]:
        stop = (
            self.search.stop_after[0] if self.search and self.search.stop_after else 0
        ) - len(self._runs)
        trial_groups = (
            [trials[: stop - 1], trials[stop - 1 : stop], trials[stop:]]
            if stop > 0
            else [trials]
        )
        return [fit for group in trial_groups for fit in self._fit_together(group)]

    def _fit_together(self, trials: Sequence[Trial]) -> list[FitResult]:
        fits = [self._open(trial) for trial in trials]
        run_concurrently(
            self.store.spark, *[partial(self._complete, fit) for fit in fits]
        )
        return fits

    def _open(self, trial: Trial) -> FitResult:
        """Start the trial's run or, if it already exists, validate that its stored parameters match."""
        if trial.name in self._runs:
            raise ValueError(f"Two trials are named {trial.name!r}.")
        fit, run = self.family.begin(trial), self.new_run(trial)
        search_params = {
            "search": self._name,
            "run_no": len(self._runs) + 1,
            "data": self.family.trainer.fingerprint,
        }
        run_id = hashlib.sha256(
            repr((run.experiment, self._name, search_params["run_no"])).encode()
        ).hexdigest()[:32]
        run = self._runs[trial.name] = replace(
            run, run_id=run_id, params=run.params | fit.settings | search_params
        )

        if (stored_params := self._stored_settings.get(run_id)) is None:
            self.store.begin(run)
        elif changed_params := sorted(
            name
            for name, value in run.params.items()
            if stored_params.get(name) != str(value)
        ):
            raise ValueError(
                f"Search {self._name!r} was begun with other {', '.join(changed_params)}."
            )
        return fit

    def _complete(self, fit: FitResult) -> None:
        run = self._runs[fit.trial.name]
        metrics_by_step = self._stored_metrics[run.run_id]
        while metrics := metrics_by_step.get(len(fit.history) + 1):
            epoch_metrics = {
                name: value for name, value in metrics.items() if name != "attempt"
            }
            fit.close_epoch(epoch_metrics, self.family.trainer.objective)
        if metrics_by_step[0].get(FINISHED):
            fit.latest = fit.kept = None
            return
        if fit.history:
            fit.latest, fit.kept = (
                self._state(fit, epoch) for epoch in (len(fit.history), fit.best_epoch)
            )
        self.family.trainer.train([fit], self._store_epoch)
        self.save(fit, self.model_path(fit))
        self.store.finish(run, fit.summary)

    def _store_epoch(self, fit: FitResult) -> None:
        run = self._runs[fit.trial.name]
        epoch = len(fit.history)
        if self.search:
            save_state(
                self.store.spark, self._artifact(fit, f"epochs/{epoch}"), fit.latest
            )
        self.store.log_epoch(run, epoch, {**fit.history[-1], "attempt": self._attempt})
        if self.search and self.search.stop_after == (run.params["run_no"], epoch):
            raise SearchInterrupted(
                f"Search {self._name!r} stopped after epoch {epoch} of {run.name}."
            )

    def _state(self, fit: FitResult, epoch: int) -> State:
        return load_state(self.store.spark, self._artifact(fit, f"epochs/{epoch}"))

    def _artifact(self, fit: FitResult, name: str) -> str:
        return self.store.artifact(self._runs[fit.trial.name].run_id, name)


def _get_search_runs(store: RunStore, name: str) -> DataFrame:
    return (
        store.runs()
        .withColumn("settings", map_from_entries("params"))
        .filter(col("settings.search") == name)
    )


def read_search_epochs(store: RunStore, name: str) -> DataFrame:
    """Return all logged epochs of the searches called ``name``, finished or not, as ``EPOCHS_SCHEMA`` rows.

    Only the log is read. ``val_score`` is RMSE for rating runs and macro-F1 for mark runs. ``is_best`` flags each run's
    best epoch and ``selected`` flags each task's best run so far. NaN scores never rank best, and ties go to the
    earliest run and epoch.
    """
    runs = _get_search_runs(store, name).selectExpr(
        "run_id", "task", "int(settings.run_no) AS run_no", "settings.architecture"
    )
    by_epoch = (
        store.metrics()
        .filter("step > 0")
        .join(runs, "run_id")
        .groupBy("task", "run_no", "step", "architecture")
    )
    epochs = by_epoch.pivot(
        "metric", ["attempt", "train_loss", "val_rmse", "val_macro_f1"]
    ).max("metric_value")
    objective = nanvl(coalesce("val_rmse", -col("val_macro_f1")), lit(None))
    sort_key = when(objective.isNotNull(), struct(objective, "run_no", "step"))
    best_in_run, best_in_task = (
        F.min(sort_key).over(Window.partitionBy(keys))
        for keys in (["task", "run_no"], ["task"])
    )
    return epochs.select(
        "task",
        "run_no",
        col("step").alias("epoch"),
        col("attempt").cast("int"),
        "architecture",
        "train_loss",
        coalesce("val_rmse", "val_macro_f1").alias("val_score"),
        best_in_run["step"].eqNullSafe(col("step")).alias("is_best"),
        (coalesce(best_in_task["run_no"], lit(1)) == col("run_no")).alias("selected"),
    )

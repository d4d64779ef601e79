"""Tests for resuming searches from the run store after an interruption or a failure while saving an epoch."""

from dataclasses import replace

import numpy as np
import pytest

from shelflens.jobs.search import read_search_epochs
from shelflens.models.minibatches import Trial
from shelflens.models.networks.convolutional import ConvolutionalNetwork
from shelflens.models.networks.recurrent import RecurrentNetwork
from shelflens.models.storage import load_state, save_state
from shelflens.models.tables import JoinedTable
from shelflens.models.training import State, Trainer
from shelflens.plans import marks
from shelflens.sources.run_store import Run
from tests.support import to_sorted_rows

NAME = "test"
WORD_MODEL_TRIALS = [
    Trial("cnn", ConvolutionalNetwork(8, 8), epochs=3, patience=2, learning_rate=0.02),
    Trial("bilstm", RecurrentNetwork(8, 8), epochs=3, patience=2, learning_rate=0.02),
]


def epochs(store):
    return to_sorted_rows(read_search_epochs(store, NAME).drop("attempt"))


@pytest.fixture
def trained_epochs(monkeypatch):
    """Record a (trial name, epoch) pair for every epoch that is actually trained."""
    recorded_epochs = []
    original_run_epoch = Trainer._run_epoch

    def run_epoch_spy(trainer, fit):
        original_run_epoch(trainer, fit)
        recorded_epochs.append((fit.trial.name, len(fit.history)))

    monkeypatch.setattr(Trainer, "_run_epoch", run_epoch_spy)
    return recorded_epochs


def test_state_with_distributed_table_round_trips_exactly(spark, tmp_path):
    weights = {
        "large": np.random.default_rng(1).random((700, 1000), np.float32),
        "empty": np.zeros((0, 3)),
    }
    table = JoinedTable(
        spark.range(5).selectExpr("id AS row_id", "array(id / 3, 1D) AS vector"), 2
    )
    save_state(spark, str(tmp_path), State(weights, table, steps=7))
    loaded = load_state(spark, str(tmp_path))
    assert all(
        np.array_equal(loaded.weights[name], values) for name, values in weights.items()
    )
    assert (
        to_sorted_rows(loaded.embedding.frame),
        loaded.embedding.width,
        loaded.steps,
    ) == (to_sorted_rows(table.frame), 2, 7)


def test_selects_earliest_best_epoch_and_run_ignoring_nan(project):
    for run_no, scores in enumerate(
        [[np.nan], [np.nan, 0.3, 0.2, 0.2], [0.2]], start=1
    ):
        run = Run(
            "study",
            "rating",
            "network",
            {"search": NAME, "run_no": run_no, "architecture": "small"},
        )
        project.store.begin(run)
        for epoch, score in enumerate(scores, start=1):
            project.store.log_epoch(run, epoch, {"val_rmse": score})
    epochs_df = read_search_epochs(project.store, NAME)
    assert to_sorted_rows(epochs_df.filter("is_best").select("run_no", "epoch")) == [
        (2, 3),
        (3, 1),
    ]
    assert to_sorted_rows(epochs_df.filter("selected").select("run_no")) == [(2,)] * 4


@pytest.mark.parametrize("query", [marks.mark_gain_from_data])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

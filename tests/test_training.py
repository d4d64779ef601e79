"""Tests for block sweeps and the training loop built on them."""

import math
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import TaskContext

from shelflens import sizing
from shelflens.domain import NoTrainingDataError
from shelflens.models import blocks
from shelflens.models.minibatches import Examples, Trial, train_minibatches
from shelflens.models.networks.feedforward import DenseNetwork
from shelflens.models.objectives import SquaredError
from shelflens.models.tables import (
    HeldTable,
    JoinedTable,
    build_parameter_table,
    table_to_dataframe,
)
from shelflens.models.training import (
    FitResult,
    State,
    compute_epoch_schedule,
    trainer_for,
)
from tests.support import to_sorted_rows

NETWORK = DenseNetwork((4,), feature_means=(0.5,))


def make_examples_df(spark, split="if(id % 5 = 0, 'val', 'train')"):
    return spark.range(1200).selectExpr(
        "id AS key",
        f"{split} AS split",
        "id / 600 AS label",
        "array(0) AS ids",
        "array(id / 1200) AS features",
    )


def initial_weights(trial):
    return trial.network.initial_weights(np.random.default_rng(1))


def fit(df, objective, *trials, block_rows=600, n_tasks=None):
    with trainer_for(
        df, objective, seed=1, block_rows=block_rows, n_tasks=n_tasks
    ) as trainer:
        return trainer.train(
            [FitResult(trial, State(initial_weights(trial))) for trial in trials]
        )


def test_block_sizes_stay_bounded():
    assert [blocks.compute_block_count(n, 1000) for n in (0, 1000, 1001, 10**9)] == [
        1,
        1,
        2,
        10**6,
    ]


@pytest.mark.parametrize(
    ("max_held_values", "kind"), [(100, HeldTable), (1, JoinedTable)]
)
def test_sweep_sums_statistics_and_table_rows_when_blocks_exceed_merge_fan_in(
    spark, max_held_values, kind
):
    def build_block(rows):
        row_ids, counts = np.unique(rows["id"].to_numpy() % 4, return_counts=True)
        return {"row_ids": row_ids, "counts": counts}

    def process_block(block, factor, tables):
        return {"total": factor * block["counts"].sum()}, {
            "table": tables["table"] * block["counts"][:, None]
        }

    initial_table = build_parameter_table(
        spark.range(5).selectExpr("id AS row_id", "array(double(id), 1D) AS vector"),
        2,
        max_held_values,
    )
    with blocks.packed(spark.range(40), 20, ["id"], build_block, n_tasks=20) as dataset:
        sums, table_updates = dataset.sweep(process_block, 3, {"table": initial_table})
    assert isinstance(initial_table, kind) and sums == {"total": 120}
    assert to_sorted_rows(
        table_to_dataframe(
            spark,
            initial_table.updated(table_updates["table"], lambda _, totals: totals),
        )
    ) == [
        *[(row_id, [10.0 * row_id, 10.0]) for row_id in range(4)],
        (4, [4.0, 1.0]),
    ]


def test_each_task_aggregates_its_blocks_into_one_partial_sum(spark, monkeypatch):
    def process_block(block, shared, tables):
        return {"blocks by task": {TaskContext.get().partitionId(): 1}}, {}

    with blocks.packed(
        spark.range(5000), 64, ["id"], lambda rows: {}, n_tasks=4
    ) as dataset:
        assert dataset.sweep(process_block, None)[0] == {
            "blocks by task": dict.fromkeys(range(4), 16)
        }
        monkeypatch.setattr(
            blocks.Blocks,
            "_sum",
            lambda self, partial_sums: {"sums": partial_sums.count()},
        )
        assert dataset.sweep(process_block, None)[0] == 4
    assert [
        blocks.compute_blocks_per_task(n_blocks, 1000)
        for n_blocks in (10, 30_000, 10**7)
    ] == [1, 32, 256]


@pytest.mark.parametrize("n_rounds", [1, 3])
def test_sums_are_bitwise_identical_across_task_counts(spark, n_rounds):
    def process_block(block, shared, tables):
        return {
            "n": block["n"],
            "noise": np.random.default_rng(block["number"]).random(99, np.float32),
        }, {}

    def compute_sums(n_tasks):
        pack_args = n_rounds, 37, ["id"], lambda rows: {"n": len(rows)}, n_tasks
        with blocks.packed_in_rounds(spark.range(60 * n_rounds), *pack_args) as rounds:
            return [
                (sums["n"], sums["noise"].tobytes())
                for sums, _ in (
                    dataset.sweep(process_block, None) for dataset in rounds
                )
            ]

    assert (
        compute_sums(1) == compute_sums(5) == (parallel_sums := compute_sums(37))
        and sum(n for n, _ in parallel_sums) == 60 * n_rounds
    )


def test_rounds_and_parallelism_scale_with_data_size():
    assert [compute_epoch_schedule(n) for n in (1, 4, 30, 500_000)] == [
        (1, 1),
        (1, 4),
        (4, 8),
        (500, 1000),
    ]


def test_more_rows_give_more_steps_and_lower_first_epoch_rmse(spark):
    trial = Trial("test", NETWORK, 1, 1, learning_rate=0.01, batch_size=4)
    input_dfs = make_examples_df(spark).filter("key % 16 = 0"), make_examples_df(spark)
    (subset_fit,), (full_fit,) = (
        fit(df, SquaredError(), trial, block_rows=20) for df in input_dfs
    )
    assert (
        full_fit.best["steps"] > 3 * subset_fit.best["steps"]
        and full_fit.best["val_rmse"] < subset_fit.best["val_rmse"] * 0.75
    )


def test_single_block_training_matches_local_adam_with_moments_carried_across_epochs(
    spark,
):
    trial = Trial("test", NETWORK, 3, 3, learning_rate=0.01)
    keys = np.arange(1200)
    (result,) = fit(
        make_examples_df(spark, "'train'"), SquaredError(), trial, block_rows=1200
    )

    weights, moments = initial_weights(trial), {}
    examples = Examples(
        np.zeros(1200, int), np.arange(1201), (keys / 1200).astype(np.float32)[:, None]
    )
    for epoch in range(3):
        rng = np.random.default_rng([1, epoch + 1, 0])
        train_minibatches(
            trial,
            SquaredError(),
            weights,
            examples,
            keys / 600,
            rng,
            moments,
            epoch * math.ceil(1200 / 64),
        )
    assert all(
        result.kept.weights[name] == pytest.approx(values, abs=1e-5)
        for name, values in weights.items()
    )


def test_nan_is_never_an_improvement():
    result = FitResult(Trial("test", NETWORK, epochs=9, patience=2), None)
    for score, best_epoch, finished in [
        (math.nan, 1, False),
        (3, 2, False),
        (math.nan, 2, False),
        (3, 2, True),
    ]:
        result.close_epoch({"val_rmse": score}, SquaredError())
        assert (result.best_epoch, result.finished) == (best_epoch, finished)


def test_failed_task_is_retried_without_double_counting(spark):
    def process_block(block, shared, tables):
        if block["number"] == 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return {"n": block["n"]}, {}

    with blocks.packed(
        spark.range(40), 3, ["id"], lambda rows: {"n": len(rows)}
    ) as dataset:
        dataset.frame.unpersist(blocking=True)
        assert dataset.sweep(process_block, None) == ({"n": 40}, {})


def test_early_stopping_resets_patience_only_on_strict_improvement_and_keeps_best_weights(
    spark,
):
    @dataclass(frozen=True)
    class StubObjective(SquaredError):
        verdicts: list

        def badness(self, metrics):
            return self.verdicts.pop(0)

    (early_stopped_fit,) = fit(
        make_examples_df(spark),
        StubObjective([5, 4, 4, 6, 3]),
        Trial("test", NETWORK, epochs=9, patience=2),
    )
    assert (early_stopped_fit.best_epoch, len(early_stopped_fit.history)) == (2, 4)

    (two_epoch_fit,) = fit(
        make_examples_df(spark).repartition(5),
        StubObjective([5, 4]),
        Trial("test", NETWORK, epochs=2, patience=2),
    )
    assert all(
        np.array_equal(values, two_epoch_fit.kept.weights[name])
        for name, values in early_stopped_fit.kept.weights.items()
    )


def test_runs_one_task_per_trial_and_block(spark, tmp_path):
    @dataclass(frozen=True)
    class TaskRecordingObjective(SquaredError):
        def loss(self, outputs, labels):
            (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
            return SquaredError.loss(self, outputs, labels)

    fit(
        make_examples_df(spark),
        TaskRecordingObjective(),
        *[Trial(name, NETWORK, 1, 1) for name in "abc"],
    )
    assert len(list(tmp_path.iterdir())) == 3 * 2


def test_concurrent_trials_are_independent(spark):
    slow_trial = Trial("slow", NETWORK, 2, 5)
    fast_trial = Trial("fast", NETWORK, 4, 5, learning_rate=0.03)
    concurrent_fits, (standalone_fit,) = fit(
        make_examples_df(spark), SquaredError(), slow_trial, fast_trial
    ), fit(make_examples_df(spark), SquaredError(), fast_trial)
    assert (
        concurrent_fits[1].history == standalone_fit.history
        and len(concurrent_fits[0].history) == 2
    )
    assert standalone_fit.best["val_rmse"] < standalone_fit.history[0]["val_rmse"] / 2


def test_keeps_last_epoch_without_validation_rows(spark):
    (result,) = fit(
        make_examples_df(spark, "'train'"),
        SquaredError(),
        Trial("test", NETWORK, epochs=3, patience=1),
    )
    assert result.best_epoch == 3


def test_train_rows_are_required(spark):
    with pytest.raises(NoTrainingDataError):
        fit(
            make_examples_df(spark, "'val'"),
            SquaredError(),
            Trial("test", NETWORK, 1, 1),
        )


def test_repeated_sweeps_execute_no_sql_queries(spark):
    def process_block(block, shared, tables):
        return {
            "queries": [TaskContext.get().getLocalProperty("spark.sql.execution.id")]
        }, {}

    with blocks.packed_in_rounds(
        spark.range(200), 2, 3, ["id"], lambda rows: {}
    ) as rounds:
        assert [dataset.sweep(process_block, None)[0] for dataset in rounds * 2] == [
            {"queries": [None] * 3}
        ] * 4


def test_sweep_receives_only_referenced_rows_of_large_table(spark, monkeypatch):
    def build_block(rows):
        return {"row_ids": rows["id"].to_numpy() * 1000}

    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    table = HeldTable(np.arange(100_000), np.arange(100_000.0)[:, None])
    with blocks.packed(spark.range(50), 3, ["id"], build_block) as dataset:
        _, table_updates = dataset.sweep(
            lambda block, shared, tables: ({}, tables), None, {"table": table}
        )
    assert (
        list(table_updates["table"].row_ids)
        == list(table_updates["table"].vectors[:, 0])
        == list(range(0, 50_000, 1000))
    )


def test_later_epochs_do_not_mutate_earlier_embeddings(spark):
    trial = Trial(
        "test", DenseNetwork((4,), embedding_size=2, feature_means=(0.5,)), 2, 2
    )
    initial_embedding = HeldTable(
        np.arange(40_000), np.pad(np.full((40_000, 2), 0.1), ((0, 0), (0, 4)))
    )
    snapshots = [(initial_embedding.vectors, initial_embedding.vectors.copy())]

    def record_snapshot(result):
        snapshots.append(
            (result.latest.embedding.vectors, result.latest.embedding.vectors.copy())
        )

    examples_df = make_examples_df(spark).selectExpr(
        "key", "split", "label", "array(key * 30) AS ids", "features"
    )
    with trainer_for(examples_df, SquaredError(), seed=1, block_rows=160) as trainer:
        trainer.train(
            [FitResult(trial, State(initial_weights(trial), initial_embedding))],
            record_snapshot,
        )
    assert len(trainer.rounds) == 2 and all(np.array_equal(*pair) for pair in snapshots)
    assert len({vectors.tobytes() for vectors, _ in snapshots}) == 3


@pytest.mark.parametrize(("count", "n_tasks", "n_busy"), [(25, 12, 9), (23, 4, 4)])
def test_costly_sweeps_use_more_tasks_with_bitwise_identical_results(
    spark, count, n_tasks, n_busy
):
    def process_block(block, shared, tables):
        return {
            "noise": np.random.default_rng(block["number"]).random(99, np.float32)
        }, {}

    def sum_noise(dataset):
        return dataset.sweep(process_block, None)[0]["noise"].tobytes()

    # With this few rows, some blocks are empty.
    pack_args = spark.range(50), count, ["id"], lambda rows: {}
    with blocks.packed(*pack_args, 1) as serial, blocks.packed(
        *pack_args, n_tasks, costly=True
    ) as parallel:
        assert (
            parallel.n_tasks
            == n_busy
            > math.ceil(count / blocks.compute_blocks_per_task(count, n_tasks))
        )
        assert (
            sum_noise(serial)
            == sum_noise(parallel)
            == sum_noise(parallel.summed_on_executors())
        )


def test_fit_pickles_objective_once_per_phase_regardless_of_epoch_count(spark):
    pickle_calls = []

    class PickleCountingObjective(SquaredError):
        def __reduce__(self):
            pickle_calls.append(self)
            return SquaredError, ()

    (result,) = fit(
        make_examples_df(spark), PickleCountingObjective(), Trial("test", NETWORK, 3, 3)
    )
    assert len(result.history) == 3 and len(pickle_calls) == len(
        ["training", "validation"]
    )


def test_only_large_parameters_are_broadcast(spark, monkeypatch):
    broadcast_sizes = []

    def spy_broadcast(spark, value, *args):
        broadcast_sizes.append(len(value[0]))
        return sizing.broadcast_small(spark, value, *args)

    monkeypatch.setattr(blocks, "broadcast_small", spy_broadcast)
    with blocks.packed(spark.range(40), 2, ["id"], lambda rows: {}) as dataset:
        for size in (10, 100_000):
            sums, _ = dataset.sweep(
                lambda block, shared, tables: ({"n": shared.sum()}, {}), np.ones(size)
            )
            assert sums == {"n": 2 * size}
    assert broadcast_sizes == [100_000]

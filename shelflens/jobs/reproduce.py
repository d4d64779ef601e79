"""Recompute test metrics from published datasets and models for comparison with the logged metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflens.jobs.publish import Dataset
from shelflens.models import Model
from shelflens.models.mark_linear import TableBackedLinearModel
from shelflens.models.rating_networks import TabledRatingModel
from shelflens.operators.evaluation import (
    classification_summary,
    compute_regression_errors,
)
from shelflens.operators.experiments import get_final_test_runs
from shelflens.sources import schemas
from shelflens.sources.run_store import Run, RunStore
from shelflens.sources.tables import overwrite_table, read_parquet

WEIGHTS_RUN = "weights"


def publish_weights(
    store: RunStore, experiment: str, task: str, weights: DataFrame
) -> str:
    """Write one model's rows of a weights table, including its encoding or vocabulary, and return the run id."""
    run = Run(experiment, task, WEIGHTS_RUN)
    overwrite_table(weights, store.artifact(run.run_id, "weights"))
    store.record(run)
    return run.run_id


def restore_weights(store: RunStore, experiment: str) -> DataFrame:
    path = store.artifact(store.newest(experiment, WEIGHTS_RUN), "weights")
    return read_parquet(store.spark, path, schemas.TABLES["model_weights"])


def recompute_rmse(
    store: RunStore, experiment: str, model: Model | None = None
) -> DataFrame:
    """Compute a rating model's RMSE on the published test split.

    ``model`` must accept clean products as input. By default it is loaded from the published weights.
    """
    model = model or TabledRatingModel.load(restore_weights(store, experiment))
    errors = compute_regression_errors(
        model.predict(Dataset.newest(store, experiment).splits.filter("split = 'test'"))
    )
    return errors.selectExpr(
        "'rating' AS task", "'rmse' AS metric", "n AS n_test", "rmse AS recomputed"
    )


def recompute_macro_f1(
    store: RunStore, experiment: str, model: Model | None = None
) -> DataFrame:
    """Compute a mark classifier's macro-F1 on the published test split, using the published weights by default."""
    model = model or TableBackedLinearModel.load(restore_weights(store, experiment))
    test_df = Dataset.newest(store, experiment).splits.filter("split = 'test'")
    scores = classification_summary(
        model.predict(test_df.select("review_id", "mark", "text_norm"))
    )
    return scores.selectExpr(
        "'mark' AS task",
        "'macro_f1' AS metric",
        "n AS n_test",
        "macro_f1 AS recomputed",
    )


def join_logged_metrics(
    recomputed: DataFrame, runs: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Add the ``logged`` metric value from each task's latest final test run."""
    logged = get_final_test_runs(runs, metrics, "task").selectExpr(
        "task",
        "run_id",
        "if(task = 'rating', test_rmse, test_macro_f1_tfidf) AS logged",
    )
    return recomputed.join(logged, "task", "left")

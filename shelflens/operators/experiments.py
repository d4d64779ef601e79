"""Experiment log queries: latest runs, rankings, test results and training histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    lit,
    row_number,
    struct,
    substring_index,
    when,
)

from shelflens.domain import DATASET_RUN, FINAL_TEST_RUN
from shelflens.operators.joins import join_lookup
from shelflens.operators.ranking import with_row_number, with_running_aggregates
from shelflens.workspace import materialize

OVERVIEW_METRICS = (
    "train_loss",
    "val_rmse",
    "val_mae",
    "val_macro_f1",
    "train_macro_f1",
    "best_val_rmse",
    "best_val_mae",
    "best_val_macro_f1",
)

# Models evaluated in a final test run: (task, model, is neural network, score metric, MAE metric).
TESTED_MODELS = (
    ("rating", "mean", False, "test_rmse_mean", "test_mae_mean"),
    ("rating", "boosted", False, "test_rmse_baseline", "test_mae_baseline"),
    ("rating", "mlp", True, "test_rmse", "test_mae"),
    ("mark", "tfidf", False, "test_macro_f1_tfidf", None),
    ("mark", "cnn", True, "test_macro_f1_cnn", None),
    ("mark", "bilstm", True, "test_macro_f1_bilstm", None),
    ("mark", "bert", True, "test_macro_f1_bert", None),
)

# Maps each epoch history column to its source field in the trainer log.
TRAINER_FIELDS = {
    "train_loss": "loss",
    "val_loss": "eval_val_loss",
    "val_macro_f1": "eval_val_macro_f1",
    "train_macro_f1": "eval_train_macro_f1",
}


def _as_loss(score_expr: str) -> Column:
    """Convert a score so that lower is better: keep the error for rating runs, negate the F1 for mark runs."""
    return expr(f"if(task = 'rating', {score_expr}, -{score_expr})")


def get_latest_metrics(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per run with each named metric's latest value, by step, time, then value. NaN becomes null."""
    grouped = metrics.filter(col("metric").isin(*names)).groupBy("run_id", "metric")
    latest = grouped.agg(
        expr(
            "nanvl(max(struct(step, logged_at, metric_value)).metric_value, NULL) AS value"
        )
    )
    return latest.groupBy("run_id").agg(
        *[expr(f"max(if(metric = '{name}', value, NULL)) AS {name}") for name in names]
    )


def run_overview(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one wide row per run with its learning rate, logged point count and latest metric values."""
    point_counts = metrics.groupBy("run_id").agg(
        count_distinct("metric", "step").alias("n_points")
    )
    return (
        runs.join(point_counts, "run_id", "left")
        .join(get_latest_metrics(metrics, OVERVIEW_METRICS), "run_id", "left")
        .selectExpr(
            "run_id",
            "experiment",
            "run_name",
            "get(filter(params, param -> param.name = 'lr'), 0).setting AS lr",
            "zeroifnull(n_points) AS n_points",
            *OVERVIEW_METRICS,
        )
    )


def get_latest_runs(
    runs: DataFrame, group_cols: Sequence[str] = ("experiment", "run_name")
) -> DataFrame:
    """Return each group's latest run and its run count, ``n_runs``. Ties are broken by the smallest run id."""
    sort_key = "struct(TIMESTAMP_NTZ '1970-01-01' - start_time, run_id)"
    latest_run = expr(
        f"min_by(struct(run_id, experiment, run_name, task, start_time), {sort_key}) AS run"
    )
    return (
        runs.groupBy(*group_cols)
        .agg(latest_run, count("*").alias("n_runs"))
        .select("run.*", "n_runs")
    )


def get_validation_scores(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the latest training runs with their best validation ``score`` and ``mae``, or else the last logged."""
    training_runs = runs.filter(
        ~col("run_name").isin(DATASET_RUN, FINAL_TEST_RUN) | col("run_name").isNull()
    )
    metric_names = [
        prefix + name
        for name in ("val_rmse", "val_mae", "val_macro_f1")
        for prefix in ("best_", "")
    ]
    scored_runs = get_latest_runs(training_runs).join(
        get_latest_metrics(metrics, metric_names), "run_id", "left"
    )
    return scored_runs.selectExpr(
        "run_id",
        "experiment",
        "task",
        "run_name",
        "start_time",
        "if(task = 'rating', coalesce(best_val_rmse, val_rmse), coalesce(best_val_macro_f1, val_macro_f1)) AS score",
        "if(task = 'rating', coalesce(best_val_mae, val_mae), NULL) AS mae",
    )


def leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank the latest training runs within each experiment and task. Runs without a score rank last."""
    order_by = [_as_loss("score").asc_nulls_last(), "run_id"]
    ranked = with_row_number(
        get_validation_scores(runs, metrics),
        "place",
        order_by,
        within=["experiment", "task"],
    )
    return ranked.selectExpr(
        "run_id",
        "experiment",
        "task",
        "run_name",
        "bround(score, 4) AS score",
        "bround(mae, 4) AS mae",
        "int(place)",
    )


def best_per_family(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the best run per family (the run name up to its first underscore). Ties go to the earliest run."""
    candidates = (
        get_validation_scores(runs, metrics)
        .filter("run_name IS NOT NULL AND score IS NOT NULL")
        .withColumn("family", substring_index("run_name", "_", 1))
        .withColumn(
            "run",
            struct(_as_loss("score"), "start_time", "run_id", "run_name", "score"),
        )
    )
    by_family = candidates.groupBy(
        struct("experiment", "task").alias("contest"), "family"
    )
    family_best = materialize(
        by_family.agg(F.min("run").alias("run"), count("*").alias("n_candidates"))
    )
    overall_best = family_best.groupBy("contest").agg(
        F.min("run")["run_id"].alias("best_id")
    )
    return join_lookup(family_best, overall_best, "contest").selectExpr(
        "contest.*",
        "family",
        "run.run_id",
        "run.run_name",
        "run.score",
        "n_candidates",
        "run.run_id = best_id AS best_overall",
    )


def get_final_test_runs(
    runs: DataFrame, metrics: DataFrame, group_col: str
) -> DataFrame:
    """Return the latest final test run per experiment or task, with its test metrics as columns."""
    metric_names = [
        metric for *_, score, mae in TESTED_MODELS for metric in (score, mae) if metric
    ]
    latest_runs = get_latest_runs(
        runs.filter(col("run_name") == FINAL_TEST_RUN), [group_col]
    )
    return latest_runs.join(get_latest_metrics(metrics, metric_names), "run_id", "left")


def results_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank each experiment's models by their score in its latest final test run."""
    model_structs = [
        f"struct('{task}' AS model_task, '{model}' AS model, {is_network} AS is_network,"
        f" {score} AS score, double({mae or 'NULL'}) AS mae)"
        for task, model, is_network, score, mae in TESTED_MODELS
    ]
    results = (
        get_final_test_runs(runs, metrics, "experiment")
        .selectExpr(
            "experiment", "task", "run_id", f"inline(array({', '.join(model_structs)}))"
        )
        .filter("task = model_task AND score IS NOT NULL")
    )
    window = Window.partitionBy("experiment").orderBy(_as_loss("score"), "model")
    ranked = results.withColumns(
        {"place": row_number().over(window), "winner": first("model").over(window)}
    )
    return ranked.withColumns(
        {"score": bround("score", 4), "mae": bround("mae", 4)}
    ).drop("model_task")


def replay_early_stopping(
    runs: DataFrame,
    metrics: DataFrame,
    rating_patience: int = 10,
    mark_patience: int = 3,
) -> DataFrame:
    """Simulate early stopping and return each run's best epoch, stop epoch and number of epochs trained after it.

    Only a strict improvement over all previous epochs resets patience. NaN never counts as an improvement.
    """
    monitored_metrics = metrics.filter(
        "step >= 1 AND metric IN ('val_rmse', 'val_macro_f1')"
    )
    latest_per_step = monitored_metrics.groupBy("run_id", "metric", "step").agg(
        expr("max(struct(logged_at, metric_value)).metric_value AS value")
    )
    epochs = (
        latest_per_step.join(runs.select("run_id", "task"), "run_id")
        .filter("metric = if(task = 'rating', 'val_rmse', 'val_macro_f1')")
        .select(
            "run_id",
            "task",
            "step",
            "value",
            _as_loss("nanvl(value, NULL)").alias("loss"),
        )
    )

    def with_prior_aggregates(
        df: DataFrame, **aggregations: tuple[str, Column]
    ) -> DataFrame:
        return with_running_aggregates(
            materialize(df), aggregations, ["step"], ["run_id"], expr("step div 65536")
        )

    is_improvement = expr("loss < lowest OR (lowest IS NULL AND loss IS NOT NULL)")
    numbered = with_prior_aggregates(
        epochs, n_earlier=("sum", lit(1)), lowest=("min", col("loss"))
    )
    flagged = numbered.withColumn(
        "gain", when(is_improvement, struct("n_earlier", "step", "value"))
    )
    running_best = with_prior_aggregates(
        flagged, earlier_gain=("max", col("gain"))
    ).selectExpr(
        "run_id",
        "struct(n_earlier, step, coalesce(gain, earlier_gain) AS best) AS epoch",
        f"if(task = 'rating', {rating_patience}, {mark_patience}) AS patience",
    )
    should_stop = expr(
        "epoch.n_earlier - coalesce(epoch.best.n_earlier, -1) >= patience"
    )
    stop_candidates = running_best.groupBy("run_id").agg(
        F.min(when(should_stop, col("epoch"))).alias("exhausted"),
        F.max("epoch").alias("last"),
    )
    return stop_candidates.withColumn("stop", coalesce("exhausted", "last")).selectExpr(
        "run_id",
        "stop.best.step AS best_epoch",
        "stop.best.value AS best_value",
        "stop.step AS stop_epoch",
        "exhausted IS NOT NULL AS stopped",
        "int(last.n_earlier - stop.n_earlier) AS n_wasted",
    )


def build_epoch_history(trainer_log: DataFrame) -> DataFrame:
    """Merge sparse trainer log records into one row per run and rounded epoch, keeping the latest non-null values."""
    records = trainer_log.filter("abs(epoch) < double('infinity')").withColumn(
        "epoch", expr("int(rint(epoch))")
    )
    latest_values = [
        expr(f"max_by({field}, record_no) FILTER (WHERE {field} IS NOT NULL) AS {name}")
        for name, field in TRAINER_FIELDS.items()
    ]
    epochs = records.groupBy("run_id", "epoch").agg(*latest_values)
    scored_epochs = epochs.filter(
        "val_macro_f1 IS NOT NULL AND NOT isnan(val_macro_f1)"
    )
    best_epochs = scored_epochs.groupBy("run_id").agg(
        expr("min(struct(-val_macro_f1, epoch)).epoch AS best_epoch")
    )
    history = join_lookup(epochs, best_epochs, "run_id", "left")
    return history.withColumn("is_best", expr("epoch <=> best_epoch")).drop(
        "best_epoch"
    )

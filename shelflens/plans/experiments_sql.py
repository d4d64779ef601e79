"""DuckDB reference queries for ``plans.experiments``."""

from shelflens.operators.experiments import OVERVIEW_METRICS
from shelflens.plans.inputs_sql import (
    CLEAN_REVIEWS_CTE,
    PRODUCTS_CTE,
    SCORED_PRODUCTS_CTE,
    SCORED_REVIEWS_CTE,
    TERM_COUNTS_CTE,
)


def _nan_to_null(column: str) -> str:
    """Build a SQL expression that replaces NaN with NULL.

    Values are compared as text because DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


_LAST_METRIC_VALUES_CTE = f"""
last_values AS (
    SELECT run_id AS owner, metric, {_nan_to_null("metric_value")} AS value FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)"""

_LATEST_RUNS_CTE = """
latest AS (
    SELECT run_id, experiment, run_name, task, start_time, count(*) OVER (PARTITION BY experiment, run_name) AS n_runs
    FROM runs QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY start_time DESC, run_id) = 1)"""


def _build_last_metric_sql(metric_sql: str) -> str:
    return f"(SELECT value FROM last_values WHERE owner = run_id AND metric = {metric_sql})"


def _build_best_or_last_metric_sql(metric: str) -> str:
    return f"coalesce({_build_last_metric_sql(repr('best_' + metric))}, {_build_last_metric_sql(repr(metric))})"


_CURRENT_RUNS_CTE = f"""{_LAST_METRIC_VALUES_CTE}, {_LATEST_RUNS_CTE},
current_runs AS (
    SELECT *, if(task = 'rating', score, -score) AS loss
    FROM (SELECT *, if(task = 'rating', {_build_best_or_last_metric_sql("val_rmse")}, {_build_best_or_last_metric_sql("val_macro_f1")}) AS score,
                 if(task = 'rating', {_build_best_or_last_metric_sql("val_mae")}, NULL) AS mae
          FROM latest WHERE coalesce(run_name, '') NOT IN ('final_test', 'dataset')))"""

RUN_OVERVIEW = f"""
WITH {_LAST_METRIC_VALUES_CTE}
SELECT run_id, experiment, run_name, [param.setting FOR param IN params IF param.name = 'lr'][1] AS lr,
       (SELECT count(DISTINCT (metric, step)) FROM run_metrics WHERE run_metrics.run_id = runs.run_id) AS n_points,
       {", ".join(f"{_build_last_metric_sql(repr(metric))} AS {metric}" for metric in OVERVIEW_METRICS)}
FROM runs"""

LATEST_RUNS = f"WITH {_LATEST_RUNS_CTE} SELECT * FROM latest"

LEADERBOARD = f"""
WITH {_CURRENT_RUNS_CTE}
SELECT run_id, experiment, task, run_name, round_even(score, 4) AS score, round_even(mae, 4) AS mae,
       row_number() OVER (PARTITION BY experiment, task ORDER BY loss NULLS LAST, run_id)::INT AS place
FROM current_runs"""

BEST_PER_FAMILY = f"""
WITH {_CURRENT_RUNS_CTE}
SELECT experiment, task, split_part(run_name, '_', 1) AS family, run_id, run_name, score,
       count(*) OVER (PARTITION BY experiment, task, family) AS n_candidates,
       row_number() OVER (PARTITION BY experiment, task ORDER BY loss, start_time, run_id) = 1 AS best_overall
FROM current_runs WHERE run_name IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment, task, family ORDER BY loss, start_time, run_id) = 1"""

TEST_RESULTS = f"""
WITH {_LAST_METRIC_VALUES_CTE}, {_LATEST_RUNS_CTE},
models(task, model, is_network, score_metric, mae_metric) AS (VALUES
    ('rating', 'mean', false, 'test_rmse_mean', 'test_mae_mean'),
    ('rating', 'boosted', false, 'test_rmse_baseline', 'test_mae_baseline'),
    ('rating', 'mlp', true, 'test_rmse', 'test_mae'),
    ('mark', 'tfidf', false, 'test_macro_f1_tfidf', NULL),
    ('mark', 'cnn', true, 'test_macro_f1_cnn', NULL),
    ('mark', 'bilstm', true, 'test_macro_f1_bilstm', NULL),
    ('mark', 'bert', true, 'test_macro_f1_bert', NULL)),
results AS (
    SELECT *, {_build_last_metric_sql("score_metric")} AS exact_score, {_build_last_metric_sql("mae_metric")} AS exact_mae
    FROM latest JOIN models USING (task) WHERE run_name = 'final_test')
SELECT experiment, task, run_id, model, is_network, round_even(exact_score, 4) AS score,
       round_even(exact_mae, 4) AS mae,
       row_number() OVER ranking::INT AS place, first_value(model) OVER ranking AS winner
FROM results WHERE exact_score IS NOT NULL
WINDOW ranking AS (PARTITION BY experiment ORDER BY if(task = 'rating', exact_score, -exact_score), model)"""

EARLY_STOPPING_POINTS = f"""
WITH steps AS (
    SELECT run_id, step, metric_value, if(task = 'rating', 10, 3) AS patience,
           if(task = 'rating', 1, -1) * {_nan_to_null("metric_value")} AS loss
    FROM run_metrics JOIN runs USING (run_id)
    WHERE step >= 1 AND metric = if(task = 'rating', 'val_rmse', 'val_macro_f1')
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC) = 1),
compared AS (
    SELECT *, coalesce(loss < min(loss) OVER earlier, loss IS NOT NULL) AS improves FROM steps
    WINDOW earlier AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
tired AS (
    SELECT *, count(*) FILTER (NOT improves) OVER recent = patience AS gives_up FROM compared
    WINDOW recent AS (PARTITION BY run_id ORDER BY step ROWS patience - 1 PRECEDING)),
ends AS (
    SELECT run_id, coalesce(min(step) FILTER (gives_up), max(step)) AS stop_epoch, bool_or(gives_up) AS stopped
    FROM tired GROUP BY run_id)
SELECT run_id, max(step) FILTER (improves AND step <= stop_epoch) AS best_epoch,
       arg_max(metric_value, step) FILTER (improves AND step <= stop_epoch) AS best_value, stop_epoch, stopped,
       count(*) FILTER (step > stop_epoch)::INT AS n_wasted
FROM compared JOIN ends USING (run_id) GROUP BY run_id, stop_epoch, stopped"""

EPOCH_HISTORY = f"""
WITH epochs AS (
    SELECT run_id, round_even(epoch, 0)::INT AS epoch, arg_max(loss, record_no) AS train_loss,
           arg_max(eval_val_loss, record_no) AS val_loss, arg_max(eval_val_macro_f1, record_no) AS val_macro_f1,
           arg_max(eval_train_macro_f1, record_no) AS train_macro_f1
    FROM trainer_log WHERE isfinite(epoch) GROUP BY ALL)
SELECT *, {_nan_to_null("val_macro_f1")} IS NOT NULL AND row_number() OVER (
    PARTITION BY run_id ORDER BY {_nan_to_null("val_macro_f1")} DESC NULLS LAST, epoch) = 1 AS is_best
FROM epochs"""

RECOMPUTED_METRICS = f"""
WITH {PRODUCTS_CTE}, {SCORED_PRODUCTS_CTE}, {CLEAN_REVIEWS_CTE}, {TERM_COUNTS_CTE}, {SCORED_REVIEWS_CTE}, {_LAST_METRIC_VALUES_CTE},
recomputed_metrics AS (
    SELECT 'rating' AS task, 'rmse' AS metric, count(*) AS n_test, sqrt(avg(pow(pred_rating - rating, 2))) AS recomputed
    FROM scored WHERE split = 'test'
    UNION ALL SELECT 'mark', 'macro_f1', coalesce(sum(support), 0)::BIGINT, avg(f1) FROM class_scores),
final_tests AS (
    SELECT task, run_id, {_build_last_metric_sql("if(task = 'rating', 'test_rmse', 'test_macro_f1_tfidf')")} AS logged
    FROM runs WHERE run_name = 'final_test'
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY start_time DESC, run_id) = 1)
SELECT * FROM recomputed_metrics LEFT JOIN final_tests USING (task)"""

"""Evaluation metrics for any DataFrame of labels and predictions.

Classification metrics first aggregate the input to confusion matrix counts, at most 25 rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, try_divide

from shelflens.domain import MARKS
from shelflens.sizing import create_local_df


def compute_regression_errors(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` of ``pred_rating`` against ``rating``."""
    return predictions.groupBy(*group_cols).agg(
        expr("count(*) AS n"),
        expr("sqrt(avg(pow(pred_rating - rating, 2))) AS rmse"),
        expr("avg(abs(pred_rating - rating)) AS mae"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return all 25 (``mark``, ``pred_mark``) pairs, each with its count and its share of the true class."""
    zero_rows = [(*pair, 0) for pair in product(MARKS, MARKS)]
    zero_counts = create_local_df(
        predictions.sparkSession, zero_rows, "mark INT, pred_mark INT, n BIGINT"
    )
    pairs = predictions.selectExpr("mark", "pred_mark", "1L AS n").union(zero_counts)
    counts = pairs.groupBy("mark", "pred_mark").agg(F.sum("n").alias("n"))
    return counts.withColumn(
        "share", try_divide("n", F.sum("n").over(Window.partitionBy("mark")))
    )


def compute_class_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 for each true or predicted ``label``. Undefined metrics are 0."""
    confusion_counts = predictions.groupBy(*group_cols, "mark", "pred_mark").count()
    with_labels = confusion_counts.withColumn(
        "label", expr("explode(array_distinct(array(mark, pred_mark)))")
    )
    class_counts = with_labels.groupBy(*group_cols, "label").agg(
        expr("sum(if(mark = pred_mark, count, 0)) AS correct"),
        expr("sum(if(label = pred_mark, count, 0)) AS predicted"),
        expr("sum(if(label = mark, count, 0)) AS support"),
    )
    return class_counts.selectExpr(
        "*",
        "zeroifnull(try_divide(correct, predicted)) AS precision",
        "zeroifnull(try_divide(correct, support)) AS recall",
        "2 * correct / (predicted + support) AS f1",
    )


def classification_summary(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``macro_f1``. Unlike MLlib's F1, the macro average is not weighted by support."""
    # Sum in sorted order so that models with equal per-class scores tie exactly.
    f1_sum = "aggregate(sort_array(collect_list(f1)), 0D, (total, f1) -> total + f1)"
    return (
        compute_class_metrics(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            expr("zeroifnull(sum(support)) AS n"),
            expr("sum(correct) / sum(support) AS accuracy"),
            expr(f"try_divide({f1_sum}, count(*)) AS macro_f1"),
        )
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics per class, plus 'macro', 'weighted' and 'accuracy' summary rows."""
    # Every row of the report is a weighted mean over classes. Accuracy is recall weighted by support.
    contributions = compute_class_metrics(predictions).selectExpr(
        """stack(4,
            string(label), 1L,      precision, recall, f1,
            'macro',       1L,      precision, recall, f1,
            'weighted',    support, precision, recall, f1,
            'accuracy',    support, recall,    recall, recall) AS (label, weight, precision, recall, f1)""",
        "support",
    )
    weighted_means = [
        expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in ("precision", "recall", "f1")
    ]
    return contributions.groupBy("label").agg(
        *weighted_means, F.sum("support").alias("support")
    )


def rank_models(metrics: DataFrame, order_by: Column) -> DataFrame:
    """Add each ``model``'s rank within its ``split`` as ``place``. Ties are broken by model name."""
    return metrics.withColumn(
        "place",
        row_number().over(Window.partitionBy("split").orderBy(order_by, "model")),
    )


def compare_classifiers(predictions: DataFrame) -> DataFrame:
    """Rank models by macro-F1 on each split, and flag the best on the validation split as ``selected``."""
    ranked_models = rank_models(
        classification_summary(predictions, ["model", "split"]), desc("macro_f1")
    )
    return ranked_models.withColumn(
        "selected",
        expr("bool_or(split = 'val' AND place = 1) OVER (PARTITION BY model)"),
    )

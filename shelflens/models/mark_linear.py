"""Linear mark classifiers over TF-IDF features.

As with all mark models, ``predict`` takes reviews with a ``text_norm`` column and adds ``pred_mark``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    get,
    lit,
    size,
    unwrap_udt,
)

from shelflens.domain import VOCABULARY_SIZE, NoTrainingDataError
from shelflens.functions.columns import evaluate_once
from shelflens.models.logistic import fit_logistic, build_logistic_model
from shelflens.models.storage import fetch_tensors, get_single_entry, filter_tensor_rows
from shelflens.models.tables import to_matrix
from shelflens.operators.terms import (
    fetch_vocabulary,
    build_tfidf_vectorizer,
    build_tfidf_vocabulary,
    with_terms,
)
from shelflens.workspace import materialize


def count_by_mark(reviews: DataFrame) -> dict[int, int]:
    return dict(sorted(reviews.groupBy("mark").count().collect()))


@dataclass(frozen=True)
class TfidfClassifier:
    """TF-IDF vectorizer and logistic regression combined in one MLlib pipeline."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        max_terms: int = VOCABULARY_SIZE,
        min_docs: int = 3,
        penalty: float = 1.0,
        max_iterations: int = 1000,
    ) -> TfidfClassifier:
        """Minimise the class-weighted sum of log losses plus ``penalty`` times half the sum of squared weights."""
        class_counts = count_by_mark(train)
        if not class_counts:
            raise NoTrainingDataError("There are no train reviews.")
        n_rows = sum(class_counts.values())
        vocabulary = fetch_vocabulary(
            build_tfidf_vocabulary(train, max_terms, min_docs)
        )
        vectorizer = build_tfidf_vectorizer(train.sparkSession, vocabulary)
        count_vectorizer, *weighting_stages = vectorizer.stages

        label = (array_position(lit(list(class_counts)), col("mark")) - 1).cast("int")
        weight = col("n_reviews") * get(
            lit([n_rows / (len(class_counts) * n) for n in class_counts.values()]),
            label,
        )
        features_df = PipelineModel(weighting_stages).transform(
            deduplicate_examples(count_vectorizer.transform(with_terms(train)))
        )
        examples_df = materialize(
            features_df.select(label.alias("label"), weight.alias("weight"), "features")
        )
        lr_model = fit_logistic(
            examples_df,
            len(count_vectorizer.vocabulary),
            len(class_counts),
            penalty,
            max_iterations,
        )
        lr_model.setProbabilityCol("probabilities")
        index_to_mark = IndexToString(
            inputCol="prediction",
            outputCol="pred_mark",
            labels=[str(mark) for mark in class_counts],
        )
        return cls(PipelineModel([*vectorizer.stages, lr_model, index_to_mark]))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``pred_mark`` and its ``probability`` to each review."""
        return self.explain(reviews).drop("n_known_terms")

    def explain(self, reviews: DataFrame) -> DataFrame:
        """Like ``predict``, but also add ``n_known_terms``, the number of distinct in-vocabulary terms per review."""
        n_known_terms = size(unwrap_udt("counts")["indices"]).alias("n_known_terms")
        probability = array_max(vector_to_array("probabilities")).alias("probability")
        scored_df = self.pipeline.transform(with_terms(reviews))
        return scored_df.select(
            *reviews.columns, col("pred_mark").cast("int"), probability, n_known_terms
        )

    def save(self, path: str) -> None:
        self.pipeline.write().save(path)

    @classmethod
    def load(cls, path: str) -> TfidfClassifier:
        return cls(PipelineModel.load(path))


def deduplicate_examples(reviews: DataFrame) -> DataFrame:
    """Return one row per distinct (mark, counts), with the number of occurrences in ``n_reviews``.

    Short reviews are often duplicates, increasingly so as the table grows. One weighted row gives the same loss.
    """
    return reviews.groupBy("mark", "counts").agg(count("*").alias("n_reviews"))


@dataclass(frozen=True)
class TableBackedLinearModel:
    """A TF-IDF classifier loaded from a weights table. Scoring is a projection, with no join or shuffle."""

    terms: pa.Table
    bias: Sequence[float]

    @classmethod
    def load(
        cls, weights_table: DataFrame, model: str = "mark_linear"
    ) -> TableBackedLinearModel:
        terms_df = filter_tensor_rows(weights_table, model, "term").selectExpr(
            "entry AS term", "vals[0] AS idf", "vals"
        )
        return cls(
            fetch_vocabulary(terms_df),
            get_single_entry(fetch_tensors(weights_table, model, "bias")["bias"]),
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``pred_mark`` and ``top_score`` to each review, and drop ``text_norm``."""
        passthrough_cols = [name for name in reviews.columns if name != "text_norm"]
        coefficients = to_matrix(self.terms["vals"], 1 + len(self.bias))[:, 1:]
        features_df = build_tfidf_vectorizer(
            reviews.sparkSession, self.terms
        ).transform(with_terms(reviews))
        scored_df = build_logistic_model(coefficients, np.array(self.bias)).transform(
            features_df
        )
        return scored_df.select(
            *passthrough_cols,
            evaluate_once(vector_to_array("rawPrediction")).alias("scores"),
        ).selectExpr(
            *passthrough_cols,
            "int(array_position(scores, array_max(scores))) AS pred_mark",
            "array_max(scores) AS top_score",
        )

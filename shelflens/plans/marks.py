"""Queries that predict a review's mark from its text, using saved or newly trained models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflens.domain import MAX_SEQUENCE_SUBWORDS
from shelflens.jobs import finetune, score, train_marks
from shelflens.models.mark_linear import TableBackedLinearModel
from shelflens.models.mark_networks import POOLED_PRESET, SEQUENCE_PRESETS, WordNetwork
from shelflens.models.mark_transformers import Transformer
from shelflens.models.training import select_best_fit
from shelflens.operators import evaluation
from shelflens.plans import feedback, inputs
from shelflens.sizing import create_local_df
from shelflens.sources.tables import read_table
from shelflens.workspace import materialize, run_concurrently, new_scratch_path

_MODEL_LOADERS = {
    "mark_linear": TableBackedLinearModel.load,
    "mark_cnn": WordNetwork.tabled_cnn,
    "mark_bilstm": WordNetwork.tabled_bilstm,
}

_PREDICTIONS_SCHEMA = "review_id BIGINT, split STRING, mark INT, pred_mark INT"
_SEARCH_RESULTS_SCHEMA = """run_no INT, stage STRING, architecture STRING, learning_rate DOUBLE, dropout DOUBLE,
    best_epoch INT, val_macro_f1 DOUBLE, selected BOOLEAN"""


def _score_reviews(
    spark: SparkSession, data_dir: str, model_name: str, condition: str = "true"
) -> DataFrame:
    reviews = (
        inputs.reviews(spark, data_dir)
        .filter(condition)
        .select("review_id", "mark", "text_norm")
    )
    return (
        _MODEL_LOADERS[model_name](read_table(spark, data_dir, "model_weights"))
        .predict(reviews)
        .drop("text_norm")
    )


def _create_experiment(
    spark: SparkSession, data_dir: str
) -> train_marks.MarkExperiment:
    return train_marks.MarkExperiment(
        inputs.create_scratch_project(spark).store, inputs.reviews(spark, data_dir)
    )


def _train_and_predict_sequence_model(
    spark: SparkSession, data_dir: str, preset: str
) -> DataFrame:
    experiment = _create_experiment(spark, data_dir)
    (fit,), networks = experiment.fit_networks([SEQUENCE_PRESETS[preset]])
    predictions = networks[preset].predict(experiment.reviews)
    return predictions.select(
        "review_id",
        "split",
        "mark",
        "pred_mark",
        lit(fit.best_epoch).alias("best_epoch"),
    )


def _extract_transformer_files(
    spark: SparkSession, data_dir: str, model_name: str
) -> str:
    """Export a transformer and its tokenizer from their tables to a new scratch directory and return its path."""
    weights, vocabulary = (
        read_table(spark, data_dir, name)
        for name in ("transformer_weights", "transformer_vocab")
    )
    output_dir = new_scratch_path(spark, "transformer")
    Transformer.from_tables(weights, vocabulary, model_name).save(spark, output_dir)
    return output_dir


def score_marks_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mark of each cleaned review with the saved TF-IDF model."""
    return _score_reviews(spark, data_dir, "mark_linear")


def score_marks_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mark of each cleaned review with the saved CNN."""
    return _score_reviews(spark, data_dir, "mark_cnn")


def score_marks_bilstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mark of each cleaned review with the saved BiLSTM."""
    return _score_reviews(spark, data_dir, "mark_bilstm")


def score_marks_transformer(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tokenizer_file: str | None = None,
    length: int = MAX_SEQUENCE_SUBWORDS,
) -> DataFrame:
    """Predict each cleaned review's mark with the fine-tuned transformer in ``model_dir`` (default: the saved one)."""
    resolved_dir = model_dir or _extract_transformer_files(
        spark, data_dir, "mark_transformer"
    )
    model = Transformer.load(spark, resolved_dir, tokenizer_file).with_length(length)
    return model.predict(
        inputs.reviews(spark, data_dir).select("review_id", "mark", "text_norm")
    ).drop("text_norm")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved TF-IDF model's confusion matrix on the test split."""
    return evaluation.confusion_matrix(
        _score_reviews(spark, data_dir, "mark_linear", "split = 'test'")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved TF-IDF model's per-mark and averaged precision, recall and F1 on the test split."""
    return evaluation.classification_report(
        _score_reviews(spark, data_dir, "mark_linear", "split = 'test'")
    )


def compare_mark_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three saved models on every split and select the best on the validation split."""
    reviews = materialize(
        inputs.reviews(spark, data_dir).select(
            "review_id", "split", "mark", "text_norm"
        )
    )
    weights = read_table(spark, data_dir, "model_weights")
    predictions = [
        load_model(weights)
        .predict(reviews)
        .select(lit(name).alias("model"), "split", "mark", "pred_mark")
        for name, load_model in _MODEL_LOADERS.items()
    ]
    return evaluation.compare_classifiers(reduce(DataFrame.union, predictions))


@inputs.return_empty_if_no_train_rows(f"{_PREDICTIONS_SCHEMA}, probability DOUBLE")
def tfidf_mark_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save a class-weighted logistic regression on TF-IDF features, then score every review."""
    experiment = _create_experiment(spark, data_dir)
    return experiment.fit_tfidf().predict(experiment.reviews).drop("text_norm")


@inputs.return_empty_if_no_train_rows(_PREDICTIONS_SCHEMA)
def word_vector_mark_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save a classifier on mean-pooled word embeddings of the full text, then score every review."""
    experiment = _create_experiment(spark, data_dir)
    _, networks = experiment.fit_networks([POOLED_PRESET], length=None)
    return (
        networks[POOLED_PRESET.architecture]
        .predict(experiment.reviews)
        .drop("text_norm", "top_score")
    )


@inputs.return_empty_if_no_train_rows(f"{_PREDICTIONS_SCHEMA}, best_epoch INT")
def cnn_mark_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save a CNN, then score every review."""
    return _train_and_predict_sequence_model(spark, data_dir, "cnn")


@inputs.return_empty_if_no_train_rows(f"{_PREDICTIONS_SCHEMA}, best_epoch INT")
def bilstm_mark_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save a BiLSTM, then score every review."""
    return _train_and_predict_sequence_model(spark, data_dir, "bilstm")


@inputs.return_empty_if_no_train_rows(
    f"run_no INT, {_PREDICTIONS_SCHEMA}, best_epoch INT, selected BOOLEAN"
)
def finetune_mark_transformer(
    spark: SparkSession,
    data_dir: str,
    base_model: str = "base_encoder",
    settings: Sequence[finetune.Setting] = finetune.SETTINGS,
    batch_size: int = 32,
) -> DataFrame:
    """Fine-tune a pretrained encoder once per setting on a balanced sample, then score every review with each run."""
    encoder = Transformer.load(
        spark, _extract_transformer_files(spark, data_dir, base_model)
    )
    store = inputs.create_scratch_project(spark).store
    reviews = materialize(
        inputs.reviews(spark, data_dir).select(
            "review_id", "split", "mark", "text_norm"
        )
    )
    runs = finetune.finetune_transformer(
        store, reviews, encoder, base_model, settings, batch_size
    )

    def predict(run_no: int, run: finetune.FineTuned) -> DataFrame:
        run_columns = lit(run.fit.best_epoch).alias("best_epoch"), lit(
            run.selected
        ).alias("selected")
        columns = (
            lit(run_no).alias("run_no"),
            "review_id",
            "split",
            "mark",
            "pred_mark",
            *run_columns,
        )
        return run.model.predict(reviews).select(*columns)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(predict, *run) for run in enumerate(runs, start=1)]
        ),
    )


@inputs.return_empty_if_no_train_rows(_SEARCH_RESULTS_SCHEMA)
def mark_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the better sequence model on the validation split, tune its learning rate and dropout, and list all runs."""
    fits, _ = _create_experiment(spark, data_dir).fit_networks(
        list(SEQUENCE_PRESETS.values()), tune=True
    )
    rows = [
        (
            run_no,
            "grid" if fit.trial.variant else "preset",
            fit.trial.architecture,
            fit.trial.learning_rate,
            fit.trial.network.dropout,
            fit.best_epoch,
            fit.best.get("val_macro_f1"),
            fit is select_best_fit(fits),
        )
        for run_no, fit in enumerate(fits, start=1)
    ]
    return create_local_df(spark, rows, _SEARCH_RESULTS_SCHEMA)


@inputs.return_empty_if_no_train_rows(train_marks.RESULTS)
def train_mark_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full mark experiment and return each architecture's validation and test macro-F1."""
    return train_marks.train_mark_models(
        inputs.create_scratch_project(spark).store, inputs.reviews(spark, data_dir)
    )


@inputs.return_empty_if_no_train_rows(
    "line_id BIGINT, nm_id BIGINT, mark INT, n_known_terms INT, pred_mark INT, probability DOUBLE"
)
def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the TF-IDF classifier, then reload it to predict the mark of each valid review in the dump."""
    project = inputs.create_scratch_project(spark)
    train_marks.MarkExperiment(
        project.store, inputs.reviews(spark, data_dir)
    ).fit_tfidf()
    new_reviews = feedback.match_feedback(spark, data_dir).select(
        "line_id", "nm_id", "mark", "text"
    )
    return score.score_reviews(project, new_reviews, project.store).drop("text")


@inputs.return_empty_if_no_train_rows(train_marks.GAINS)
def mark_gain_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF and CNN learning curves: validation scores using 1/16, 1/4 and all of the training split."""
    return train_marks.gain_from_data(
        inputs.create_scratch_project(spark).store, inputs.reviews(spark, data_dir)
    )

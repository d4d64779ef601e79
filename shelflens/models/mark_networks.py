"""Mark classifiers over word ids: presets, training, hyperparameter tuning and inference."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col

from shelflens.domain import MARKS, SEED, MAX_SEQUENCE_WORDS, VOCABULARY_SIZE
from shelflens.models.blocks import BLOCK_ROWS
from shelflens.models.mark_linear import count_by_mark
from shelflens.models.minibatches import Examples, Trial, predict
from shelflens.models.networks.convolutional import ConvolutionalNetwork
from shelflens.models.networks.feedforward import PooledNetwork
from shelflens.models.networks.layers import EMBEDDING, Network, Weights
from shelflens.models.networks.recurrent import RecurrentNetwork
from shelflens.models.objectives import CrossEntropy
from shelflens.models.storage import (
    fetch_tensors,
    parse_layer_weights,
    load_network,
    save_network,
)
from shelflens.models.tables import HeldTable
from shelflens.models.training import (
    FitResult,
    State,
    Trainer,
    embedding_row_width,
    trainer_for,
)
from shelflens.operators.dictionaries import (
    PAD,
    PAD_ID,
    UNKNOWN,
    fetch_vocabulary_tokens,
    word_ids,
    build_word_vocabulary,
)
from shelflens.sizing import broadcast_small

# Default hyperparameters per architecture, and the search grid used to tune the best sequence network.
SEQUENCE_PRESETS = {
    "cnn": Trial("cnn", ConvolutionalNetwork(), epochs=10, patience=3),
    "bilstm": Trial("bilstm", RecurrentNetwork(), epochs=10, patience=3),
}
POOLED_PRESET = Trial(
    "pooled", PooledNetwork(), epochs=20, patience=3, learning_rate=0.003
)
GRID_LEARNING_RATES = (0.0005, 0.002)
GRID_DROPOUTS = (0.3, 0.5)

_EMBEDDING_INIT_STD = 0.02


def to_training_examples(reviews: DataFrame, ids: Column) -> DataFrame:
    empty_features = array().cast("array<double>")
    examples = reviews.withColumns(
        {"label": col("mark") - MARKS[0], "ids": ids, "features": empty_features}
    )
    return examples.selectExpr("review_id AS key", "split", "label", "ids", "features")


def predict_mark(
    spark: SparkSession,
    network: Network,
    weights: Weights,
    ids: Column,
    length: int | None = None,
) -> Column:
    """Return a struct of ``pred_mark`` and ``top_score`` for each list of ``ids``, padded to ``length`` if set."""
    weights_bc = broadcast_small(
        spark,
        weights,
        sum(tensor.nbytes for tensor in weights.values()),
        "network weights",
    )

    @arrow_udf("pred_mark INT, top_score DOUBLE")
    def classify(id_lists: pa.Array) -> pa.Array:
        scores = predict(network, weights_bc.value, Examples.of_texts(id_lists, length))
        fields = pa.array(scores.argmax(axis=1) + MARKS[0], pa.int32()), pa.array(
            scores.max(axis=1), pa.float64()
        )
        return pa.StructArray.from_arrays(fields, ["pred_mark", "top_score"])

    return classify(ids)


@dataclass(frozen=True)
class WordNetwork:
    """A trained network and its vocabulary. ``length`` is the input sequence length; None disables truncation."""

    network: Network
    weights: Weights
    tokens: Sequence[str]
    length: int | None

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add the ``pred_mark`` and ``top_score`` columns. Ties resolve to the lower mark."""
        spark = reviews.sparkSession
        pred = predict_mark(
            spark,
            self.network,
            self.weights,
            word_ids(spark, self.tokens, self.length),
            self.length,
        )
        return reviews.withColumn("_verdict", pred).select(
            *reviews.columns, "_verdict.*"
        )

    def save(self, spark: SparkSession, path: str, **settings: object) -> None:
        save_network(
            spark,
            path,
            self.network,
            self.weights,
            **settings,
            length=self.length,
            tokens=list(self.tokens),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordNetwork:
        network, weights, settings = load_network(spark, path)
        return cls(network, weights, settings["tokens"], settings["length"])

    @classmethod
    def tabled_cnn(
        cls, weights_table: DataFrame, model: str = "mark_cnn"
    ) -> WordNetwork:
        weights, tokens = _load_weights_from_table(
            weights_table, model, "conv3", "conv4", "conv5", "output"
        )
        network = ConvolutionalNetwork(
            weights[EMBEDDING].shape[1], len(weights["conv3.bias"])
        )
        return cls(network, weights, tokens, MAX_SEQUENCE_WORDS)

    @classmethod
    def tabled_bilstm(
        cls, weights_table: DataFrame, model: str = "mark_bilstm"
    ) -> WordNetwork:
        weights, tokens = _load_weights_from_table(
            weights_table, model, "forward", "backward", "output"
        )
        network = RecurrentNetwork(
            weights[EMBEDDING].shape[1], len(weights["forward.bias"]) // 4
        )
        return cls(network, weights, tokens, MAX_SEQUENCE_WORDS)


def _load_weights_from_table(
    weights_table: DataFrame, model: str, *layers: str
) -> tuple[Weights, list[str]]:
    tensors = fetch_tensors(weights_table, model, "embedding", *layers)
    tokens = [PAD, UNKNOWN, *sorted(tensors["embedding"].keys() - {PAD, UNKNOWN})]
    weights = {EMBEDDING: np.array([tensors["embedding"][token] for token in tokens])}
    for layer in layers:
        weights |= parse_layer_weights(layer, tensors[layer])
    return weights, tokens


@dataclass(frozen=True)
class WordTrainer:
    """Trains word-level networks on one set of reviews. Create instances with ``word_trainer``."""

    trainer: Trainer
    tokens: Sequence[str]

    def begin(self, trial: Trial) -> FitResult:
        rng = np.random.default_rng(self.trainer.seed)
        dim = trial.network.embedding_size
        rows = np.zeros((len(self.tokens), embedding_row_width(dim)), np.float32)
        rows[:, :dim] = _EMBEDDING_INIT_STD * rng.standard_normal(
            (len(rows), dim), np.float32
        )
        rows[PAD_ID] = 0
        return FitResult(
            trial,
            State(
                trial.network.initial_weights(rng),
                HeldTable(np.arange(len(rows)), rows),
            ),
        )

    def grid(self, best: Trial) -> list[Trial]:
        """Return a variant of the best preset for each learning rate and dropout combination."""
        return [
            replace(
                best,
                variant=f"lr{lr}_do{dropout}",
                learning_rate=lr,
                network=replace(best.network, dropout=dropout),
            )
            for lr, dropout in product(GRID_LEARNING_RATES, GRID_DROPOUTS)
        ]

    def model(self, fit: FitResult) -> WordNetwork:
        vectors = fit.kept.embedding.leading(fit.trial.network.embedding_size).vectors
        return WordNetwork(
            fit.trial.network,
            fit.kept.weights | {EMBEDDING: vectors},
            self.tokens,
            self.trainer.length,
        )


@contextmanager
def word_trainer(
    reviews: DataFrame,
    length: int | None = MAX_SEQUENCE_WORDS,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[WordTrainer]:
    """Fit the vocabulary and balanced class weights on the train split, and prepare the reviews for training."""
    train_df = reviews.filter("split = 'train'")
    tokens = fetch_vocabulary_tokens(build_word_vocabulary(train_df, vocabulary_size))
    counts = count_by_mark(train_df)
    class_weights = tuple(
        sum(counts.values()) / (len(MARKS) * counts[mark]) if mark in counts else 0.0
        for mark in MARKS
    )
    examples = to_training_examples(
        reviews, word_ids(reviews.sparkSession, tokens, length)
    )
    # Processing fixed-length sequences is several times slower than pooling whole texts.
    is_expensive = length is not None
    with trainer_for(
        examples,
        CrossEntropy(class_weights),
        seed,
        length,
        block_rows,
        costly=is_expensive,
    ) as trainer:
        yield WordTrainer(trainer, tokens)

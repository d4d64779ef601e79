"""Document quality scoring using attention over passages, trained on document-level labels.

A label marks a document as low quality without identifying the passages responsible. Gated attention learns to weight
those passages, so a section of spam is not averaged out by the surrounding text. Spark samples the training data and
extracts passage features; only that bounded table is collected to the driver for training. Scoring is a projection
over every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelflens.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    split_batches,
    slice_by_bytes,
)
from shelflens.llm.attention import GatedAttention, train
from shelflens.llm.labelled import sample_labelled_documents
from shelflens.llm.passages import N_FEATURES, split_passages, extract_passage_features
from shelflens.llm.tables import document_text
from shelflens.sizing import create_local_df

_PASSAGES_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, attention: DOUBLE>>"
_MODEL_SCHEMA = "passage_bytes INT, weights ARRAY<STRUCT<shape: ARRAY<INT>, entries: ARRAY<DOUBLE>>>"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. ``max_rows`` and ``max_bytes`` (of text) cap the sample; see ``sample_labelled_documents``."""

    max_rows: int = 20_000
    max_bytes: int = 32 << 20
    passage_bytes: int = 512
    width: int = 32
    epochs: int = 12
    batch_size: int = 32
    rate: float = 0.005
    decay: float = 1e-3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention
    passage_bytes: int

    def probability(self, text: Column) -> Column:
        """Return the quality score, rounded to 12 decimals because later digits depend on a row's batch position."""

        def score(texts: pa.Array) -> pa.Array:
            scores = [
                self.network.score(*self._read(texts[rows])[1:])
                for rows in slice_by_bytes(texts)
            ]
            return pa.array(np.concatenate(scores).round(12))

        return arrow_udf(score, "double")(text)

    def passages(self, text: Column) -> Column:
        """Return the byte offset, byte length and attention weight of each passage in a text."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            passages, _, attention, offsets = self._read(texts)
            byte_offsets = get_bytes_and_offsets(passages)[1]
            columns = (
                byte_offsets[:-1]
                - byte_offsets[offsets[lengths_to_parent_indices(np.diff(offsets))]],
                np.diff(byte_offsets),
                attention,
            )
            return to_list_array(
                pa.StructArray.from_arrays(columns, ["start", "length", "attention"]),
                offsets,
            )

        return arrow_udf(compute_attention, _PASSAGES_TYPE)(text)

    def save(self, spark: SparkSession, path: str) -> None:
        weights = [
            {"shape": values.shape, "entries": values.ravel()}
            for values in self.network
        ]
        create_local_df(
            spark, [(self.passage_bytes, weights)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        passage_bytes, weights = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            GatedAttention(*[np.reshape(entries, shape) for shape, entries in weights]),
            passage_bytes,
        )

    def _read(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Split and encode texts, returning the passages, encodings, attention weights and per-text passage offsets."""
        passages, offsets = split_passages(texts, self.passage_bytes)
        encodings = np.vstack(
            [
                self.network.encode(features)
                for features in _featurize_passages(passages, self.passage_bytes)
            ]
        )
        return passages, encodings, self.network.attend(encodings, offsets), offsets


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model on ``labels`` (doc_id, quality), using all passages of the sampled texts as its only input.

    Duplicate rows count once. Labels that contain a null or match no document are ignored, and a document with
    conflicting labels is treated as high quality. With no labelled documents, the model scores everything 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, "quality", config.max_rows, config.max_bytes, config.seed
    )
    featurize = partial(_featurize_bags, passage_bytes=config.passage_bytes)
    bags = (
        sample.mapInArrow(featurize, "key BIGINT, label INT, features BINARY")
        .toArrow()
        .sort_by("key")
    )
    features, offsets = get_bytes_and_offsets(bags["features"])
    hyperparams = (
        config.width,
        config.epochs,
        config.batch_size,
        config.rate,
        config.decay,
        config.seed,
    )
    network = train(
        features.reshape(-1, N_FEATURES),
        offsets // N_FEATURES,
        bags["label"].to_numpy(),
        *hyperparams,
    )
    return QualityModel(network, config.passage_bytes)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the document as a whole is high quality.

    A null or empty text is treated as one empty passage, and long texts are not truncated. Identical texts and
    duplicate rows get the same score. Other columns pass through, but an existing ``score`` column is replaced.
    Empty input returns no rows.
    """
    return docs.withColumn("score", model.probability(document_text()))


def explain_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Like ``score_quality``, but also add ``passages`` with attention weights. Identical passages get equal weight."""
    return score_quality(docs, model).withColumn(
        "passages", model.passages(document_text())
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(model.probability(document_text()) >= threshold)


def _featurize_passages(passages: pa.Array, passage_bytes: int) -> Iterator[np.ndarray]:
    return (
        extract_passage_features(passages[rows], passage_bytes)
        for rows in slice_by_bytes(passages)
    )


def _featurize_bags(
    batches: Iterator[pa.RecordBatch], passage_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        passages, offsets = split_passages(batch["text"], passage_bytes)
        features = np.vstack(list(_featurize_passages(passages, passage_bytes))).ravel()
        yield batch.select(["key", "label"]).append_column(
            "features", to_binary_array(features, offsets * N_FEATURES)
        )

"""Document toxicity scoring with averaged subword embeddings.

Each word is represented as a bag of character n-grams, so an unseen misspelling still shares most of its vectors
with the word it obfuscates. Every n-gram is hashed to a trainable vector. Training runs on the driver, on a bounded
sample of labelled texts drawn by Spark. Scoring is a column projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelflens.llm.arrays import slice_by_bytes
from shelflens.llm.attention import sigmoid
from shelflens.llm.labelled import sample_labelled_documents
from shelflens.llm.subword_bags import iter_ngram_hashes, compute_ngram_weights, train
from shelflens.llm.tables import document_text
from shelflens.llm.words import TokenizedTexts
from shelflens.models.storage import load_tensors, save_tensors
from shelflens.sizing import broadcast_small

# N-gram logits are quantized to multiples of this, so that their sums are exact and scores do not depend on batching.
_VOTE_UNIT = np.float32(2**-28)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` (of text) cap the sample; see ``sample_labelled_documents``.

    A small sample is trained for additional full epochs, until about ``min_visits`` examples have been processed.
    """

    max_rows: int = 20_000
    max_bytes: int = 32 << 20
    width: int = 8
    epochs: int = 4
    min_visits: int = 6_000
    batch_size: int = 16
    rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A binary toxicity classifier. Row ``i`` of ``embeddings`` is shared by all n-grams that hash to ``i``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, spark: SparkSession, text: Column) -> Column:
        # Averaging is linear, and a two-class softmax depends only on the logit difference. The output layer can
        # therefore be applied to the embeddings up front, so tasks need only one scalar per n-gram.
        ngram_logits = (
            np.rint(self.embeddings @ np.diff(self.output)[:, 0] / _VOTE_UNIT)
            * _VOTE_UNIT
        )
        broadcast_logits = broadcast_small(
            spark, ngram_logits, ngram_logits.nbytes, "n-gram votes"
        )
        bias = np.diff(self.bias)

        def score(texts: pa.Array) -> pa.Array:
            logits = np.zeros(len(texts))
            for rows in slice_by_bytes(texts):
                words = TokenizedTexts.alphanumeric(texts[rows])
                for text_indices, hashes in iter_ngram_hashes(words):
                    logits[rows] += np.bincount(
                        text_indices,
                        broadcast_logits.value.take(hashes),
                        len(words.counts),
                    )
                logits[rows] *= compute_ngram_weights(words)
            return pa.array(sigmoid(logits + bias))

        return arrow_udf(score, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        save_tensors(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**load_tensors(spark, path)[0])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic) with the full text as the only feature. Every epoch uses every sampled text.

    Duplicate rows count once, and distinct texts that share an id each get its label. Label rows with a null or with
    no matching document are ignored; a document with conflicting labels is treated as toxic. If there are no toxic
    examples, every document scores 0.
    """
    sample_df = sample_labelled_documents(
        docs, labels, "toxic", config.max_rows, config.max_bytes, config.seed
    )
    examples = sample_df.toArrow().sort_by("key")
    epochs = max(
        config.epochs, config.min_visits // max(len(examples), config.batch_size)
    )
    hyperparams = config.width, epochs, config.batch_size, config.rate, config.seed
    return ToxicityModel(
        *train(
            examples["text"].combine_chunks(),
            examples["label"].to_numpy(),
            *hyperparams,
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column to ``docs`` with the probability that the full text is toxic.

    All texts without words, including nulls, get the same score, as do duplicate rows. An existing ``score`` column
    is replaced, and other columns pass through. Empty input returns no rows.
    """
    return docs.withColumn(
        "score", model.probability(docs.sparkSession, document_text())
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(
        model.probability(docs.sparkSession, document_text()) < threshold
    )

"""Topic clustering for unlabelled documents, by spherical k-means (Dhillon and Modha, 2001) over hashed term vectors.

Vectors are first mean-centered per language. This removes the words common to all documents in a language, which
would otherwise make each language its own topic. Each pass scans every document and updates several random
initializations at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from shelflens.llm.arrays import to_binary_array, get_bytes_and_offsets, slice_by_bytes
from shelflens.llm.tables import document_id, document_text
from shelflens.llm.words import TokenizedTexts
from shelflens.models.blocks import BLOCK_ROWS, Block, compute_block_count, packed

N_TOPICS = 8

_WIDTH, _LANGUAGE_GROUPS = 256, 64
_STARTS, _TOLERANCE = 8, 5e-3


@dataclass(frozen=True)
class TopicModel:
    """The mean vector of each language group and the unit-length centroid of each topic."""

    means: np.ndarray
    centres: np.ndarray

    def assign(self, words: TokenizedTexts, language_groups: np.ndarray) -> np.ndarray:
        """Return the nearest topic for each text. Ties go to the lowest index, so texts without words get topic 0."""
        return (
            _center_and_normalize(
                compute_term_vectors(words), self.means[language_groups]
            )
            @ self.centres.T
        ).argmax(axis=1)


def language_group(docs: DataFrame) -> Column:
    """Hash ``lang`` into a fixed number of buckets to bound the model size. Without that column, there is one group."""
    language = (
        col("lang").cast("string")
        if "lang" in map(str.lower, docs.columns)
        else lit("")
    )
    return pmod(xxhash64(language), lit(_LANGUAGE_GROUPS))


def compute_term_vectors(words: TokenizedTexts) -> np.ndarray:
    """Vectorize each text by signed feature hashing with 1 + log(count) weights, L2-normalized and quantized to 1/127."""
    keys, counts = np.unique(
        words.owners << 32 | (words.hashes() >> 32).view(np.int64), return_counts=True
    )
    weights = (1 + np.log(counts)) * (1 - 2 * (keys & 1))
    flat_indices = (keys >> 32) * _WIDTH + (keys >> 1) % _WIDTH
    vectors = np.bincount(flat_indices, weights, len(words.counts) * _WIDTH).reshape(
        -1, _WIDTH
    )
    return np.rint(127 * _l2_normalize(vectors)).astype(np.int8)


def fit_topics(docs: DataFrame, n_topics: int = N_TOPICS, seed: int = 42) -> TopicModel:
    """Cluster all rows, including duplicates, until the best initialization's total similarity improves by under 0.5%."""

    def encode(texts: pa.Array) -> pa.Array:
        vectors = np.vstack(
            [
                compute_term_vectors(TokenizedTexts.alphanumeric(texts[rows]))
                for rows in slice_by_bytes(texts)
            ]
        )
        return to_binary_array(vectors.ravel(), np.arange(len(texts) + 1) * _WIDTH)

    vector = arrow_udf(encode, "binary")(document_text())
    vectors_df = docs.select(
        document_id().alias("key"),
        language_group(docs).alias("group"),
        vector.alias("vector"),
    )
    centroids = _l2_normalize(
        np.random.default_rng(seed).normal(size=(_STARTS, n_topics, _WIDTH))
    )
    best_similarity = 0.0
    with packed(
        vectors_df,
        compute_block_count(docs.count(), BLOCK_ROWS),
        vectors_df.columns,
        _build_block,
    ) as blocks:
        if not (totals := blocks.sweep(_sum_by_language, None)[0]):
            return TopicModel(np.zeros((_LANGUAGE_GROUPS, _WIDTH)), centroids[0])
        # Add 1 to the count so that a language's only document is not centered to the zero vector.
        means = totals["vectors"] / (totals["counts"][:, None] + 1)
        while True:
            totals, _ = blocks.sweep(_sum_by_topic, (means, centroids))
            centroids, similarities = _l2_normalize(totals["vectors"]), np.linalg.norm(
                totals["vectors"], axis=2
            ).sum(axis=1)
            if similarities.max() <= best_similarity * (1 + _TOLERANCE):
                return TopicModel(means, centroids[similarities.argmax()])
            best_similarity = similarities.max()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _center_and_normalize(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    return _l2_normalize(vectors - means) * vectors.any(axis=1, keepdims=True)


def _build_block(rows: pa.Table) -> Block:
    vectors = get_bytes_and_offsets(rows["vector"])[0].view(np.int8).reshape(-1, _WIDTH)
    return {"groups": rows["group"].to_numpy(), "vectors": vectors}


def _sum_by_language(block: Block, *_: object) -> tuple[dict, dict]:
    one_hot = np.eye(_LANGUAGE_GROUPS)[block["groups"]].T
    return {
        "vectors": one_hot @ block["vectors"],
        "counts": one_hot @ block["vectors"].any(axis=1),
    }, {}


def _sum_by_topic(
    block: Block, model: tuple[np.ndarray, np.ndarray], _: object
) -> tuple[dict, dict]:
    means, centroids = model
    vectors = _center_and_normalize(block["vectors"], means[block["groups"]])
    one_hot = np.eye(centroids.shape[1])[(centroids @ vectors.T).argmax(axis=1)]
    return {"vectors": one_hot.transpose(0, 2, 1) @ vectors}, {}

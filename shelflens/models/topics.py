"""Complaint topic models: latent Dirichlet allocation (LDA) per category and non-negative matrix factorisation (NMF) overall."""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
    xxhash64,
)

from shelflens.domain import SEED
from shelflens.functions.draws import seeded_row_hash
from shelflens.models.blocks import Block, Blocks, compute_block_count, packed
from shelflens.models.tables import (
    MAX_BROADCAST_VALUES,
    build_parameter_table,
    table_to_dataframe,
)
from shelflens.operators.terms import (
    fetch_vocabulary,
    build_tfidf_vocabulary,
    compute_tfidf_weights,
)
from shelflens.sizing import create_local_df
from shelflens.workspace import materialize

# Document-term matrix entries per block. A task aggregates many blocks, so this only limits the size of its arrays.
BLOCK_ENTRIES = 16_384


def fit_lda_topics(
    counts: DataFrame,
    n_topics: int = 4,
    n_words: int = 8,
    passes: int = 20,
    seed: int = SEED,
    max_held_values: int = MAX_BROADCAST_VALUES,
    tolerance: float = 1e-3,
    block_entries: int = BLOCK_ENTRIES,
    n_tasks: int | None = None,
) -> DataFrame:
    """Fit LDA per category on the output of ``count_topic_terms`` and return each topic's most probable words.

    Uses batch variational Bayes (Hoffman et al., 2010) with both priors set to 1 / ``n_topics``. All
    categories are fitted in the same passes: the model is a single table of expected counts keyed by
    category and word, and each review only updates the rows of its own category. The empty word '' is
    a sentinel for the category totals. Categories with fewer than ``n_words`` words are dropped.
    Inference for a review stops once the mean absolute change in its topic counts is at most ``tolerance``.
    """
    prior = 1 / n_topics
    word_row_id = xxhash64("category", "word")
    total_row_id = xxhash64("category", lit(""))
    counts = materialize(counts)
    vocab_df = (
        counts.selectExpr("category", "explode(array(word, '')) AS word")
        .distinct()
        .withColumn("row_id", word_row_id)
    )
    noise_cols = [
        when(col("word") == "", 0).otherwise(
            seeded_row_hash(seed, f"topic {topic}", "word") / 2.0**63
        )
        for topic in range(n_topics)
    ]
    initial_df = vocab_df.select(
        "row_id", array(*[1 + noise / 2 for noise in noise_cols]).alias("vector")
    )
    table = build_parameter_table(initial_df, n_topics, max_held_values)

    entries_df = counts.withColumns(
        {"word_row": word_row_id, "total_row": total_row_id}
    ).drop("category")
    n_blocks = compute_block_count(counts.count(), block_entries)
    with packed(
        entries_df, n_blocks, ["review_id", "word"], _build_count_block, n_tasks
    ) as dataset:
        blocks = dataset.summed_on_executors()
        for _ in range(passes):
            _, table_sums = blocks.sweep(
                partial(_compute_expected_counts, prior, tolerance),
                None,
                {"topics": table},
            )
            table = table.updated(
                table_sums["topics"], lambda _, expected_counts: expected_counts
            )

    model_df = vocab_df.join(
        table_to_dataframe(counts.sparkSession, table), "row_id"
    ).selectExpr("category", "word", "posexplode(vector) AS (index, mass)")
    topic_words_df = model_df.filter("word != ''").selectExpr(
        "category", "index + 1 AS topic", "word", "mass"
    )
    totals_df = topic_words_df.groupBy("category", "topic").agg(
        F.sum("mass").alias("total"), count("*").alias("size")
    )
    rank = row_number().over(
        Window.partitionBy("category", "topic").orderBy(desc("mass"), "word")
    )
    top_words_df = topic_words_df.withColumn("word_rank", rank).filter(
        col("word_rank") <= n_words
    )
    return top_words_df.join(
        totals_df.filter(col("size") >= n_words), ["category", "topic"]
    ).selectExpr("category", "topic", "word_rank", "word", "mass / total AS weight")


def _build_count_block(entries: pa.Table) -> Block:
    row_ids, row_idx = np.unique(
        [entries["word_row"].to_numpy(), entries["total_row"].to_numpy()],
        return_inverse=True,
    )
    review_idx = np.unique(entries["review_id"].to_numpy(), return_inverse=True)[1]
    counts = {"counts": entries["n"].to_numpy(), "n_docs": entries["n_docs"].to_numpy()}
    return {
        "row_ids": row_ids,
        "words": row_idx[0],
        "totals": row_idx[1],
        "reviews": review_idx,
        **counts,
    }


def _compute_expected_counts(
    prior: float, tolerance: float, block: Block, _: None, tables: dict[str, np.ndarray]
) -> tuple[dict, dict[str, np.ndarray]]:
    """Run the E-step on a block: infer each review's topic mixture and allocate its word counts to topics."""
    digammas = _digamma(tables["topics"].T)
    review_idx = block["reviews"]
    word_idx = block["words"]
    total_idx = block["totals"]
    word_weights = np.exp(
        digammas.take(word_idx, axis=1) - digammas.take(total_idx, axis=1)
    )
    expected_counts = _infer_topic_counts(
        word_weights, block["counts"], np.bincount(review_idx), prior, tolerance
    )
    # Spread each word's prior over the reviews that contain it, so the sums can be used directly as the new model.
    expected_counts += prior / block["n_docs"]
    n_rows = digammas.shape[1]
    return {}, {
        "topics": (
            _sum_by_group(word_idx, expected_counts, n_rows)
            + _sum_by_group(total_idx, expected_counts, n_rows)
        ).T
    }


def _infer_topic_counts(
    word_weights: np.ndarray,
    counts: np.ndarray,
    doc_lengths: np.ndarray,
    prior: float,
    tolerance: float,
) -> np.ndarray:
    """Split each word count across topics, given ``doc_lengths`` entries per review. Converged reviews stop iterating."""
    result = np.empty_like(word_weights)
    entry_idx = np.arange(len(counts))
    doc_topics = np.zeros((len(word_weights), len(doc_lengths)))
    while len(doc_lengths):
        expected_counts = word_weights * np.repeat(
            np.exp(_digamma(doc_topics + prior)), doc_lengths, axis=1
        )
        expected_counts *= counts / expected_counts.sum(axis=0)
        new_doc_topics = np.add.reduceat(
            expected_counts, np.cumsum(doc_lengths) - doc_lengths, axis=1
        )
        active_docs = np.abs(new_doc_topics - doc_topics).mean(axis=0) > tolerance
        active_entries = np.repeat(active_docs, doc_lengths)
        result[:, entry_idx[~active_entries]] = expected_counts.compress(
            ~active_entries, axis=1
        )
        word_weights = word_weights.compress(active_entries, axis=1)
        counts = counts[active_entries]
        entry_idx = entry_idx[active_entries]
        doc_topics = new_doc_topics.compress(active_docs, axis=1)
        doc_lengths = doc_lengths[active_docs]
    return result


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, min_groups) for row in rows])


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function to about 1e-9, using six recurrence steps and the asymptotic series."""
    inv = 1 / (x + 6)
    inv_sq = inv * inv
    series = (
        -np.log(inv) - inv / 2 - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
    )
    return series - sum(1 / (x + step) for step in range(6))


def fit_nmf_topics(
    reviews: DataFrame,
    stop_words: Collection[str],
    n_topics: int = 5,
    n_terms: int = 8,
    max_terms: int = 3_000,
    min_docs: int = 5,
    seed: int = SEED,
    tolerance: float = 1e-5,
    block_entries: int = BLOCK_ENTRIES,
    n_tasks: int | None = None,
) -> DataFrame:
    """Fit NMF (X ~ WH) on the reviews' TF-IDF matrix and return each topic's highest-weighted terms.

    Topics are L2-normalised. The fit converges when no topic weight changes by more than ``tolerance`` in a pass.
    """
    spark = reviews.sparkSession
    schema = (
        "topic INT, term_rank INT, term STRING, weight DOUBLE, relative_error DOUBLE"
    )
    texts_df = materialize(reviews.select("review_id", "text_norm"))
    vocabulary = fetch_vocabulary(
        build_tfidf_vocabulary(texts_df, max_terms, min_docs, stop_words)
    )
    if len(vocabulary) < n_terms:
        return create_local_df(spark, [], schema)

    entries_df = compute_tfidf_weights(texts_df, vocabulary, stop_words).filter(
        "term_id IS NOT NULL"
    )
    n_blocks = compute_block_count(
        int(vocabulary["n_docs"].to_numpy().sum()), block_entries
    )
    key_cols = ["review_id", "term_id"]
    with packed(
        entries_df.select(*key_cols, "weight"),
        n_blocks,
        key_cols,
        _build_tfidf_block,
        n_tasks,
    ) as blocks:
        topics, relative_error = _factorize(
            blocks,
            np.random.default_rng(seed).random((n_topics, len(vocabulary))),
            tolerance,
        )

    terms = vocabulary["term"].to_pylist()
    rows = [
        (topic, rank, terms[index], weights[index], relative_error)
        for topic, weights in enumerate(topics, start=1)
        for rank, index in enumerate(
            np.argsort(-weights, kind="stable")[:n_terms], start=1
        )
    ]
    return create_local_df(spark, rows, schema)


def _factorize(
    blocks: Blocks, topics: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Run alternating non-negative least squares and return H and the relative error.

    W is never materialised: each block solves for its own rows and returns only W^T X and W^T W. If the optimal H is
    not unique, the weights may drift indefinitely, so iteration also stops once the error no longer decreases.
    """
    explained_sq_norm = 0.0
    while True:
        sums, _ = blocks.sweep(partial(_project_reviews, tolerance), topics)
        new_topics = _solve_nnls(sums["WtW"], sums["WtX"], topics, tolerance)
        improvement = (
            2 * np.sum(sums["WtX"] * new_topics)
            - np.sum(sums["WtW"] * (new_topics @ new_topics.T))
            - explained_sq_norm
        )
        new_topics /= np.maximum(
            np.linalg.norm(new_topics, axis=1, keepdims=True), 1e-12
        )
        converged = (
            np.abs(new_topics - topics).max() <= tolerance
            or improvement <= tolerance**2 * explained_sq_norm
        )
        topics = new_topics
        explained_sq_norm = explained_sq_norm + improvement
        if converged:
            return topics, math.sqrt(max(1 - explained_sq_norm / sums["XtX"], 0))


def _build_tfidf_block(entries: pa.Table) -> Block:
    review_idx = np.unique(entries["review_id"].to_numpy(), return_inverse=True)[1]
    return {
        "reviews": review_idx,
        "terms": entries["term_id"].to_numpy(),
        "weights": entries["weight"].to_numpy(),
    }


def _project_reviews(
    tolerance: float, block: Block, topics: np.ndarray, _: dict
) -> tuple[dict, dict]:
    review_idx = block["reviews"]
    term_ids = block["terms"]
    weights = block["weights"]
    projections = _sum_by_group(review_idx, topics[:, term_ids] * weights)
    loadings = _solve_nnls(
        topics @ topics.T, projections, np.zeros_like(projections), tolerance
    )
    cross_products = _sum_by_group(
        term_ids, loadings[:, review_idx] * weights, topics.shape[1]
    )
    return {
        "WtX": cross_products,
        "WtW": loadings @ loadings.T,
        "XtX": weights @ weights,
    }, {}


def _solve_nnls(
    gram: np.ndarray, targets: np.ndarray, initial_guess: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve ``gram @ result = targets`` in the least-squares sense with ``result >= 0``, by coordinate descent."""
    result = initial_guess.copy()
    while True:
        previous = result.copy()
        for row in np.flatnonzero(np.diag(gram) > 0):
            result[row] = np.maximum(
                result[row] + (targets[row] - gram[row] @ result) / gram[row, row], 0
            )
        if not np.isfinite(result).all():
            raise FloatingPointError(
                "The factorisation met a value that is not finite."
            )
        if np.abs(result - previous).max() <= tolerance * result.max():
            return result

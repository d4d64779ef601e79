"""A fastText-style classifier (Joulin et al., 2017): a linear softmax over averaged character n-gram embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelflens.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sum_by_key,
    slice_by_bytes,
)
from shelflens.llm.words import TokenizedTexts

HASH_BITS = 21
SHORTEST_NGRAM, LONGEST_NGRAM = 3, 8
# Added to every text's word count as smoothing, so that one spurious n-gram cannot dominate a short text.
PADDING_WORDS = 40

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = 0
# Initial value of the squared-gradient accumulator, which damps the updates from an n-gram's first few occurrences.
_INITIAL_SQUARED_GRADIENT = 4.0
_OUTPUT_LEARNING_RATE = 0.1
# Subtracted from the true class's logit in training, so that a text is classified correctly from a subset of its n-grams.
_MARGIN = 3.0


def iter_ngram_hashes(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text index, hash) for the UTF-8 byte n-grams of every word, including boundary markers."""
    lengths = words.ends - words.starts
    word_offsets = lengths_to_offsets(lengths + 1)
    run_lengths = np.column_stack(
        [
            np.append(words.starts, len(words.data)) - np.append(0, words.ends),
            np.append(lengths, 0),
        ]
    )
    word_bytes = words.data[
        np.repeat(np.tile([False, True], len(run_lengths)), run_lengths.ravel())
    ]
    delimited = np.insert(word_bytes, lengths_to_offsets(lengths), _WORD_BOUNDARY)

    for start in range(0, len(delimited), SLICE_BYTES):
        symbols = delimited[start : start + SLICE_BYTES + LONGEST_NGRAM - 1]
        text_indices = lengths_to_parent_indices(
            np.diff(np.clip(word_offsets[words.offsets] - start, 0, SLICE_BYTES))
        ).astype(np.uint32)
        hashes = (symbols + np.uint32(1)) * _HASH_MULTIPLIER
        within_word = np.ones(len(symbols), bool)
        for n in range(2, LONGEST_NGRAM + 1):
            hashes = (hashes[:-1] + symbols[n - 1 :]) * _HASH_MULTIPLIER
            within_word = (
                within_word[:-1]
                if n == 2
                else within_word[:-1] & (symbols[n - 2 : -1] != _WORD_BOUNDARY)
            )
            if n >= SHORTEST_NGRAM:
                ngram_starts = np.flatnonzero(within_word[:SLICE_BYTES])
                yield text_indices.take(ngram_starts), hashes.take(ngram_starts) >> (
                    32 - HASH_BITS
                )


def bags_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of a small batch and a dense text-by-n-gram matrix of averaging weights."""
    words = TokenizedTexts.alphanumeric(texts)
    key_batches = (
        hashes * np.int64(len(texts)) + text_indices
        for text_indices, hashes in iter_ngram_hashes(words)
    )
    keys, counts = sum_by_key(
        *map(
            np.concatenate,
            zip(*[np.unique(batch, return_counts=True) for batch in key_batches]),
        )
    )
    hashes, text_indices = np.divmod(keys, len(texts))
    is_new_hash = np.diff(hashes, prepend=-1) > 0
    bags = np.zeros((is_new_hash.sum(), len(texts)), np.float32)
    bags[np.cumsum(is_new_hash) - 1, text_indices] = (
        counts * compute_ngram_weights(words)[text_indices]
    )
    return hashes[is_new_hash], bags.T


def compute_ngram_weights(words: TokenizedTexts) -> np.ndarray:
    """Return the weight of a single n-gram in each text's average, normalized per 100 words."""
    return 100 / (words.counts + PADDING_WORDS)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def gradients(
    bags: np.ndarray, labels: np.ndarray, weights: list[np.ndarray], margin: float = 0.0
) -> list[np.ndarray]:
    """Return the gradients of the summed cross-entropy w.r.t. each text's pooled embedding, the output layer and bias."""
    embeddings, output, bias = weights
    pooled = bags @ embeddings
    one_hot = np.eye(len(bias), dtype=bias.dtype)[labels]
    logit_grads = softmax(pooled @ output + bias - margin * one_hot) - one_hot
    return [logit_grads @ output.T, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def train(
    texts: pa.Array,
    labels: np.ndarray,
    width: int,
    epochs: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> list[np.ndarray]:
    """Jointly fit the embeddings, output layer and bias over full epochs. Each step updates only its batch's n-grams.

    The output layer uses AdaGrad. Embeddings use dual averaging with a cubic link (Gentile, 2003): a vector grows
    with the cube of its summed gradients divided by their root sum of squares. An n-gram with consistent gradients
    across many texts therefore soon outweighs the thousands of incidental n-grams in a long text, although those
    are trained too.
    """
    rng = np.random.default_rng(seed)
    output = rng.normal(size=(width, 2)).astype(np.float32)
    output /= np.linalg.norm(np.diff(output))
    bias = np.float32(
        [
            0,
            (
                np.log((labels.sum() + 0.5) / ((labels == 0).sum() + 0.5))
                if labels.any()
                else -np.inf
            ),
        ]
    )
    dense_sq_sums = [
        np.full_like(param, _INITIAL_SQUARED_GRADIENT) for param in (output, bias)
    ]
    # One row per n-gram: the sum of its gradients, followed by the sum of their squared norms.
    ngram_state = np.zeros((1 << HASH_BITS, width + 1), np.float32)

    def compute_embeddings(state: np.ndarray) -> np.ndarray:
        grad_sums = state[:, :-1]
        sq_sums = state[:, -1] + _INITIAL_SQUARED_GRADIENT
        return (
            grad_sums
            * (
                -learning_rate
                * np.einsum("ij,ij->i", grad_sums, grad_sums)
                / (sq_sums * np.sqrt(sq_sums))
            )[:, None]
        )

    for order in (rng.permutation(len(labels)) for _ in range(epochs)):
        for batch in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            for rows in (batch[chunk] for chunk in slice_by_bytes(texts.take(batch))):
                ngrams, bags = bags_of(texts.take(rows))
                batch_state = ngram_state.take(ngrams, axis=0)
                pooled_grads, *dense_grads = gradients(
                    bags,
                    labels[rows],
                    [compute_embeddings(batch_state), output, bias],
                    _MARGIN,
                )
                batch_state[:, :-1] += bags.T @ pooled_grads
                batch_state[:, -1] += np.square(bags.T) @ np.square(pooled_grads).sum(
                    axis=1
                )
                ngram_state[ngrams] = batch_state
                for param, grad, sq_sums in zip(
                    (output, bias), dense_grads, dense_sq_sums
                ):
                    sq_sums += grad * grad
                    param -= _OUTPUT_LEARNING_RATE * grad / np.sqrt(sq_sums)
    return [compute_embeddings(ngram_state), output, bias]

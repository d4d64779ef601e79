"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelflens.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_bytes,
)
from shelflens.llm.words import TokenizedTexts, compute_ngram_hashes

_CELLS_PER_PRODUCT = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """Sorted shingle hashes, weighted by count. Those of text ``t`` are ``hashes[offsets[t] : offsets[t + 1]]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> Shingles:
        """Shingle each text. A text with fewer than ``n_words`` words, even an empty one, becomes a single shingle."""
        chunks = [
            _count_shingles(TokenizedTexts.between_spaces(texts[rows]), n_words)
            for rows in slice_by_bytes(texts)
        ]
        hashes, weights, sizes = map(np.concatenate, zip(*chunks))
        return cls(hashes, weights, lengths_to_offsets(sizes))

    def digests(self) -> np.ndarray:
        """Return a hash of each text's shingles and weights."""
        return np.add.reduceat(
            mix64(self.hashes + self.weights.astype(np.uint64) * GOLDEN_RATIO_64),
            self.offsets[:-1],
        )

    def similarity(self, left: int, right: int) -> float:
        """Return the probability Jaccard similarity: ``1 / sum_j max(x_j / x_i, y_j / y_i)`` summed over shared ``i``.

        This equals the standard Jaccard similarity when no shingle repeats (Moulton and Jiang, 2018).
        """
        left_slice, right_slice = (
            slice(self.offsets[text_id], self.offsets[text_id + 1])
            for text_id in (left, right)
        )
        positions = np.searchsorted(self.hashes[right_slice], self.hashes[left_slice])
        is_shared = (
            self.hashes[right_slice].take(positions, mode="clip")
            == self.hashes[left_slice]
        )
        x = self.weights[left_slice][is_shared]
        y = self.weights[right_slice][positions[is_shared]]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        x_dominant_sum = self.weights[left_slice].sum() - x.sum() + np.cumsum(x)
        y_dominant_sum = self.weights[right_slice].sum() - np.cumsum(y)
        return float(np.sum(1 / (x_dominant_sum / x + y_dominant_sum / y)))

    def similarity_bounds(self) -> np.ndarray:
        """Return a matrix of pairwise similarity upper bounds, treating each pair's shared shingles as one shingle.

        The bound is exact when no shingle repeats. A small tolerance covers float32 error in the matrix products.
        """
        n_texts = len(self.offsets) - 1
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(find_run_starts(self.hashes[order]), append=len(order))
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        text_ids = lengths_to_parent_indices(np.diff(self.offsets)).astype(np.int32)[
            order
        ]

        shared_weights = np.zeros((n_texts, n_texts), np.float32)
        posting_offsets = lengths_to_offsets(doc_freqs)
        chunk_size = _CELLS_PER_PRODUCT // n_texts + 1
        for start in range(0, len(doc_freqs), chunk_size):
            chunk_freqs = doc_freqs[start : start + chunk_size]
            entries = slice(
                posting_offsets[start], posting_offsets[start + len(chunk_freqs)]
            )
            matrix = np.zeros((n_texts, len(chunk_freqs)), np.float32)
            matrix[text_ids[entries], lengths_to_parent_indices(chunk_freqs)] = (
                self.weights[order[entries]]
            )
            shared_weights += matrix @ np.sign(matrix).T
        shared_fraction = (
            shared_weights
            / np.add.reduceat(self.weights, self.offsets[:-1]).astype(np.float32)[
                :, None
            ]
        )
        product = shared_fraction * shared_fraction.T
        return (
            product / np.maximum(shared_fraction + shared_fraction.T - product, 1e-30)
            + 1e-4
        )

    def signatures(self, length: int, seed: int) -> np.ndarray:
        """Return ``length`` 16-bit hashes per text. Two texts match in a slot with probability equal to their similarity.

        Each shingle generates arrivals from a Poisson process whose rate is its weight. Each arrival is assigned to a
        random slot, and a slot keeps the shingle that arrives first. A shingle stops early once its arrival time
        exceeds the largest slot minimum of its text, so most shingles need only one draw.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * length, np.inf)
        slot_hashes = np.zeros(n_texts * length, np.uint16)
        text_ids = lengths_to_parent_indices(np.diff(self.offsets))
        rates = self.weights
        seeds = mix64(self.hashes + np.uint64(seed))
        prev_elapsed = np.zeros(len(text_ids))
        n_drawn = 0
        while len(text_ids):
            batch_size = n_drawn // 2 + 1
            draws = mix64(
                seeds
                + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_RATIO_64
            )
            intervals = -np.log(((draws >> 16).view(np.int64) + 0.5) / 2.0**48)
            intervals[0] += prev_elapsed
            elapsed = np.cumsum(intervals, axis=0) if batch_size > 1 else intervals
            arrival_times = (elapsed / rates).ravel()
            slots = (
                text_ids * length + (((draws & 0xFFFF).view(np.int64) * length) >> 16)
            ).ravel()

            np.minimum.at(min_times, slots, arrival_times)
            min_indices = np.flatnonzero(arrival_times == min_times[slots])
            slot_hashes[slots[min_indices]] = seeds[min_indices % len(seeds)] >> 48

            active = np.flatnonzero(
                arrival_times[-len(text_ids) :]
                < min_times.reshape(n_texts, length).max(axis=1)[text_ids]
            )
            text_ids = text_ids[active]
            rates = rates[active]
            seeds = seeds[active]
            prev_elapsed = elapsed[-1, active]
            n_drawn += batch_size
        return slot_hashes.reshape(n_texts, length)


def _count_shingles(
    words: TokenizedTexts, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, n_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.diff(padded_offsets) - n_words + 1
    hashes = compute_ngram_hashes(padded, n_words)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    run_starts = find_run_starts(hashes, lengths_to_parent_indices(counts))
    weights = np.diff(run_starts, append=len(hashes)).astype(np.int32)
    return hashes[run_starts], weights, np.diff(np.searchsorted(run_starts, offsets))

"""Candidate filtering and verification for an exact Jaccard similarity join, based on PPJoin (Xiao et al., 2008).

When all sets use the same token order, any two similar sets share a prefix token. A *posting* represents one prefix
token of one set. It stores the set's ``size``, the number of tokens from this one onward (``rest``), and a bitmap in
which each bit is the parity of the tokens hashed to it. The Hamming distance between two bitmaps is at most the size
of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). None of the filters produce false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelflens.llm.arrays import (
    slice_by_cost,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_bytes,
)
from shelflens.llm.words import TokenizedTexts

N_COUNTERS = 1 << 22

# Each token is packed into one sort key: 12 bits of line index within the slice, 8 of frequency, and 44 of hash.
_HASH_BITS, _LINE_SHIFT = 44, 52
_PAIRS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class TokenSets:
    """Distinct word hashes per line. Those of line ``i`` are ``tokens[offsets[i] : offsets[i + 1]]``."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, commonness: np.ndarray | None = None) -> TokenSets:
        """Tokenize lines, sorting tokens by the frequency byte ``commonness[counter_index(token)]``, then by hash."""
        tokens, sizes = [], []
        for rows in slice_by_bytes(lines):
            words = TokenizedTexts.between_spaces(lines[rows])
            keys = hash_tokens(words)
            if commonness is not None:
                keys |= (
                    commonness.take(counter_index(keys)).astype(np.uint64) << _HASH_BITS
                )
            keys |= words.owners.view(np.uint64) << _LINE_SHIFT
            keys.sort()
            distinct_indices = find_run_starts(keys)
            tokens.append(keys[distinct_indices] & ((1 << _HASH_BITS) - 1))
            sizes.append(np.diff(np.searchsorted(distinct_indices, words.offsets)))
        return cls(np.concatenate(tokens), lengths_to_offsets(np.concatenate(sizes)))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def _keys(self) -> np.ndarray:
        return (
            lengths_to_parent_indices(self.sizes).view(np.uint64) << _HASH_BITS
            | self.tokens
        )

    def bitmaps(self, widths: np.ndarray) -> np.ndarray:
        """Return the concatenated parity bitmaps. ``widths`` are in 64-bit words and must be powers of two."""
        starts = lengths_to_offsets(widths)
        sizes = self.sizes
        word_indices = np.repeat(starts[:-1], sizes) + (
            (self.tokens >> 6).view(np.int64) & np.repeat(widths - 1, sizes)
        )
        bitmaps = np.zeros(starts[-1], np.uint64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (self.tokens & 63))
        return bitmaps

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each pair of lines meets the Jaccard threshold. Tokens must be sorted by hash only."""
        sizes = self.sizes
        keys = self._keys
        overlaps = np.zeros(len(left), np.int64)
        for chunk in slice_by_cost(sizes[left], _PAIRS_PER_STEP):
            lengths = sizes[left[chunk]]
            probe_keys = np.repeat(right[chunk].view(np.uint64) << _HASH_BITS, lengths)
            probe_keys |= self.tokens[concat_ranges(self.offsets[left[chunk]], lengths)]
            is_match = (
                keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
            )
            overlaps[chunk] = np.diff(
                lengths_to_offsets(is_match)[lengths_to_offsets(lengths)]
            )
        return overlaps >= required_overlap(sizes[left] + sizes[right], threshold)


def hash_tokens(words: TokenizedTexts) -> np.ndarray:
    return words.hashes() >> (64 - _HASH_BITS)


def counter_index(tokens: np.ndarray) -> np.ndarray:
    """Return each token's index in a table of ``N_COUNTERS`` counters. Different tokens may collide."""
    return (tokens & (N_COUNTERS - 1)).astype(np.intp)


def min_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def required_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def generate_candidate_pairs(
    posting_list_keys: np.ndarray,
    sizes: np.ndarray,
    suffix_lengths: np.ndarray,
    bitmaps: np.ndarray,
    threshold: Fraction,
    may_be_smaller: np.ndarray | bool = True,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (posting, posting, bitmap distance) for same-list pairs passing the length, position and bitmap filters."""
    list_ids = np.unique(posting_list_keys, return_inverse=True)[1]
    order = np.argsort(list_ids << 32 | sizes)
    # The maximum overlap from a posting's position onward bounds the sum of the two set sizes.
    size_limits = (
        suffix_lengths.astype(np.int64)
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes
    )
    max_candidate_sizes = np.minimum(size_limits * may_be_smaller, 2**31)[order]
    list_ids = list_ids[order] << 32
    sizes = sizes[order].astype(np.int64)
    size_limits = size_limits[order]
    bitmaps = bitmaps[order]
    next_indices = np.arange(1, len(order) + 1)
    n_candidates = np.maximum(
        np.searchsorted(list_ids | sizes, list_ids + max_candidate_sizes, "right")
        - next_indices,
        0,
    )

    for chunk in slice_by_cost(n_candidates, _PAIRS_PER_STEP):
        smaller = np.repeat(next_indices[chunk] - 1, n_candidates[chunk])
        larger = concat_ranges(next_indices[chunk], n_candidates[chunk])
        within_limit = np.flatnonzero(sizes[smaller] <= size_limits[larger])
        smaller = smaller[within_limit]
        larger = larger[within_limit]
        size_sums = sizes[smaller] + sizes[larger]
        distances = np.bitwise_count(
            bitmaps.take(smaller, 0) ^ bitmaps.take(larger, 0)
        ).sum(axis=1, dtype=np.int64)
        within_distance = np.flatnonzero(
            distances <= size_sums - 2 * required_overlap(size_sums, threshold)
        )
        yield order[smaller[within_distance]], order[
            larger[within_distance]
        ], distances[within_distance]

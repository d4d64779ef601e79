"""A BM25 inverted index that retrieves all entries reaching a threshold with block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks at the same entry ids, so block maxima sum to an upper bound for a whole range of
entries (Dimopoulos, Nepomnyachiy and Suel, 2013). Ranges whose bound is below the threshold are pruned without being
read. In the remaining ranges, WAND advances its cursors from pivot to pivot, vectorised over a batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelflens.llm.arrays import (
    slice_by_cost,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

K1, B = 1.2, 0.75
_POSTINGS_PER_STEP = 1 << 19
# Upper bounds and scores are summed in different orders, so rounding error must not cause a match to be pruned.
_SCORE_TOLERANCE = 1e-7

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def idf(doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
    return np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


class Bm25Index:
    """An inverted index with normalised scores: an entry scores 1 for a query that contains all of its terms."""

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        idfs: np.ndarray,
        mean_length: float,
        block_entries: int = 4,
    ):
        """Build the index. ``terms`` holds the concatenated words of all entries, as indices into ``idfs``."""
        self.n_entries = len(lengths)
        self.n_blocks = len(lengths) // block_entries + 1
        # Postings are sorted by this key, so a cursor can skip ahead with a binary search.
        self.keys, term_freqs = np.unique(
            terms * self.n_entries + lengths_to_parent_indices(lengths),
            return_counts=True,
        )
        terms, self.entries = np.divmod(self.keys, self.n_entries)
        impacts = (
            idfs[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * lengths[self.entries] / mean_length))
        )
        self.impacts = impacts / np.bincount(self.entries, impacts)[self.entries]

        block_starts = find_run_starts(terms, self.entries // block_entries)
        self.block_bounds = np.append(block_starts, len(terms))
        self.block_numbers = self.entries[block_starts] // block_entries
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)
        self.blocks_of_term = lengths_to_offsets(
            np.bincount(terms[block_starts], minlength=len(idfs))
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Yield batches of (query, entry, score) matches that reach ``threshold``.

        The input (query, term) pairs must be distinct and sorted by query.
        """
        first_blocks = self.blocks_of_term[terms]
        n_blocks = np.diff(self.blocks_of_term)[terms]
        query_starts = find_run_starts(query_ids)
        query_sizes = np.diff(query_starts, append=len(query_ids))
        for batch in slice_by_cost(
            np.add.reduceat(n_blocks, query_starts) + self.n_blocks, _POSTINGS_PER_STEP
        ):
            term_slice = slice(
                query_starts[batch.start],
                query_starts[batch.start] + query_sizes[batch].sum(),
            )
            blocks = concat_ranges(first_blocks[term_slice], n_blocks[term_slice])
            scan_ids = (
                np.repeat(
                    lengths_to_parent_indices(query_sizes[batch]) * self.n_blocks,
                    n_blocks[term_slice],
                )
                + self.block_numbers[blocks]
            )
            candidates = np.flatnonzero(
                (
                    np.bincount(scan_ids, self.block_maxima[blocks])
                    >= threshold - _SCORE_TOLERANCE
                )[scan_ids]
            )
            for matched_scans, entries, scores in self._wand(
                scan_ids[candidates], blocks[candidates], threshold
            ):
                yield query_ids[
                    query_starts[batch][matched_scans // self.n_blocks]
                ], entries, scores

    def _wand(
        self, scan_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Run WAND for each scan. A scan is one query over one range of entries, with a cursor in each term's block."""
        cursors = self.block_bounds[blocks]
        while len(scan_ids):
            order = np.argsort(
                scan_ids * self.n_entries + self.entries[cursors], kind="stable"
            )
            scan_ids = scan_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            scan_starts = find_run_starts(scan_ids)
            scan_sizes = np.diff(scan_starts, append=len(scan_ids))

            # The pivot is the first cursor at which the block maxima sum to the threshold. No earlier entry can match.
            cumulative_bounds = np.cumulative_sum(
                self.block_maxima[blocks], include_initial=True
            )
            pivots = np.maximum(
                np.searchsorted(
                    cumulative_bounds,
                    cumulative_bounds[scan_starts] + threshold - _SCORE_TOLERANCE,
                )
                - 1,
                scan_starts,
            )
            has_pivot = pivots < scan_starts + scan_sizes
            pivot_entries = entries.take(pivots, mode="clip")

            is_aligned = has_pivot & (entries[scan_starts] == pivot_entries)
            scores = np.add.reduceat(
                self.impacts[cursors]
                * (entries == np.repeat(pivot_entries, scan_sizes)),
                scan_starts,
            )
            is_match = is_aligned & (scores >= threshold - _SCORE_TOLERANCE / 2)
            yield scan_ids[scan_starts[is_match]], pivot_entries[is_match], scores[
                is_match
            ]

            skip_distance = np.repeat(pivot_entries + is_aligned, scan_sizes) - entries
            active = np.repeat(has_pivot, scan_sizes)
            to_advance = np.flatnonzero(active & (skip_distance > 0))
            cursors[to_advance] = np.searchsorted(
                self.keys, self.keys[cursors[to_advance]] + skip_distance[to_advance]
            )
            active = np.flatnonzero(active & (cursors < self.block_bounds[blocks + 1]))
            scan_ids = scan_ids[active]
            blocks = blocks[active]
            cursors = cursors[active]

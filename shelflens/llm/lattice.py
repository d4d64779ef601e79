"""Subword segmentation lattice with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shelflens.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie of subword pieces.

    ``steps[i]`` is the transition into node ``i + 1``, encoded as ``256 * parent + byte``. ``pieces[i]`` is the id of
    the piece that ends at that node, or -1 if there is none.
    """

    steps: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, vocab: Sequence[bytes]) -> PieceTrie:
        transitions: dict[int, int] = {}
        piece_id_by_node: dict[int, int] = {}
        for piece_id, piece in enumerate(vocab):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_id_by_node[node] = piece_id
        return cls(
            pd.Index(list(transitions), np.int64),
            np.array([piece_id_by_node.get(node, -1) for node in transitions.values()]),
        )


class Lattice:
    """Segmentation graph for a batch of words, each prefixed with a space. Every piece match is an edge."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        word_bytes, offsets = get_bytes_and_offsets(words)
        data = np.insert(word_bytes, offsets[:-1], ord(" "))
        lengths = np.diff(offsets) + 1
        word_indices = lengths_to_parent_indices(lengths)
        depths = concat_ranges(0, lengths)
        is_word_end = depths == lengths[word_indices] - 1

        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            transitions = trie.steps.get_indexer(
                256 * nodes + data[starts + len(edges)]
            )
            active = np.flatnonzero(transitions >= 0)
            starts = starts[active]
            transitions = transitions[active]
            last_positions = starts + len(edges)
            piece_ids = trie.pieces[transitions]
            matched = np.flatnonzero(piece_ids >= 0)
            extendable = np.flatnonzero(~is_word_end[last_positions])
            edges.append((starts[matched], last_positions[matched], piece_ids[matched]))
            starts = starts[extendable]
            nodes = transitions[extendable] + 1
        starts, last_positions, self.pieces = map(np.concatenate, zip(*edges))

        # A word of n bytes has n + 1 nodes.
        self.words = word_indices[starts]
        self.sources, self.targets = (
            starts + self.words,
            last_positions + self.words + 1,
        )
        self.depths = depths[starts].astype(np.min_scalar_type(lengths.max()))
        self.last_nodes = np.cumsum(lengths + 1) - 1
        self.first_nodes = self.last_nodes - lengths

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each word, marginalised over all its segmentations."""
        return self._forward(self._layers(), log_probs[self.pieces])[self.last_nodes]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each segmentation by its posterior probability."""
        layers = self._layers()
        weights = log_probs[self.pieces]
        forward = self._forward(layers, weights)
        backward = np.full(len(forward), -np.inf)
        backward[self.last_nodes] = 0
        for edges in reversed(layers):
            np.logaddexp.at(
                backward,
                self.sources[edges],
                backward[self.targets[edges]] + weights[edges],
            )
        log_posteriors = (
            forward[self.sources]
            + weights
            + backward[self.targets]
            - forward[self.last_nodes][self.words]
        )
        return np.bincount(
            self.pieces,
            np.exp(log_posteriors) * word_counts[self.words],
            len(log_probs),
        )

    def _layers(self) -> list[np.ndarray]:
        """Return the edge indices grouped by their start offset within the word."""
        order = self.depths.argsort(kind="stable")
        return [
            order[start:stop]
            for start, stop in pairwise(
                [*find_run_starts(self.depths[order]), len(order)]
            )
        ]

    def _forward(self, layers: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        forward = np.full(self.last_nodes[-1] + 1, -np.inf)
        forward[self.first_nodes] = 0
        for edges in layers:
            # Edges leaving the same node differ in length, so targets are unique within a layer.
            targets = self.targets[edges]
            forward[targets] = np.logaddexp(
                forward[targets], forward[self.sources[edges]] + weights[edges]
            )
        return forward

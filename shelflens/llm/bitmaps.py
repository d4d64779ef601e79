"""Batches of compressed document bitmaps, with bit-sliced counts (O'Neil and Quass, 1997).

A bitmap stores only its non-zero 16-bit words. Each is packed into a 32-bit *cell*: 6 bits for the bit plane, 10 for
the word index and 16 for the word. Plane j contains the documents whose count has bit j set.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelflens.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sum_lists,
    lengths_to_parent_indices,
    find_run_starts,
)

MAX_DOCUMENTS = 1 << 14

_WORD_BITS, _PLANE_SHIFT = 16, 26
_PLANE_MASK = 63 << _PLANE_SHIFT


@dataclass(frozen=True)
class Bitmaps:
    """A batch of ``size`` bitmaps, stored as sorted entries of the form ``bitmap_id << 32 | cell``."""

    entries: np.ndarray
    size: int

    @classmethod
    def of_counts(
        cls,
        bitmap_ids: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
        size: int,
    ) -> Bitmaps:
        """Build bit planes from positive ``counts``, one for each distinct (bitmap, document) pair."""
        word_index, bit_index = np.divmod(doc_indices, _WORD_BITS)
        entries = bitmap_ids << 32 | word_index << _WORD_BITS | 1 << bit_index
        planes = []
        while len(entries):
            planes.append(cls(entries[counts & 1 == 1], size))
            entries = entries[counts > 1] + (1 << _PLANE_SHIFT)
            counts = counts[counts > 1] >> 1
        return cls.union(planes, size)

    @classmethod
    def union(cls, batches: Iterable[Bitmaps], size: int) -> Bitmaps:
        """Merge the corresponding bitmaps of all batches with a bitwise OR, plane by plane."""
        entries = np.concatenate(
            [np.empty(0, np.int64), *[batch.entries for batch in batches]]
        )
        entries.sort()
        return cls(
            np.bitwise_or.reduceat(entries, find_run_starts(entries >> _WORD_BITS)),
            size,
        )

    @classmethod
    def from_arrow(cls, bitmaps: pa.Array) -> Bitmaps:
        data, offsets = get_bytes_and_offsets(bitmaps)
        return cls(
            lengths_to_parent_indices(np.diff(offsets) // 4) << 32 | data.view("<u4"),
            len(bitmaps),
        )

    def to_arrow(self) -> pa.Array:
        return to_binary_array(self.entries.astype("<u4"), self._offsets())

    def flattened(self) -> Bitmaps:
        """OR all planes into a single plane that marks the documents with a non-zero count."""
        return Bitmaps.union(
            [Bitmaps(self.entries & ~_PLANE_MASK, self.size)], self.size
        )

    def popcounts(self) -> np.ndarray:
        """Count the set bits in each bitmap, weighted by bit plane."""
        return sum_lists(
            np.bitwise_count(self.entries.astype(np.uint16)) * self._weights(),
            self._offsets(),
        )

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bitmap id, document index and plane weight of every set bit."""
        bits = np.unpackbits(
            self.entries.astype("<u2").view(np.uint8), bitorder="little"
        )
        cell_index, bit_index = np.divmod(np.flatnonzero(bits.view(bool)), _WORD_BITS)
        doc_offsets = (self.entries >> _WORD_BITS) * _WORD_BITS % MAX_DOCUMENTS
        return (
            (self.entries >> 32)[cell_index],
            doc_offsets[cell_index] + bit_index,
            self._weights()[cell_index],
        )

    def _weights(self) -> np.ndarray:
        return 1 << ((self.entries & _PLANE_MASK) >> _PLANE_SHIFT)

    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.entries, np.arange(self.size + 1) << 32)

"""Word tokenization for batches of texts, with each word identified by a 64-bit hash."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i] : ends[i]]``. Text ``t`` contains the words ``offsets[t] : offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, preserving case and punctuation."""
        data, text_offsets = get_bytes_and_offsets(texts)
        return cls._runs(
            data, text_offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and split on ASCII whitespace, as in ``verbatim``."""
        return cls.verbatim(pc.utf8_lower(texts))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and extract runs of letters and digits in any script."""
        data, text_offsets = get_bytes_and_offsets(
            _replace_non_ascii_symbols(pc.utf8_lower(texts))
        )
        return cls._runs(
            data,
            text_offsets,
            (data > 127)
            | _in_char_range(data, "a", "z")
            | _in_char_range(data, "0", "9"),
        )

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> TokenizedTexts:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(2 * np.arange(len(self.starts)))

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the position-dependent hashes of its 8-byte chunks."""
        windows = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_chunks)
        byte_offsets = concat_ranges(1, n_tail_chunks) << 3
        tail_chunks = (
            windows[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks - byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _replace_non_ascii_symbols(texts: pa.Array) -> pa.Array:
    data, _ = get_bytes_and_offsets(texts)
    non_ascii_chars = data[data > 127].tobytes().decode()
    if not non_ascii_chars or non_ascii_chars.isalpha():
        return texts
    return pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")


def compute_ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every window of ``n`` consecutive words."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[offset : offset + n_ngrams]
    return ngram_hashes

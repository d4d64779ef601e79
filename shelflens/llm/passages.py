"""Split texts into passages and extract a fixed-length, language-agnostic feature vector for each passage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelflens.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from shelflens.llm.words import TokenizedTexts, compute_ngram_hashes

_BYTE_BINS = 129
_SHAPES = 6
_LENGTH_BINS = 16
_WORD_BINS = 128
_REPEATED_NGRAM_SIZES = 1, 2, 4
N_FEATURES = (
    _BYTE_BINS + _SHAPES**3 + _LENGTH_BINS + _WORD_BINS + len(_REPEATED_NGRAM_SIZES) + 1
)


def _classify_byte(byte: bytes) -> int:
    """Return the byte's class index: lowercase or non-ASCII, uppercase, digit, space, other whitespace, or symbol."""
    is_lower_or_non_ascii = byte.islower() or not byte.isascii()
    return [
        is_lower_or_non_ascii,
        byte.isupper(),
        byte.isdigit(),
        byte == b" ",
        byte.isspace(),
        True,
    ].index(True)


_BYTE_CLASS_TABLE = np.array(
    [_classify_byte(bytes([value])) for value in range(256)], np.uint8
)


def split_passages(texts: pa.Array, passage_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Return all passages as a binary array, along with the offsets of each text's passages in that array.

    Each text is split into the fewest equal parts of at most ``passage_bytes``. An empty text gives one empty passage.
    """
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    passage_counts = np.maximum(-(-sizes // passage_bytes), 1)
    text_indices = lengths_to_parent_indices(passage_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(0, passage_counts)
        * sizes[text_indices]
        // passage_counts[text_indices]
    )
    return to_binary_array(data, np.append(starts, len(data))), lengths_to_offsets(
        passage_counts
    )


def extract_passage_features(passages: pa.Array, passage_bytes: int) -> np.ndarray:
    """Return one uint8 feature row per passage. Each feature is the square root of a fraction, scaled to 0-255.

    The fractions are the relative frequencies of bytes, byte-class trigrams, word lengths and hashed words; the
    fractions of words and word n-grams that repeat an earlier one; and the passage size relative to ``passage_bytes``.
    """
    words = TokenizedTexts.verbatim(passages)
    sizes = np.diff(get_bytes_and_offsets(passages)[1])
    byte_to_passage = lengths_to_parent_indices(sizes)
    word_to_passage = words.owners
    word_hashes = words.hashes()

    def compute_frequencies(
        passage_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_indices * n_bins + bins, minlength=len(sizes) * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_repeat_fraction(n: int) -> np.ndarray:
        ngrams = compute_ngram_hashes(word_hashes, n)
        valid_starts = np.flatnonzero(
            word_to_passage[: len(ngrams)] == word_to_passage[n - 1 :]
        )
        keys = np.sort(
            word_to_passage[valid_starts] << 40
            | (mix64(ngrams[valid_starts]) >> 24).view(np.int64)
        )
        is_repeat = np.ones(len(keys), np.int64)
        is_repeat[find_run_starts(keys)] = 0
        return compute_frequencies(keys >> 40, is_repeat, 2)[:, 1]

    byte_classes = _BYTE_CLASS_TABLE[words.data]
    within_passage = byte_to_passage[:-2] == byte_to_passage[2:]
    trigrams = (
        byte_classes[:-2] * _SHAPES + byte_classes[1:-1]
    ) * _SHAPES + byte_classes[2:]
    features = [
        compute_frequencies(
            byte_to_passage, np.minimum(words.data, _BYTE_BINS - 1), _BYTE_BINS
        ),
        compute_frequencies(
            byte_to_passage[2:][within_passage], trigrams[within_passage], _SHAPES**3
        ),
        compute_frequencies(
            word_to_passage,
            np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1,
            _LENGTH_BINS,
        ),
        compute_frequencies(
            word_to_passage, (word_hashes % _WORD_BINS).view(np.int64), _WORD_BINS
        ),
        *map(compute_repeat_fraction, _REPEATED_NGRAM_SIZES),
        sizes / passage_bytes,
    ]
    return np.rint(255 * np.sqrt(np.column_stack(features))).astype(np.uint8)

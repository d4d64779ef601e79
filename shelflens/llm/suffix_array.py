"""Suffix array (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP array construction for a single shard."""

from __future__ import annotations

import numpy as np

from shelflens.llm.arrays import sliding_uint64_view, lengths_to_offsets

_UNFILLED = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    text = np.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    return _sort_suffixes(text)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffix_types(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    bucket_offsets = lengths_to_offsets(np.bincount(text))

    order = _induced_sort(
        text,
        is_s_type,
        bucket_offsets,
        lms_positions[_stable_argsort(text[lms_positions])],
    )
    lms_index = np.cumsum(is_lms, dtype=np.int32) - 1
    substring_order = lms_index.take(order.compress(is_lms.take(order)))
    del order, lms_index
    ranks = _rank_lms_substrings(text, lms_positions, substring_order)
    suffix_order = (
        substring_order if ranks.max() + 1 == len(ranks) else _sort_suffixes(ranks)
    )
    return _induced_sort(text, is_s_type, bucket_offsets, lms_positions[suffix_order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last position's type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    repeats = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(repeats, append=len(text) + 1) > 1)
    is_s_type[repeats] = np.repeat(
        is_s_type[repeats[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS (leftmost S-type) substring, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    is_new_rank = np.ones(len(order), bool)
    tied = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(tied):
        tied = tied.compress(
            text.take(starts[tied] + offset) == text.take(starts[tied - 1] + offset)
        )
        at_end = lengths[tied] == offset
        is_new_rank[tied.compress(at_end)] = False
        tied, offset = tied.compress(~at_end), offset + 1
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place the ``sorted_lms`` suffixes at their bucket tails, then induce the L-type and the S-type suffixes in turn."""
    s_counts = np.bincount(text.compress(is_s_type), minlength=len(bucket_offsets) - 1)
    sub_bucket_sizes = np.column_stack(
        [np.diff(bucket_offsets) - s_counts, s_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(s_counts)), sub_bucket_sizes)

    # Suffix 0 induces nothing, so it serves as a placeholder in the slots that the first scan must skip.
    order = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    symbols = text.take(sorted_lms)
    order[
        _bucket_positions(
            bucket_offsets[1:] - np.bincount(symbols, minlength=len(s_counts)), symbols
        )
    ] = sorted_lms
    _scan(order, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1].copy())

    # The second scan mirrors the first: right to left, over the reversed alphabet.
    np.putmask(order[1:], is_s_slot[1:], _UNFILLED)
    reversed_order = order[::-1].copy()
    prev_symbols = np.roll((len(s_counts) - text) * is_s_type, 1)
    prev_symbols[0] = 0
    _scan(reversed_order, prev_symbols, np.append(0, len(text) - bucket_offsets[:0:-1]))
    return reversed_order[::-1].copy()


def _scan(
    order: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``order`` once, appending each suffix's predecessor to bucket ``prev_symbols[suffix]`` unless that is 0.

    All slots up to the next unfilled one are final, so they are processed in one vectorised step.
    """
    cursor, window_size = 0, 256
    while cursor < len(order):
        suffixes = order[cursor : cursor + window_size]
        min_idx = suffixes.argmin()
        if suffixes[min_idx] == _UNFILLED:
            suffixes = suffixes[:min_idx]
        cursor = cursor + len(suffixes)
        window_size = min(4 * len(suffixes) + 256, 1 << 15)
        symbols = prev_symbols.take(suffixes)
        inducing = _stable_argsort(symbols)[len(symbols) - np.count_nonzero(symbols) :]
        symbols = symbols[inducing].astype(np.intp)
        positions = _bucket_positions(bucket_heads, symbols)
        order[positions] = suffixes[inducing] - 1
        bucket_heads[symbols] = positions + 1


def _bucket_positions(bucket_heads: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return consecutive positions starting at each bucket's head. ``symbols`` must be sorted in ascending order."""
    index = np.arange(len(symbols))
    return np.maximum.accumulate(bucket_heads[symbols] - index) + index


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2 or len(symbols) < 256:
        return symbols.argsort(kind="stable")
    # NumPy uses radix sort only up to 16 bits. For wider types, sorting packed keys is faster than its stable argsort.
    keys = (symbols.astype(np.int64) << 32) | np.arange(len(symbols))
    keys.sort()
    return keys & 0xFFFFFFFF


def compute_permuted_lcp(
    data: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each suffix in text order, its lexicographic predecessor and their longest common prefix length.

    Bytes are compared only for irreducible values, which cannot be derived by decrementing the previous position's
    (Kärkkäinen, Manzini and Puglisi, 2009). The smallest suffix is preceded by the empty one, at ``len(data)``.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[1:] - 1)
    )

    windows = sliding_uint64_view(data)
    match_ends = np.zeros(size, np.int32)
    for start in range(0, size, 1 << 18):
        positions = np.flatnonzero(~is_reducible[start : start + (1 << 18)]) + start
        pred_positions = predecessors[positions].astype(np.intp)
        match_len = 0
        while len(positions):
            diff_bits = (
                windows[positions + match_len] ^ windows[pred_positions + match_len]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            step = np.minimum(
                equal_bytes, size - match_len - np.maximum(positions, pred_positions)
            )
            match_ends[positions] = positions + match_len + step
            active = np.flatnonzero(step == 8)
            positions = positions[active]
            pred_positions = pred_positions[active]
            match_len = match_len + 8
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(
        size, dtype=np.int32
    )

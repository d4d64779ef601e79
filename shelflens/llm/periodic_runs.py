"""Find and collapse periodic runs of words, such as the repetition loops in degenerate model output and keyword spam.

A dictionary of basic factors (Karp, Miller and Rosenberg, 1972) assigns an id to every span of 1, 2, 4, ... words, so
that equal spans of a text have equal ids. The occurrences of a factor that lie within twice its length of each
other form an arithmetic progression, whose step is a period. Each progression is extended in both directions by
comparing factor ids, and progressions that belong to the same run are then merged.

Texts are processed independently, so the operator is a projection and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    split_batches,
)
from shelflens.llm.tables import document_text
from shelflens.llm.words import TokenizedTexts

_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
    n_dropped BIGINT, collapsed STRING"""
# Sentinel id for factors that occur only once in their text. Longer factors that contain one need no id either.
_UNIQUE = -1


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (by start and period), ``n_dropped`` and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. A run is a maximal periodic span of at
    least ``min_length`` words whose smallest period repeats at least ``min_repeats`` times. Runs may overlap or nest.
    A word is dropped if it falls after the first period of any run; ``collapsed`` is the remaining words, joined by
    single spaces.

    A null or blank text has no words, no runs and an empty ``collapsed``. A text of n words is searched in full, using
    O(n log n) memory. Every row gets its own result regardless of its id, so duplicate rows get identical results.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError(
            "A run must repeat at least three times, or it may hold no basic factor twice."
        )
    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    return texts.mapInArrow(
        partial(_collapse_runs, min_length=min_length, min_repeats=min_repeats),
        _RESULT_SCHEMA,
    )


def _collapse_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.verbatim(batch["text"])
        tokens = words.spellings()
        # Symbols are distinct across texts, so a factor that crosses a text boundary never occurs twice.
        symbols = words.owners << 32 | tokens.dictionary_encode().indices.to_numpy()
        starts, periods, ends = _runs(symbols, min_length, min_repeats).T

        drop_start_counts, drop_end_counts = (
            np.bincount(positions, minlength=len(symbols) + 1)
            for positions in (starts + periods, ends)
        )
        keep_mask = np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
        collapsed_offsets = lengths_to_offsets(keep_mask)[words.offsets]
        runs = pa.StructArray.from_arrays(
            [starts - words.offsets[words.owners[starts]], ends - starts, periods],
            ["start", "length", "period"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "runs": to_list_array(runs, np.searchsorted(starts, words.offsets)),
                "n_dropped": words.counts - np.diff(collapsed_offsets),
                "collapsed": pc.binary_join(
                    to_list_array(tokens.filter(keep_mask), collapsed_offsets), b" "
                ).cast(pa.string()),
            }
        )


def _runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return all runs as sorted, distinct (start, period, end) rows."""
    ids_by_level = []
    runs = [np.empty((0, 3), np.int64)]
    for size, factor_ids, occurrences in _iter_basic_factors(symbols):
        ids_by_level.append(factor_ids)
        first_positions, last_positions, periods = _find_progressions(
            occurrences, factor_ids[occurrences], size
        )
        starts, ends = _extend_runs(
            ids_by_level, first_positions, last_positions + size, periods
        )
        is_long_enough = ends - starts >= np.maximum(min_length, min_repeats * periods)
        runs.append(np.column_stack([starts, periods, ends])[is_long_enough])
    return np.unique(np.concatenate(runs), axis=0)


def _iter_basic_factors(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size, the factor id at every position, and the positions of repeated factors sorted by id and position."""
    size = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = keys.argsort(kind="stable")
        counts = np.diff(find_run_starts(keys[order]), append=len(order))
        occurrences = positions[order[np.repeat(counts > 1, counts)]]
        # The extra trailing element is a sentinel for all out-of-bounds positions.
        factor_ids = np.full(len(symbols) + 1, _UNIQUE, np.int32)
        factor_ids[occurrences] = lengths_to_parent_indices(counts[counts > 1])
        yield size, factor_ids, occurrences

        positions = np.flatnonzero(
            (factor_ids[:-size] != _UNIQUE) & (factor_ids[size:] != _UNIQUE)
        )
        size, keys = (
            2 * size,
            factor_ids[positions].astype(np.int64) << 32 | factor_ids[positions + size],
        )


def _find_progressions(
    occurrences: np.ndarray, factor_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first position, last position and step of each progression of adjacent or overlapping occurrences.

    The step is the progression's smallest period, since a smaller one would imply another occurrence in between.
    Steps of up to half the size are skipped because shorter factors already cover them.
    """
    steps = np.diff(occurrences)
    steps[
        (factor_ids[1:] != factor_ids[:-1]) | (steps > size) | (2 * steps <= size)
    ] = 0
    bounds = np.append(find_run_starts(steps), len(steps))
    progressions = np.flatnonzero(steps[bounds[:-1]])
    return (
        occurrences[bounds[progressions]],
        occurrences[bounds[progressions + 1]],
        steps[bounds[progressions]],
    )


def _extend_runs(
    ids_by_level: list[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    periods: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend periodic spans using successively shorter factors. Each end needs extending by less than one period."""

    def factors_match(
        factor_ids: np.ndarray, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        ids, other_ids = (
            factor_ids[np.clip(indices, -1, len(factor_ids) - 1)]
            for indices in (positions, other_positions)
        )
        return (ids == other_ids) & (ids != _UNIQUE)

    for level, factor_ids in reversed(list(enumerate(ids_by_level))):
        size = 1 << level
        starts = starts - size * factors_match(
            factor_ids, starts - size, starts - size + periods
        )
        ends = ends + size * factors_match(factor_ids, ends, ends - periods)
    return starts, ends

"""Exact substring deduplication with sharded suffix arrays, for corpora too large for a single suffix array.

Identical windows must land in the same shard, so each window is assigned an *anchor* (a minimizer): the minimum hash
of its fixed-length substrings, which depends only on the window's bytes. Consecutive windows with the same anchor form
a *segment*, and segments are hash-partitioned into shards by anchor. Each shard's suffix array is built by induced
sorting, and its longest common prefix (LCP) array identifies the repeated windows.

Two kinds of segment skip suffix sorting: those with a unique anchor, and exact duplicates of another segment. A skewed
anchor has too many distinct segments for one shard, for example at the boundary of a licence quoted by millions of
texts. Its segments are split again using longer anchors. In the final pass, the anchor covers the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    every,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelflens.functions.columns import evaluate_once
from shelflens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    elements_of,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from shelflens.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from shelflens.llm.tables import apply_to_groups, document_id, store
from shelflens.llm.words import TokenizedTexts
from shelflens.operators.joins import join_lookup, bloom_prefilter

# The checksum distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "checksum"]
_SPAN_SCHEMA = "doc_id BIGINT, checksum BIGINT, start INT, length INT"
_SEGMENT_SCHEMA = (
    f"{_SPAN_SCHEMA}, origin INT, anchor BIGINT, digest BIGINT, periodic BOOLEAN"
)
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, length: BIGINT>>, kept BINARY"

# Anchor length for each pass, as a fraction of the window size.
_ANCHOR_FRACTIONS = (0.4, 0.96, 1.0)
_WINDOWS_PER_STEP = 1 << 15
_CODE_BYTES = 4

# Optional encoder whose output bytes are searched instead of the original texts.
Recode = Callable[[pa.Array], pa.Array] | None


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Returns, per row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans, as byte offset and length) and
    ``kept`` (the remaining bytes, concatenated; binary, because a span may end inside a multi-byte character).

    All occurrences are removed, including the first. They may overlap or be in the same text, but never cross text
    boundaries. Null text is treated as empty, and texts shorter than the window are unchanged. Every row counts
    regardless of its ID, so duplicate rows match each other. Other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("The window must hold at least one byte.")
    texts = _with_document_key(docs)
    sorted_spans = sort_array(collect_set(struct("start", "length"))).alias("spans")
    spans = (
        _find_all_repeated_spans(texts, window, shard_bytes)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sorted_spans)
    )
    texts_with_spans = join_lookup(texts, spans, _DOCUMENT_KEY, "left").select(
        "given_id", "text", "spans.start", "spans.length"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def find_documents_sharing_passages(
    docs: DataFrame, min_words: int = 51, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Return the distinct ``doc_id`` of documents that share ``min_words`` consecutive words with another document.

    This detects quotations that are too short for ``remove_repeated_substrings`` or differ in whitespace. Words are
    split on ASCII whitespace and encoded as 28-bit hashes, and the same suffix array search runs on those codes.
    Repeats within a single text or between duplicate rows do not count. Null and short texts never match, long texts
    are not truncated, and other columns are ignored. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A passage must hold at least one word.")
    texts = _with_document_key(docs)
    spans = _find_all_repeated_spans(
        texts, min_words * _CODE_BYTES, shard_bytes, across=True, recode=_encode_words
    )
    matched_keys = spans.select(_DOCUMENT_KEY).distinct()
    return (
        texts.join(matched_keys, _DOCUMENT_KEY)
        .select(col("given_id").alias("doc_id"))
        .distinct()
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")
    key_columns = document_id().alias("doc_id"), crc32(text).alias("checksum")
    return docs.select(col("doc_id").cast("long").alias("given_id"), *key_columns, text)


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each word as four bytes. Only the first has its high bit set, so matches have the same word alignment."""
    words = TokenizedTexts.verbatim(texts)
    return to_binary_array(
        (words.hashes() & 0x7F7F7F7F | 0x80).astype("<u4"), words.offsets
    )


def _find_all_repeated_spans(
    texts: DataFrame,
    window: int,
    shard_bytes: int,
    across: bool = False,
    recode: Recode = None,
) -> DataFrame:
    """Return the spans covered by repeated windows, or with ``across``, at least one per text that shares a window."""
    fragments = texts.select(*_DOCUMENT_KEY, lit(0).alias("start"), "text")
    span_dfs = []
    for fraction in _ANCHOR_FRACTIONS:
        anchor_bytes = max(1, int(window * fraction))
        spans, fragments = _find_repeated_spans(
            fragments,
            window,
            anchor_bytes,
            shard_bytes,
            across,
            None if span_dfs else recode,
        )
        span_dfs.append(spans)
        if fragments.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _find_repeated_spans(
    fragments: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    across: bool,
    recode: Recode,
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans in ``fragments`` (document key, start, text) and the fragments needing longer anchors."""
    segments = _segments_with_shared_anchors(fragments, window, anchor_bytes, recode)
    first_occurrence = F.min(struct(*_DOCUMENT_KEY, "origin", "start", "length")).alias(
        "place"
    )
    is_duplicated = (
        F.min(xxhash64(*_DOCUMENT_KEY)) != F.max(xxhash64(*_DOCUMENT_KEY))
        if across
        else count("*") > 1
    )
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        first_occurrence, is_duplicated.alias("copied")
    )
    distinct_segments = store(
        distinct_segments.select("anchor", "digest", "copied", "place.*")
    )
    duplicates = join_lookup(
        segments,
        distinct_segments.filter("copied").select("anchor", "digest"),
        ["anchor", "digest"],
    )

    if across:
        # One duplicated segment is enough to flag a document. It represents several documents, so give it a synthetic key.
        resolved_docs = store(duplicates.select(_DOCUMENT_KEY).distinct()).withColumn(
            "settled", lit(True)
        )
        distinct_segments = join_lookup(
            distinct_segments, resolved_docs, _DOCUMENT_KEY, "left"
        ).fillna({"settled": False})
        distinct_segments = store(
            distinct_segments.withColumn(
                "owner", expr("if(copied, -1 - abs(digest div 2), checksum)")
            )
        )
    else:
        distinct_segments = distinct_segments.withColumns(
            {"settled": col("copied"), "owner": col("checksum")}
        )
    is_skewed = (F.sum("length") > shard_bytes // 4) & lit(anchor_bytes < window)
    anchors = distinct_segments.groupBy("anchor").agg(
        every("settled").alias("all_settled"), is_skewed.alias("crowded")
    )
    unresolved = store(
        join_lookup(distinct_segments, anchors.filter("NOT all_settled"), "anchor")
    )
    candidates = store(
        _with_segment_text(unresolved, fragments, recode)
        .drop("checksum")
        .withColumnRenamed("owner", "checksum")
    )

    to_sort = candidates.filter("NOT crowded")
    n_shards = to_sort.agg(zeroifnull(F.sum("length"))).first()[0] // shard_bytes + 1
    sharded = to_sort.select(
        pmod(xxhash64("anchor"), lit(n_shards)).alias("shard"), *fragments.columns
    )
    matches = store(
        apply_to_groups(
            sharded,
            "shard",
            partial(_find_repeats_in_shard, window=window, across=across),
            _SPAN_SCHEMA,
        )
    )
    return duplicates.select(matches.columns).union(matches), candidates.filter(
        "crowded"
    ).select(fragments.columns)


def _segments_with_shared_anchors(
    fragments: DataFrame, window: int, anchor_bytes: int, recode: Recode
) -> DataFrame:
    split_fn = partial(
        _split_segments, window=window, anchor_bytes=anchor_bytes, recode=recode
    )
    segments = store(fragments.mapInArrow(split_fn, _SEGMENT_SCHEMA))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(expr("count(*) > 1 OR bool_or(periodic) AS shared"))
        .filter("shared")
    )
    return store(
        join_lookup(
            segments.drop("periodic"), shared_anchors.select("anchor"), "anchor"
        )
    )


def _with_segment_text(
    segments: DataFrame, fragments: DataFrame, recode: Recode
) -> DataFrame:
    """Add each segment's ``text``, extracted from the document fragment that starts at ``origin``."""
    fragment_key = [*_DOCUMENT_KEY, "origin"]
    segment_list = collect_list(
        struct("start", "length", "anchor", "crowded", "owner")
    ).alias("wanted")
    segments_by_fragment = segments.groupBy(*fragment_key).agg(segment_list)
    prefiltered = bloom_prefilter(fragments, segments, "doc_id")
    sources = (
        prefiltered.withColumnRenamed("start", "origin")
        .join(segments_by_fragment, fragment_key)
        .dropDuplicates(fragment_key)
    )
    text = arrow_udf(recode, "binary")("text") if recode else col("text")
    # Reading a binary column copies it, so evaluate it once per text rather than once per segment.
    sources = sources.withColumn("text", evaluate_once(text))
    exploded = sources.select(
        *_DOCUMENT_KEY, "origin", "text", inline(sort_array("wanted"))
    )
    return exploded.withColumn(
        "text", expr("substring(text, start - origin + 1, length)")
    ).drop("origin")


def _split_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, recode: Recode
) -> Iterator[pa.RecordBatch]:
    find_anchors = _AnchorFinder(window, anchor_bytes)
    for batch in split_batches(batches):
        data, offsets = get_bytes_and_offsets(
            recode(batch["text"]) if recode else batch["text"]
        )
        change_points, anchors = find_anchors(data)
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])

        # Split runs of windows where the anchor changes and where windows start or stop fitting within a text.
        split_points = np.unique(np.concatenate([change_points, offsets, start_limits]))
        rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] < start_limits[rows]
        rows, starts, ends = (
            rows[in_bounds],
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds],
        )

        # In periodic text the anchor never changes, so split long runs to bound the segment length.
        segments_per_run = (ends - starts - 1) // window + 1
        run_ids = lengths_to_parent_indices(segments_per_run)
        rows, starts = (
            rows[run_ids],
            starts[run_ids] + concat_ranges(0, segments_per_run) * window,
        )
        ends = np.minimum(ends[run_ids], starts + window) + window - 1

        buffer = data.tobytes()
        texts = [
            buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        origins = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                "start": (origins + starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "origin": origins,
                "anchor": anchors[
                    np.searchsorted(change_points, starts, "right") - 1
                ].view(np.int64),
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, texts), np.uint64
                ).view(np.int64),
                # Two windows in a segment can only match if the substring common to all its windows occurs again.
                "periodic": np.array(
                    [text[-window:window] in text[1 - window :] for text in texts], bool
                ),
            }
        )


class _AnchorFinder:
    """Finds each window's minimum polynomial rolling hash over substrings of ``anchor_bytes`` bytes."""

    def __init__(self, window: int, anchor_bytes: int):
        self.window = window
        self.anchor_bytes = anchor_bytes
        self.powers = np.cumprod(np.full(_WINDOWS_PER_STEP + window, GOLDEN_RATIO_64))
        self.inverses = (
            np.cumprod(
                np.full(
                    _WINDOWS_PER_STEP + window,
                    pow(int(GOLDEN_RATIO_64), -1, 2**64),
                    np.uint64,
                )
            )
            * GOLDEN_RATIO_64
        )

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the anchor at each of them."""
        positions = [np.empty(0, np.int64)]
        values = [np.empty(0, np.uint64)]
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_STEP):
            anchors = self._of_each_window(
                data[chunk_start : chunk_start + _WINDOWS_PER_STEP + self.window - 1]
            )
            change_points = find_run_starts(anchors)
            positions.append(change_points + chunk_start)
            values.append(anchors[change_points])
        positions = np.concatenate(positions)
        values = np.concatenate(values)
        change_points = find_run_starts(values)
        return positions[change_points], values[change_points]

    def _of_each_window(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            data * self.powers[: len(data)], include_initial=True
        )
        min_hashes = (
            prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        )
        min_hashes *= self.inverses[: len(min_hashes)]
        width = 1
        target_width = self.window - self.anchor_bytes + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes


def _find_repeats_in_shard(
    shard: pa.RecordBatch, window: int, across: bool
) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(shard["text"])
    suffix_array = build_suffix_array(data)
    _, permuted_lcp = compute_permuted_lcp(data, suffix_array)

    # Identical windows are adjacent in the suffix array. Exclude windows that extend past the end of their segment.
    in_bounds = np.ones(len(data), bool)
    in_bounds[
        concat_ranges(offsets[1:] - window + 1, np.full(len(shard), window - 1))
    ] = False
    in_bounds = in_bounds.take(suffix_array)
    groups = np.cumsum(
        (permuted_lcp < window).take(suffix_array), dtype=np.int32
    ).compress(in_bounds)
    is_repeated = np.bincount(groups).take(groups) > 1
    starts = suffix_array.compress(in_bounds).compress(is_repeated)
    groups = groups.compress(is_repeated)
    if across:
        doc_indices = np.unique(
            [shard[name].to_numpy() for name in _DOCUMENT_KEY],
            axis=1,
            return_inverse=True,
        )[1]
        doc_indices = doc_indices[np.searchsorted(offsets, starts, "right") - 1]
        starts = starts[
            np.isin(
                groups,
                groups[1:][
                    (groups[1:] == groups[:-1]) & (doc_indices[1:] != doc_indices[:-1])
                ],
            )
        ]
    starts.sort()

    rows = np.searchsorted(offsets, starts, "right") - 1
    run_starts = find_run_starts(starts - np.arange(len(starts)), rows)
    lengths, starts, rows = (
        np.diff(run_starts, append=len(starts)) + window - 1,
        starts[run_starts],
        rows[run_starts],
    )
    starts = (shard["start"].to_numpy()[rows] + starts - offsets[rows]).astype(np.int32)
    key_columns = {name: shard[name].to_numpy()[rows] for name in _DOCUMENT_KEY}
    return {**key_columns, "start": starts, "length": lengths.astype(np.int32)}


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 21):
        data, offsets = get_bytes_and_offsets(batch["text"])
        (starts, span_offsets), (lengths, _) = elements_of(batch["start"]), elements_of(
            batch["length"]
        )
        rows = lengths_to_parent_indices(np.diff(span_offsets))
        starts = starts + offsets[rows]
        max_ends = np.maximum.accumulate(starts + lengths)

        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
        rows = rows[is_new_span]
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]

        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        merged_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - starts], ["start", "length"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["given_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(merged_spans, merged_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[merged_offsets],
                ),
            }
        )

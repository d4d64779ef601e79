"""Near-duplicate line removal using an exact set-similarity join.

1. Sort each line's tokens by corpus frequency, rarest first, and deduplicate identical token sets, keeping the first.
2. Index prefix tokens into posting lists and apply the ``set_join`` filters to generate candidate pairs.
3. Verify each line against its best earlier candidate. This resolves almost all near-duplicates with one comparison
   each, however many there are.
4. Verify each line that is still unmatched against all its other candidates.

Long posting lists are split into blocks. Step 2 compares within blocks only; step 4 pairs unmatched lines with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelflens.functions.columns import evaluate_once
from shelflens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from shelflens.llm.set_join import (
    N_COUNTERS,
    TokenSets,
    generate_candidate_pairs,
    counter_index,
    min_candidate_size,
    hash_tokens,
)
from shelflens.llm.tables import (
    apply_to_groups,
    store,
    select_id_and_text,
    unpack_rows,
    join_results,
)
from shelflens.llm.words import TokenizedTexts
from shelflens.operators.joins import join_lookup, bloom_prefilter
from shelflens.sizing import collect_if_small, get_shuffle_partitions

_LINE_KEY = ["doc_id", "line"]
_LINE_SIGNATURE_SCHEMA = (
    "doc_id BIGINT, line INT, digest BIGINT, size INT, bitmap BINARY, prefix BINARY"
)
_SCREENED_SCHEMA = """doc_id BIGINT, line INT, token INT, block INT, n_blocks INT, size INT, rest INT,
    best_doc_id BIGINT, best_line INT, distance BIGINT"""
_POSTING_FIELDS = [
    ("doc_id", "i8"),
    *[(name, "i4") for name in ("line", "token", "block", "n_blocks", "size", "rest")],
]

# Bitmaps use about one bit per token, capped at this many 64-bit words.
_MAX_BITMAP_WIDTH = 64
_COUNTERS_PER_ROW = 1 << 14
_POSTINGS_PER_GROUP = 200_000
_TOKENS_PER_GROUP = 500_000
_MAX_SPLIT_LISTS = 1 << 21
_NO_CANDIDATE = 1 << 30
# Counts are rounded up to one of these 256 bin edges so that they fit in one byte.
_COUNT_BIN_EDGES = np.append(0, np.floor(2 ** (np.arange(255) / 6))).astype(np.int64)

BlockCounts = Callable[[np.ndarray], np.ndarray]


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, block_postings: int = 2_000
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, adding the original ``n_lines`` and zero-based ``removed_lines``.

    A line is removed if its set of lower-cased words has a Jaccard similarity of at least ``threshold`` with any
    earlier input line, ordered by ``doc_id`` and then position. Lines are split on line feeds and words on ASCII
    whitespace. Blank lines are always kept, long lines are not truncated, and a null text stays null with zero
    lines. Rows with the same id are treated as one document and have the same lines removed; a null id sorts first.
    Other columns pass through, and empty input returns no rows. ``block_postings`` does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_id_and_text(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    unique_lines = _dedup_exact_token_sets(texts, exact_threshold)
    near_duplicates = _find_near_duplicate_lines(
        unique_lines, texts, exact_threshold, block_postings
    )
    retained_lines = (
        unique_lines.join(near_duplicates, _LINE_KEY, "left_anti")
        .groupBy("doc_id")
        .agg(collect_list("line").alias("kept"))
    )

    rows = join_results(docs, store(retained_lines)).withColumn(
        "lines", evaluate_once(split("row.text", "\n"))
    )
    line_indices = transform("lines", lambda _, index: index)
    nonblank_indices = F.filter(
        line_indices, lambda index: btrim(col("lines")[index], lit(" \t\v\f\r")) != ""
    )
    empty_array = array().cast("ARRAY<INT>")
    rows = rows.withColumn(
        "removed_lines",
        coalesce(
            array_except(nonblank_indices, coalesce("kept", empty_array)), empty_array
        ),
    )
    output_lines = transform(
        array_except(line_indices, "removed_lines"), lambda index: col("lines")[index]
    )
    text = when(size("removed_lines") > 0, array_join(output_lines, "\n")).otherwise(
        col("row.text")
    )
    rows = rows.withColumns({"text": text, "n_lines": zeroifnull(array_size("lines"))})
    return unpack_rows(rows, "text", "n_lines", "removed_lines")


def _dedup_exact_token_sets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    token_sketch = _build_frequency_sketch(
        texts.select("text"),
        lambda text: hash_tokens(TokenizedTexts.between_spaces(text)),
    )
    signatures = texts.mapInArrow(
        partial(_compute_line_signatures, commonness=token_sketch, threshold=threshold),
        _LINE_SIGNATURE_SCHEMA,
    )
    signature_cols = ["digest", "size", "bitmap", "prefix"]
    return store(
        signatures.groupBy(*signature_cols)
        .agg(F.min(struct(*_LINE_KEY)).alias("first"))
        .select("first.*", *signature_cols[1:])
    )


def _find_near_duplicate_lines(
    unique_lines: DataFrame, texts: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    prefix_sketch = _build_frequency_sketch(
        unique_lines.select(col("prefix").alias("text")),
        lambda prefixes: get_bytes_and_offsets(prefixes)[0].view("u4"),
    )
    n_postings = int(
        np.bincount(prefix_sketch, minlength=len(_COUNT_BIN_EDGES)) @ _COUNT_BIN_EDGES
    )
    n_groups = max(
        get_shuffle_partitions(texts.sparkSession), n_postings // _POSTINGS_PER_GROUP
    )
    emit_fn = partial(
        _emit_postings,
        _estimate_block_counts(unique_lines, prefix_sketch, block_size),
        n_groups,
        threshold,
    )
    postings = unique_lines.mapInArrow(
        emit_fn, "group BIGINT, width INT, postings BINARY"
    )
    screened = store(
        apply_to_groups(
            postings,
            "group",
            partial(_screen_candidates, threshold=threshold),
            _SCREENED_SCHEMA,
        )
    )
    line_texts = store(_with_line_texts(screened, texts))

    best_candidate = F.min(struct("distance", "best_doc_id", "best_line")).alias("best")
    pairs = (
        screened.filter(col("distance") < _NO_CANDIDATE)
        .groupBy(*_LINE_KEY)
        .agg(best_candidate)
        .select(*_LINE_KEY, "best.*")
    )
    candidate_texts = line_texts.toDF("best_doc_id", "best_line", "best_text")
    pairs = join_lookup(
        pairs.join(line_texts, _LINE_KEY),
        candidate_texts,
        ["best_doc_id", "best_line"],
        "left",
    )
    matched = store(
        pairs.mapInArrow(
            partial(_verify_pairs, threshold=threshold), "doc_id BIGINT, line INT"
        )
    )

    tiles = store(_build_unmatched_tiles(screened, matched, block_size))
    n_groups = max(
        get_shuffle_partitions(texts.sparkSession),
        (tiles.agg(F.sum("size")).first()[0] or 0) // _TOKENS_PER_GROUP,
    )
    grouped_tiles = tiles.join(line_texts, _LINE_KEY).withColumn(
        "group", pmod("tile", lit(n_groups))
    )
    verify_fn = partial(_verify_tiles, threshold=threshold)
    return matched.union(
        apply_to_groups(grouped_tiles, "group", verify_fn, "doc_id BIGINT, line INT")
    )


def _estimate_block_counts(
    unique_lines: DataFrame, prefix_sketch: np.ndarray, block_size: int
) -> BlockCounts:
    """Return a function that maps tokens to the number of blocks in their posting lists.

    A token that occurs in only one prefix may get 0 blocks. Hash collisions increasingly inflate the sketch as the
    corpus grows, so lists estimated to be long are counted exactly. If more than ``_MAX_SPLIT_LISTS`` lists exceed
    the block size, it is doubled until at most that many need splitting.
    """

    def count_upper_bound(tokens: np.ndarray) -> np.ndarray:
        return _COUNT_BIN_EDGES.take(prefix_sketch.take(counter_index(tokens)))

    def count_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in (
            get_bytes_and_offsets(batch["prefix"])[0].view(np.int32)
            for batch in batches
        ):
            frequent_tokens, counts = np.unique(
                tokens[count_upper_bound(tokens) > block_size], return_counts=True
            )
            yield pa.record_batch({"token": frequent_tokens, "n": counts})

    partial_counts = unique_lines.select("prefix").mapInArrow(
        count_frequent_tokens, "token INT, n BIGINT"
    )
    list_lengths = store(
        partial_counts.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > block_size)
    )
    while (
        long_lists := collect_if_small(
            list_lengths.filter(col("n") > block_size), _MAX_SPLIT_LISTS
        )
    ) is None:
        block_size *= 2
    long_lists = long_lists.sort_by("token")
    split_tokens = np.append(long_lists["token"], 2**31)
    block_counts = np.append(-(-long_lists["n"].to_numpy() // block_size), 0)

    def get_block_counts(tokens: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(split_tokens, tokens)
        return np.where(
            split_tokens[indices] == tokens,
            block_counts[indices],
            count_upper_bound(tokens) > 1,
        )

    return get_block_counts


def _with_line_texts(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    lines_by_doc = line_keys.groupBy("doc_id").agg(collect_set("line").alias("wanted"))
    matched_docs = bloom_prefilter(texts, line_keys, "doc_id").join(
        lines_by_doc, "doc_id"
    )
    matched_docs = matched_docs.withColumn("lines", evaluate_once(split("text", "\n")))
    lines = matched_docs.select(
        "doc_id", "lines", explode("wanted").alias("line")
    ).filter("line < size(lines)")
    return lines.select(*_LINE_KEY, expr("lines[line]").alias("text"))


def _build_unmatched_tiles(
    screened: DataFrame, matched: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles, each pairing one block of a posting list with one block of its unmatched (``probe``) lines."""
    unresolved = screened.filter(
        (col("distance") < _NO_CANDIDATE) | (col("n_blocks") > 1)
    )
    probes = unresolved.join(matched, _LINE_KEY, "left_anti")
    part_counts = store(
        probes.groupBy("token").agg(
            ceil(count("*") / block_size).cast("int").alias("n_parts")
        )
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    probe_part = pmod(F.hash(*_LINE_KEY), "n_parts")
    probe_side = join_lookup(probes, part_counts, "token").withColumn(
        "block", explode_range("n_blocks")
    )
    build_side = join_lookup(screened, part_counts, "token").withColumn(
        "part", explode_range("n_parts")
    )
    rows = probe_side.withColumns({"part": probe_part, "probe": lit(True)}).union(
        build_side.withColumn("probe", lit(False))
    )
    return rows.select(
        xxhash64("token", "block", "part").alias("tile"),
        *_LINE_KEY,
        "size",
        "rest",
        "probe",
    ).distinct()


def _build_frequency_sketch(
    rows: DataFrame, extract_tokens: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Build a fixed-size sketch of binned token counts over ``text``. Hash collisions can only inflate counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_COUNTERS, np.uint32)
        for batch in split_batches(batches):
            np.add.at(
                counts, counter_index(extract_tokens(batch["text"])), np.uint32(1)
            )
        nonzero_indices = np.flatnonzero(counts)
        part_starts = find_run_starts(nonzero_indices // _COUNTERS_PER_ROW)
        entries = to_binary_array(
            nonzero_indices << 32 | counts[nonzero_indices],
            np.append(part_starts, len(nonzero_indices)),
        )
        yield pa.record_batch(
            {
                "part": nonzero_indices[part_starts] // _COUNTERS_PER_ROW,
                "entries": entries,
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_COUNTERS, np.int64)
        parts = set()
        for batch in batches:
            entries = get_bytes_and_offsets(batch["entries"])[0].view(np.int64)
            np.add.at(totals, entries >> 32, entries & 0xFFFFFFFF)
            parts.update(batch["part"].to_pylist())
        for part in parts:
            count_bins = np.searchsorted(
                _COUNT_BIN_EDGES[:-1], totals.reshape(-1, _COUNTERS_PER_ROW)[part]
            )
            yield pa.record_batch(
                {"part": [part], "steps": [count_bins.astype(np.uint8).tobytes()]}
            )

    partial_counts = rows.mapInArrow(
        count_partition, "part BIGINT, entries BINARY"
    ).repartition("part")
    sketch = np.zeros(N_COUNTERS, np.uint8)
    for part, count_bins in partial_counts.mapInArrow(
        merge_counts, "part BIGINT, steps BINARY"
    ).collect():
        sketch.reshape(-1, _COUNTERS_PER_ROW)[part] = np.frombuffer(
            count_bins, np.uint8
        )
    return sketch


def _bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(
        1 << np.frexp((sizes - 1) // 64)[1].astype(np.int64), _MAX_BITMAP_WIDTH
    )


def _explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 22):
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = lines.value_lengths().to_numpy()
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), line_counts)
        line_indices = concat_ranges(0, line_counts).astype(np.int32)
        yield pa.record_batch(
            {"doc_id": doc_ids, "line": line_indices, "text": lines.flatten()}
        )


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], commonness: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for lines in split_batches(_explode_lines(batches)):
        token_sets = TokenSets.of(lines["text"], commonness)
        sizes = token_sets.sizes
        widths = _bitmap_widths(token_sets.sizes)
        prefix_lengths = np.minimum(
            sizes - min_candidate_size(sizes, threshold) + 1, sizes
        )
        prefixes = token_sets.tokens[
            concat_ranges(token_sets.offsets[:-1], prefix_lengths)
        ].astype(np.uint32)
        signatures = {
            "doc_id": lines["doc_id"],
            "line": lines["line"],
            "digest": np.diff(
                np.cumulative_sum(mix64(token_sets.tokens), include_initial=True)[
                    token_sets.offsets
                ]
            ).view(np.int64),
            "size": sizes.astype(np.int32),
            "bitmap": to_binary_array(
                token_sets.bitmaps(widths), lengths_to_offsets(widths)
            ),
            "prefix": to_binary_array(prefixes, lengths_to_offsets(prefix_lengths)),
        }
        yield pa.record_batch(signatures).filter(sizes > 0)


def _posting_dtype(width: int) -> np.dtype:
    return np.dtype([*_POSTING_FIELDS, ("bitmap", "u8", (width,))])


def _emit_postings(
    n_blocks: BlockCounts,
    n_groups: int,
    threshold: Fraction,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield postings packed by group.

    A pair is compared at the bitmap width of its smaller set, so a line may be emitted at several widths.
    """
    for batch in batches:
        sizes = batch["size"].to_numpy().astype(np.int64)
        full_widths = _bitmap_widths(sizes)
        min_widths = _bitmap_widths(min_candidate_size(sizes, threshold))
        for full_width in np.unique(full_widths).tolist():
            for width in (1 << power for power in range(full_width.bit_length())):
                lines = batch.filter(
                    (full_widths == full_width) & (min_widths <= width)
                )
                if len(lines):
                    yield _pack_by_group(
                        _build_postings(lines, width, n_blocks), width, n_groups
                    )


def _build_postings(
    lines: pa.RecordBatch, width: int, n_blocks: BlockCounts
) -> np.ndarray:
    (tokens, offsets), (bitmaps, _) = get_bytes_and_offsets(
        lines["prefix"]
    ), get_bytes_and_offsets(lines["bitmap"])
    postings = np.zeros(len(lines), _posting_dtype(width))
    prefix_lengths = np.diff(offsets) // 4
    for name in (*_LINE_KEY, "size"):
        postings[name] = lines[name].to_numpy()
    postings["bitmap"] = np.bitwise_xor.reduce(
        bitmaps.view(np.uint64).reshape(len(lines), -1, width), axis=1
    )
    postings["block"] = (
        mix64(
            postings["doc_id"].view(np.uint64) * GOLDEN_RATIO_64
            + postings["line"].astype(np.uint64)
        )
        >> 33
    )

    postings = np.repeat(postings, prefix_lengths)
    postings["token"], postings["rest"] = tokens.view(np.int32), postings[
        "size"
    ] - concat_ranges(0, prefix_lengths)
    postings["n_blocks"] = n_blocks(postings["token"])
    postings = postings.compress(postings["n_blocks"] > 0)
    postings["block"] %= postings["n_blocks"]
    return postings


def _posting_list_key(postings: np.ndarray) -> np.ndarray:
    return postings["token"].astype(np.int64) << 32 | postings["block"]


def _pack_by_group(postings: np.ndarray, width: int, n_groups: int) -> pa.RecordBatch:
    group_ids = (mix64(_posting_list_key(postings).view(np.uint64)) % n_groups).astype(
        np.min_scalar_type(n_groups)
    )
    order = group_ids.argsort(kind="stable")
    group_starts = find_run_starts(group_ids[order])
    return pa.record_batch(
        {
            "group": group_ids[order[group_starts]].astype(np.int64) + width * n_groups,
            "width": np.full(len(group_starts), width, np.int32),
            "postings": to_binary_array(
                postings.take(order), np.append(group_starts, len(order))
            ),
        }
    )


def _order_pairs_by_rank(
    ranks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    swap = ranks[left] < ranks[right]
    return np.where(swap, right, left), np.where(swap, left, right)


def _corpus_ranks(doc_ids: np.ndarray, line_indices: np.ndarray) -> np.ndarray:
    """Return integer sort keys that order lines by document id and then position."""
    return np.unique(doc_ids, return_inverse=True)[1] << 32 | line_indices


def _screen_candidates(
    group: pa.RecordBatch, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return the postings in a candidate pair or a multi-block list, each with its nearest earlier candidate."""
    width = group["width"][0].as_py()
    postings = get_bytes_and_offsets(group["postings"])[0].view(_posting_dtype(width))
    sizes = postings["size"]
    ranks = _corpus_ranks(postings["doc_id"], postings["line"])
    keep_mask, nearest = postings["n_blocks"] > 1, np.full(
        len(postings), _NO_CANDIDATE << 32
    )
    list_keys = _posting_list_key(postings)
    suffix_lengths = postings["rest"]
    may_be_smaller = _bitmap_widths(sizes) == width
    for *pair, distances in generate_candidate_pairs(
        list_keys, sizes, suffix_lengths, postings["bitmap"], threshold, may_be_smaller
    ):
        is_distinct = ranks[pair[0]] != ranks[pair[1]]
        later, earlier = _order_pairs_by_rank(
            ranks, pair[0][is_distinct], pair[1][is_distinct]
        )
        keep_mask[later] = keep_mask[earlier] = True
        np.minimum.at(nearest, later, distances[is_distinct] << 32 | earlier)
    nearest = nearest[keep_mask]
    best_keys = {
        f"best_{name}": postings[name][nearest & 0xFFFFFFFF] for name in _LINE_KEY
    }
    return {
        **{name: postings[name][keep_mask] for name, _ in _POSTING_FIELDS},
        **best_keys,
        "distance": nearest >> 32,
    }


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for pairs in split_batches(batches):
        token_sets = TokenSets.of(pa.concat_arrays([pairs["text"], pairs["best_text"]]))
        indices = np.arange(len(pairs))
        yield pairs.select(_LINE_KEY).filter(
            token_sets.similar(indices, indices + len(pairs), threshold)
        )


def _verify_tiles(group: pa.RecordBatch, threshold: Fraction) -> dict[str, np.ndarray]:
    """Return the keys of probe lines that are near-duplicates of an earlier line in one of their tiles."""
    token_sets = TokenSets.of(group["text"])
    is_probe = group["probe"].to_numpy(zero_copy_only=False)
    ranks = np.unique(
        _corpus_ranks(*[group[name].to_numpy() for name in _LINE_KEY]),
        return_inverse=True,
    )[1]
    bitmaps = token_sets.bitmaps(np.full(len(group), 8)).reshape(-1, 8)
    is_matched = np.zeros(len(group), bool)
    for *pair, _ in generate_candidate_pairs(
        group["tile"].to_numpy(),
        token_sets.sizes,
        group["rest"].to_numpy(),
        bitmaps,
        threshold,
    ):
        later, earlier = _order_pairs_by_rank(ranks, *pair)
        needs_check = (
            is_probe[later]
            & ~is_probe[earlier]
            & (ranks[later] != ranks[earlier])
            & ~is_matched[ranks[later]]
        )
        later = later[needs_check]
        earlier = earlier[needs_check]
        is_matched[ranks[later[token_sets.similar(later, earlier, threshold)]]] = True
    return {
        name: group[name].to_numpy()[is_probe & is_matched[ranks]] for name in _LINE_KEY
    }

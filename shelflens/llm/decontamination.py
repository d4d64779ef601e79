"""Detect benchmark items in training documents using BM25 retrieval followed by n-gram overlap verification.

Each item, and separately its question, is indexed as *entries* of at most 64 words. Items are also indexed as
overlapping 24-word *snippets*, so that partial quotations score well. Documents are split into 128-word passages with
a stride of 64, so a quoted entry is fully contained in one passage. Each passage is a query: block-max WAND retrieves
all entries above the threshold, and only their items are verified. The index is shipped with the tasks, so the corpus
is never shuffled. A benchmark too large for one index is split into shards that share term statistics, and the corpus
is searched against each shard in turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    substr,
    xxhash64,
)

from shelflens.llm.arrays import (
    to_list_array,
    elements_of,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_bytes,
)
from shelflens.llm.bm25 import Bm25Index, Matches, idf
from shelflens.llm.tables import document_text, pack_rows, store, unpack_rows
from shelflens.llm.words import TokenizedTexts, compute_ngram_hashes

WORDS_PER_ENTRY = 64
# Every 13-gram is fully contained in one snippet.
SNIPPET_WORDS, SNIPPET_STEP = 24, 12

_LEAK_METRICS = "bm25", "question_overlap", "answer_overlap"
_LEAKS_TYPE = f"ARRAY<STRUCT<item_id: BIGINT, {', '.join(f'{name}: DOUBLE' for name in _LEAK_METRICS)}>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_LEAK_METRICS, pa.float64())})
)

Overlaps = list[float | None]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item is *retrieved* if any passage reaches a fraction ``min_bm25`` of the maximum possible BM25 score for one of
    its entries or snippets. The highest such fraction is the leak's score. A lower threshold detects more fragmented
    quotations.

    A word in a retrieved item *overlaps* if it is part of an n-gram of ``run_words`` words that also occurs in the
    document. The item has leaked if the overlap ratio reaches ``min_overlap`` for its question, its question and
    answer combined, or one entry of either. That segment must have at least ``min_words`` words, since shorter ones
    match by chance. The item has also leaked if the document contains ``verbatim_words`` consecutive words from it.
    An item shorter than ``min_words`` has leaked if its words exactly match one or more complete, consecutive lines.

    ``index_words`` controls the size of each index shard and does not affect results.
    """

    min_bm25: float = 0.4
    run_words: int = 3
    min_overlap: float = 0.6
    min_words: int = 8
    index_words: int = 500_000
    verbatim_words: int = 13

    def __post_init__(self) -> None:
        if self.verbatim_words < self.run_words:
            raise ValueError("verbatim_words must be at least run_words.")


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) into (item_id, question, answer).

    If the text has several sentences or lines, the last one is the answer. Otherwise the answer is empty.
    """
    text = regexp_replace(document_text(), r"(?<!\s)\s+\z", "")
    question = regexp_extract(text, r"(?s)\A(.*(?:[.?!:]\s|\n)|.*)", 1)
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def with_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` array with the (item_id, bm25, question_overlap, answer_overlap) of each item found in the text.

    ``items`` has the columns (item_id, question, answer), and leaks are sorted by item id. Words are case-insensitive
    alphanumeric sequences. A null text, question or answer is treated as empty, and an empty question or answer has a
    null overlap. Items are deduplicated, and no leaks are reported if there are none. Every document row, including
    duplicates, is searched independently and in full. Other columns are preserved, except for an existing ``leaks``
    column, and empty input produces no rows.
    """
    return unpack_rows(_search_all_indexes(docs, items, rule), "leaks")


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return, unchanged, the rows of ``docs`` for which ``with_leaks`` finds no leaks."""
    return unpack_rows(_search_all_indexes(docs, items, rule).where(size("leaks") == 0))


def _search_all_indexes(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    words = concat("question", "answer")
    hash_words_udf = arrow_udf(_hash_words, "ARRAY<BIGINT>")
    hashed_cols = [
        hash_words_udf(document_text(name)).alias(name)
        for name in ("question", "answer")
    ]
    items = items.select(col("item_id").cast("long"), *hashed_cols).where(
        size(words) > 0
    )
    items = store(
        items.select(
            "item_id", words.alias("words"), size("question").alias("n_question")
        ).distinct()
    )
    length = size("words")
    n_items, n_words, n_entries = items.agg(
        count("*"), F.sum(length), F.sum(ceil(length / WORDS_PER_ENTRY))
    ).first()

    packed_df = pack_rows(docs, leaks=array().cast(_LEAKS_TYPE))
    n_shards = n_words // rule.index_words + 1 if n_items else 0
    for shard_id in range(n_shards):
        flagged_df = items.withColumn(
            "here", pmod(xxhash64("item_id", "words"), lit(n_shards)) == shard_id
        )
        shard_items = flagged_df.where("here").toArrow().sort_by("item_id")
        if not len(shard_items):
            continue
        postings = flagged_df.select(
            explode(array_distinct("words")).alias("term"), "here"
        )
        term_stats = (
            postings.groupBy("term")
            .agg(count("*").alias("n"), bool_or("here").alias("here"))
            .where("here")
        )
        finder = _LeakFinder(
            shard_items, term_stats.toArrow(), n_items, n_words / n_entries, rule
        )
        packed_df = store(packed_df) if shard_id else packed_df
        packed_df = packed_df.withColumn(
            "leaks",
            sort_array(concat("leaks", finder.leaks_in(document_text("row.text")))),
        )
    return packed_df


def _hash_words(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.alphanumeric(texts)
    return to_list_array(tokens.hashes().view(np.int64), tokens.offsets)


def _find_shared_ngrams(
    word_hashes: np.ndarray, n: int, sorted_ngrams: np.ndarray
) -> np.ndarray:
    """Return the start positions of the n-grams in ``word_hashes`` whose hashes occur in ``sorted_ngrams``."""
    ngrams = compute_ngram_hashes(word_hashes, n)
    return np.flatnonzero(
        np.searchsorted(sorted_ngrams, ngrams)
        < np.searchsorted(sorted_ngrams, ngrams, "right")
    )


def _line_start_mask(tokens: TokenizedTexts) -> np.ndarray:
    """Return a mask of the word positions that start a line or a text, including the position after the last word."""
    is_line_start = np.zeros(len(tokens.starts) + 1, bool)
    line_breaks = np.flatnonzero(
        (tokens.data == ord("\n")) | (tokens.data == ord("\r"))
    )
    is_line_start[tokens.offsets] = is_line_start[
        np.searchsorted(tokens.starts, line_breaks)
    ] = True
    return is_line_start


class _LeakFinder:
    """A BM25 index over one shard of benchmark items, plus their word hashes for verifying candidates."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        n_items: int,
        mean_length: float,
        rule: LeakRule,
    ):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.n_question = items["n_question"].to_numpy()
        words, self.offsets = elements_of(items["words"])
        self.words = words.view(np.uint64)
        self.terms = pd.Index(terms["term"].to_numpy().view(np.uint64))

        lengths = np.diff(self.offsets)
        question_items = np.flatnonzero(
            (self.n_question >= rule.min_words) & (self.n_question < lengths)
        )
        item_of_segment = np.insert(
            np.arange(len(items)), question_items, question_items
        )
        segment_lengths = np.insert(
            lengths, question_items, self.n_question[question_items]
        )
        n_entries = -(-segment_lengths // WORDS_PER_ENTRY)
        segment_of_entry = lengths_to_parent_indices(n_entries)
        item_of_entry = item_of_segment[segment_of_entry]
        entry_lengths = (
            segment_lengths[segment_of_entry] + concat_ranges(0, n_entries)
        ) // n_entries[segment_of_entry]
        positions = concat_ranges(self.offsets[item_of_segment], segment_lengths)
        entry_starts = (
            positions[lengths_to_offsets(entry_lengths)[:-1]]
            - self.offsets[item_of_entry]
        )
        self.entry_spans = np.column_stack([entry_starts, entry_starts + entry_lengths])
        self.entry_offsets = lengths_to_offsets(np.bincount(item_of_entry))

        max_snippet_start = lengths - SNIPPET_WORDS
        n_snippets = np.where(
            max_snippet_start > 0, -(-max_snippet_start // SNIPPET_STEP) + 1, 0
        )
        item_of_snippet = lengths_to_parent_indices(n_snippets)
        snippet_lengths = np.full(n_snippets.sum(), SNIPPET_WORDS)
        snippet_starts = np.minimum(
            concat_ranges(0, n_snippets) * SNIPPET_STEP,
            max_snippet_start[item_of_snippet],
        )
        positions = np.append(
            positions,
            concat_ranges(
                self.offsets[item_of_snippet] + snippet_starts, snippet_lengths
            ),
        )
        term_ids = self.terms.get_indexer(self.words[positions])
        idfs = idf(terms["n"].to_numpy(), n_items)
        self.index = Bm25Index(
            term_ids, np.append(entry_lengths, snippet_lengths), idfs, mean_length
        )
        self.item_of_entry = np.append(item_of_entry, item_of_snippet)

    def leaks_in(self, text: Column) -> Column:
        def search(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    leaks
                    for batch in slice_by_bytes(texts)
                    for leaks in self._search(texts[batch])
                ],
                _LEAKS_ARROW_TYPE,
            )

        return arrow_udf(search, _LEAKS_TYPE)(text)

    def _search(self, texts: pa.Array) -> list[list[tuple]]:
        tokens = TokenizedTexts.alphanumeric(texts)
        rule = self.rule
        hashes = tokens.hashes()
        candidates = defaultdict(dict)
        for matches in self._retrieve(tokens, hashes):
            for doc_idx, item_idx, score in zip(
                *[column.tolist() for column in matches]
            ):
                candidates[doc_idx][item_idx] = max(
                    min(score, 1.0), candidates[doc_idx].get(item_idx, 0.0)
                )

        leaks = [[] for _ in range(len(texts))]
        line_starts = _line_start_mask(tokens)
        for doc_idx, scores in candidates.items():
            start, stop = tokens.offsets[doc_idx : doc_idx + 2]
            doc_words, doc_line_starts = (
                hashes[start:stop],
                line_starts[start : stop + 1],
            )
            doc_ngrams = [
                np.sort(compute_ngram_hashes(doc_words, n))
                for n in (rule.run_words, rule.verbatim_words)
            ]
            for item_idx, score in scores.items():
                is_short = self.offsets[item_idx + 1] - self.offsets[item_idx] < max(
                    rule.min_words, rule.run_words
                )
                if overlaps := (
                    self._verify_lines(item_idx, doc_words, doc_line_starts)
                    if is_short
                    else self._verify(item_idx, *doc_ngrams)
                ):
                    leaks[doc_idx].append((self.item_ids[item_idx], score, *overlaps))
        return leaks

    def _retrieve(
        self, tokens: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[Matches]:
        """Yield batches of (document index, item index, score) for each passage-entry pair reaching the threshold."""
        terms = self.terms.get_indexer(hashes)
        positions, terms = np.flatnonzero(terms >= 0), terms[terms >= 0]
        doc_indices = tokens.owners[positions]
        n_passages = np.maximum((tokens.counts - 1) // WORDS_PER_ENTRY, 1)
        last_passage = (np.cumsum(n_passages) - 1)[doc_indices]
        first_passage = last_passage - n_passages[doc_indices] + 1
        current_passage = (
            first_passage + (positions - tokens.offsets[doc_indices]) // WORDS_PER_ENTRY
        )
        passages = np.minimum(current_passage, last_passage), np.maximum(
            current_passage - 1, first_passage
        )
        pairs = np.sort(np.concatenate([passage << 32 | terms for passage in passages]))
        pairs = pairs[find_run_starts(pairs)]

        doc_of_passage = lengths_to_parent_indices(n_passages)
        for matched_passages, entries, scores in self.index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self.rule.min_bm25
        ):
            yield doc_of_passage[matched_passages], self.item_of_entry[entries], scores

    def _verify(
        self, item_idx: int, doc_ngrams: np.ndarray, verbatim_ngrams: np.ndarray
    ) -> Overlaps | None:
        """Check an item against a document's sorted n-gram hashes. Return its overlaps if it leaked, otherwise None."""
        item_words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
        rule = self.rule
        overlap_mask = np.zeros(len(item_words), bool)
        overlap_mask[
            _find_shared_ngrams(item_words, rule.run_words, doc_ngrams)[:, None]
            + np.arange(rule.run_words)
        ] = True
        spans = self.entry_spans[
            self.entry_offsets[item_idx] : self.entry_offsets[item_idx + 1]
        ]
        segments = (
            overlap_mask[: self.n_question[item_idx]],
            overlap_mask,
            *[overlap_mask[start:stop] for start, stop in spans],
        )
        meets_min_overlap = any(
            len(segment) >= rule.min_words and segment.mean() >= rule.min_overlap
            for segment in segments
        )
        if meets_min_overlap or len(
            _find_shared_ngrams(item_words, rule.verbatim_words, verbatim_ngrams)
        ):
            return self._overlaps(item_idx, overlap_mask)
        return None

    def _verify_lines(
        self, item_idx: int, doc_words: np.ndarray, line_starts: np.ndarray
    ) -> Overlaps | None:
        """Return full overlaps if a short item exactly matches one or more complete lines, otherwise None."""
        item_words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
        positions = np.flatnonzero(
            compute_ngram_hashes(doc_words, len(item_words))
            == compute_ngram_hashes(item_words, len(item_words))
        )
        if (line_starts[positions] & line_starts[positions + len(item_words)]).any():
            return self._overlaps(item_idx, np.ones(len(item_words), bool))
        return None

    def _overlaps(self, item_idx: int, overlap_mask: np.ndarray) -> Overlaps:
        return [
            segment.mean() if len(segment) else None
            for segment in np.split(overlap_mask, [self.n_question[item_idx]])
        ]

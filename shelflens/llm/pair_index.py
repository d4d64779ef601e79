"""An inverted index of the token pairs aligned between two tokenizers, for migrating a model to another vocabulary.

Each task splits its documents into *segments* of bounded size and numbers them within each segment, so bitmaps are
dense regardless of the document ids. A pair's *posting* in a segment is a compressed bitmap of its documents, with
multiplicity planes that hold its link count in each. Partial bitmaps are OR-merged and popcounted within the task.
Segments are disjoint, so Spark sums their popcounts to get corpus-wide counts. These counts are joined back to the
postings, whose planes are used to compute per-document scores.

Texts are tokenised once and never shuffled. Even a pair that occurs in every document has only one row per segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelflens.llm.arrays import ColumnArrays, slice_by_cost, slice_by_bytes
from shelflens.llm.bitmaps import MAX_DOCUMENTS, Bitmaps
from shelflens.llm.tables import apply_to_groups, document_text, store
from shelflens.llm.token_alignment import SIZE_COLUMNS, Alignment, TokenizerPair
from shelflens.operators.joins import join_lookup
from shelflens.sizing import broadcast_small

_PAIR = ["a_id", "b_id"]
_PLACE = ["segment", "number"]
# Documents and postings are written by the same task into one table, so a retry cannot number them differently.
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*_PLACE, "doc_id", *SIZE_COLUMNS, *_PAIR, "n_docs"], pa.int64()
        ),
        "groups": pa.string(),
        **dict.fromkeys(["bitmap", "planes"], pa.binary()),
    }
)


@dataclass(frozen=True)
class PairIndex:
    """An inverted index of token pairs, held in three materialised tables.

    - ``documents``: segment, number, doc_id, n_a, n_b, n_groups, n_links, and the requested detail columns.
    - ``postings``: segment, a_id, b_id, bitmap, planes.
    - ``pairs``: a_id, b_id, n_docs, n_links, and is_best: whether the pair has the highest n_docs for its a_id.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    def scores(self) -> DataFrame:
        """Return ``documents`` with two score columns.

        ``n_best`` counts the document's links that belong to best pairs, and ``count_sum`` sums ``n_docs`` over its links.
        """
        # Join only the keys to the counts. The planes are combined with the counts per segment, so they are shuffled once.
        counts = join_lookup(
            self.postings.select("segment", *_PAIR), self.pairs.drop("n_links"), _PAIR
        )
        counts_and_planes = counts.unionByName(
            self.postings.drop("bitmap"), allowMissingColumns=True
        )
        keyed = counts_and_planes.withColumn("lot", xxhash64("segment"))
        doc_scores = apply_to_groups(
            keyed,
            "lot",
            _score_segment,
            "segment LONG, number LONG, n_best LONG, count_sum LONG",
        )
        return (
            self.documents.join(doc_scores, _PLACE, "left")
            .fillna(0, ["n_best", "count_sum"])
            .drop(*_PLACE)
        )

    def documents_linking(self, a_id: int, b_id: int) -> DataFrame:
        """Return the rows of ``documents`` in which these two token ids are linked."""
        postings = self.postings.where((col("a_id") == a_id) & (col("b_id") == b_id))
        doc_keys = postings.select("segment", "bitmap").mapInArrow(
            _explode_postings, "segment LONG, number LONG"
        )
        return self.documents.join(doc_keys, _PLACE, "left_semi").drop(*_PLACE)


def build_pair_index(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    details: Sequence[Column | str] = ("groups",),
    segment_bytes: int = 16 << 20,
) -> PairIndex:
    """Tokenise each text, prefixed with a space, with both tokenizers, then align the tokens and index the linked pairs.

    ``details`` are extra columns stored with each document. They may reference its counts and ``groups``, the aligned
    token ids formatted as ``a1,a2|b1;a3|b2,b3``, which is about four times as long as the text. ``segment_bytes`` does
    not affect results.

    A text that is null, empty, or not reproduced exactly by both tokenizers has no tokens: its counts are zero and
    ``groups`` is empty. A text longer than ``segment_bytes`` gets its own segment. All pairs tied for best are marked
    as best. Every row counts as a document regardless of its id, so duplicate rows are counted separately. Other
    columns are ignored, and empty input produces empty tables.
    """
    n_bytes = len(tokenizers.byte_level) + len(tokenizers.sentencepiece)
    tokenizers_bc = broadcast_small(
        docs.sparkSession, vars(tokenizers), n_bytes, "tokenizer files"
    )
    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    rows = texts.mapInArrow(
        partial(_index, tokenizers=tokenizers_bc, segment_bytes=segment_bytes),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    document_struct = when(
        col("number").isNotNull(), struct("doc_id", *SIZE_COLUMNS, *details)
    ).alias("document")
    rows = store(
        rows.select(
            *_PLACE, document_struct, *_PAIR, "n_docs", "n_links", "bitmap", "planes"
        )
    )

    postings = rows.where("number IS NULL")
    counts = postings.groupBy(*_PAIR).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")
    )
    # Each a_id window partition is bounded by the vocabulary size of tokenizer B.
    pairs = store(
        counts.withColumn(
            "is_best", expr("n_docs = max(n_docs) OVER (PARTITION BY a_id)")
        )
    )
    documents = rows.where("number IS NOT NULL").select(*_PLACE, "document.*")
    return PairIndex(
        documents, postings.select("segment", *_PAIR, "bitmap", "planes"), pairs
    )


def _index(
    batches: Iterator[pa.RecordBatch], tokenizers: Broadcast, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoders = TokenizerPair(**tokenizers.value).encoders()
    min_doc_cost = -(-segment_bytes // MAX_DOCUMENTS)
    segments = (
        batch[rows]
        for batch in batches
        for rows in slice_by_cost(
            np.maximum(pc.binary_length(batch["text"]).to_numpy(), min_doc_cost),
            segment_bytes,
        )
    )
    for segment, batch in enumerate(
        segments, start=TaskContext.get().partitionId() << 32
    ):
        yield from _index_segment(segment, batch, Alignment(batch["text"], encoders))


def _index_segment(
    segment: int, batch: pa.RecordBatch, alignment: Alignment
) -> Iterator[pa.RecordBatch]:
    partial_planes, n_pairs = [], len(alignment.pairs)
    for rows in slice_by_bytes(batch["text"]):
        doc_numbers = np.arange(rows.start, rows.stop)
        yield _build_record_batch(
            segment,
            number=doc_numbers,
            doc_id=batch["doc_id"][rows],
            **alignment.describe(rows),
        )
        partial_planes.append(Bitmaps.of_counts(*alignment.links(rows), n_pairs))

    planes = Bitmaps.union(partial_planes, n_pairs)
    bitmaps, (a_ids, b_ids) = planes.flattened(), np.divmod(alignment.pairs, 1 << 32)
    counts = {"n_docs": bitmaps.popcounts(), "n_links": planes.popcounts()}
    yield _build_record_batch(
        segment,
        a_id=a_ids,
        b_id=b_ids,
        **counts,
        bitmap=bitmaps.to_arrow(),
        planes=planes.to_arrow(),
    )


def _build_record_batch(
    segment: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        schema=_INDEX_SCHEMA,
    )


def _score_segment(rows: pa.RecordBatch) -> ColumnArrays:
    """Score the documents of one segment. Expects two rows per pair: one with its planes and one with its counts."""
    rows = rows.sort_by([(name, "ascending") for name in _PAIR])
    planes, n_best, count_sum = rows["planes"].drop_null(), *np.zeros(
        (2, MAX_DOCUMENTS), np.int64
    )
    is_best, n_docs = (
        rows[name].drop_null().to_numpy(zero_copy_only=False)
        for name in ("is_best", "n_docs")
    )
    for chunk in slice_by_bytes(planes):
        pair_indices, doc_numbers, n_links = Bitmaps.from_arrow(planes[chunk]).members()
        np.add.at(n_best, doc_numbers, n_links * is_best[chunk][pair_indices])
        np.add.at(count_sum, doc_numbers, n_links * n_docs[chunk][pair_indices])
    linked_docs = np.flatnonzero(count_sum)
    segment = np.full(len(linked_docs), rows["segment"][0].as_py())
    return {
        "segment": segment,
        "number": linked_docs,
        "n_best": n_best[linked_docs],
        "count_sum": count_sum[linked_docs],
    }


def _explode_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for postings in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["bitmap"])
    ):
        posting_indices, doc_numbers, _ = Bitmaps.from_arrow(
            postings["bitmap"]
        ).members()
        yield pa.record_batch(
            {
                "segment": postings["segment"].take(posting_indices),
                "number": doc_numbers,
            }
        )

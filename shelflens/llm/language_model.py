"""Document likelihood under a unigram subword model, marginalised over all segmentations (Kudo, 2018).

The model uses a fixed, pretrained vocabulary. Its scores weight the segmentations and can be adapted to a corpus by
expectation-maximisation (EM). Pieces never cross word boundaries, so a document's lattice is the concatenation of its
word lattices, and EM needs only the corpus word counts. The same counts provide a word-level baseline.

Text is split on ASCII whitespace and A-Z is lower-cased. An end token is appended to every text, even if null or empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from shelflens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_batches,
    slice_by_bytes,
)
from shelflens.llm.lattice import Lattice, PieceTrie
from shelflens.llm.tables import document_text, store
from shelflens.operators.joins import join_lookup
from shelflens.sizing import get_shuffle_partitions

# Words are never empty, so the empty string can represent the end token, both as a word and as a piece.
END_TOKEN = ""

_PARTIAL_SCORES_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, score DOUBLE,
    n_frequent BIGINT, frequent_logs DOUBLE, rare ARRAY<STRING>"""
_SLICE_BYTES = 8 << 20
_MAX_FREQUENT_WORD_LENGTH = 64
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces and their natural log probabilities. A space marks a word start; piece 0 is the end token."""

    spellings: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> PieceModel:
        """Normalise log scores, adding the end token and missing bytes at the minimum score so any text is covered."""
        min_score = min(scores.values())
        all_scores = {
            END_TOKEN.encode(): min_score,
            **{bytes([byte]): min_score for byte in range(256)},
            **scores,
        }
        log_scores = np.array(list(all_scores.values()))
        return cls(tuple(all_scores), log_scores - np.logaddexp.reduce(log_scores))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load a SentencePiece model. Unigram scores are log probabilities; BPE ranks are converted by Zipf's law."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls.of(
            {piece: score for piece, score in scores.items() if b" " not in piece[1:]}
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return materialised (word, n) counts over all rows of ``docs``. The end token is counted once per row."""
    partial_counts = docs.select(document_text().alias("text")).mapInArrow(
        _count_tokens, "word STRING, n BIGINT"
    )
    return store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def adapt(
    model: PieceModel,
    word_counts: DataFrame,
    passes: int = 3,
    prior_weight: float = 1000.0,
) -> PieceModel:
    """Re-estimate piece probabilities by EM, with ``model`` as a prior worth ``prior_weight`` pseudo-counts."""
    trie = PieceTrie.of(model.spellings)
    log_probs = model.log_probs
    words = word_counts.select(col("word").alias("text"), "n").repartition(
        get_shuffle_partitions(word_counts.sparkSession)
    )
    for _ in range(passes):
        partial_counts = words.mapInArrow(
            partial(_compute_expected_counts, trie=trie, log_probs=log_probs),
            "piece BIGINT, n DOUBLE",
        )
        totals = partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = prior_weight * np.exp(model.log_probs)
        counts[totals["piece"].to_numpy()] += totals["n"].to_numpy()
        log_probs = np.log(counts / counts.sum())
    return PieceModel(model.spellings, log_probs)


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    word_counts: DataFrame,
    n_frequent: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 marginal probability of the text under ``model``. ``base_score`` is its log10 probability
    under a word-level unigram model, with add-0.5 smoothing over the known words and one unknown word; it is 0 if
    ``word_counts`` is empty. Texts are not truncated, and each row is scored independently, including duplicates.
    Other columns are ignored, and empty input returns no rows. The forward pass takes one step per byte of a word,
    so text without whitespace costs about five seconds per megabyte.

    Up to ``n_frequent`` frequent words are scored once and shipped in the task closure. Only the remaining words are
    joined, which avoids skewed join keys and keeps the shuffle small.
    """
    n_train_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum("n")), count("*")
    ).first()
    marginals = partial(
        _log10_marginals, trie=PieceTrie.of(model.spellings), log_probs=model.log_probs
    )
    marginal_col = arrow_udf(lambda words: pa.array(marginals(words)), "double")("word")
    frequent = (
        _most_frequent_words(word_counts, n_frequent)
        .withColumn("marginal", marginal_col)
        .toArrow()
        .combine_chunks()
    )
    score_fn = partial(_score_batches, marginals=marginals, frequent=frequent)
    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    partial_scores = store(
        texts.mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    rare_words = join_lookup(
        partial_scores.select("row", explode("rare").alias("word")),
        word_counts,
        "word",
        "left",
    )
    rare_totals = rare_words.groupBy("row").agg(
        count("n").alias("n_rare"),
        F.sum(log10(zeroifnull("n") + _PSEUDO_COUNT)).alias("rare_logs"),
    )
    log_total = math.log10(n_train_tokens + _PSEUDO_COUNT * (vocab_size + 1))
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("frequent_logs") + zeroifnull("rare_logs") - col("n_tokens") * log_total
        ).alias("base_score"),
        "score",
    )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words, using a histogram cutoff to avoid a global sort."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    count_bin = floor(8 * log2("n")).alias("level")
    histogram = sorted(short_words.groupBy(count_bin).count().collect(), reverse=True)
    bins_within_limit = [
        row.level
        for row, n_words in zip(histogram, accumulate(n for _, n in histogram))
        if n_words <= limit
    ]
    return short_words.filter(count_bin >= min(bins_within_limit, default=math.inf))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts, without end tokens, and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return (
        words.filter(is_nonempty),
        lengths_to_parent_indices(word_lists.value_lengths().to_numpy())[is_nonempty],
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        word_counts = pa.record_batch(
            pc.value_counts(_tokenize(batch["text"])[0]).flatten(), ["word", "n"]
        )
        yield word_counts
        yield pa.record_batch([[END_TOKEN], [len(batch)]], schema=word_counts.schema)


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(log_probs))
    for batch in split_batches(batches):
        is_end = pc.equal(batch["text"], END_TOKEN).to_numpy(zero_copy_only=False)
        counts[0] += batch["n"].to_numpy()[is_end].sum()
        counts += Lattice(batch["text"], trie).expected_counts(
            log_probs, batch["n"].to_numpy() * ~is_end
        )
    piece_ids = np.flatnonzero(counts)
    yield pa.record_batch({"piece": piece_ids, "n": counts[piece_ids]})


def _log10_marginals(
    tokens: pa.Array, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    log_marginals = np.empty(len(tokens))
    for row_slice in slice_by_bytes(tokens, 1 << 20):
        log_marginals[row_slice] = Lattice(tokens[row_slice], trie).log_marginals(
            log_probs
        )
    return np.where(
        pc.equal(tokens, END_TOKEN).to_numpy(zero_copy_only=False),
        log_probs[0],
        log_marginals,
    ) / math.log(10)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    marginals: Callable[[pa.Array], np.ndarray],
    frequent: pa.Table,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, row_indices = _tokenize(batch["text"])
        encoded = pc.dictionary_encode(words)
        vocab = encoded.dictionary
        n_tokens = np.bincount(row_indices, minlength=len(batch)) + 1
        token_ids = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_tokens - 1), len(vocab)
        )
        vocab = pa.concat_arrays([vocab, pa.array([END_TOKEN], vocab.type)])

        frequent_indices = pc.index_in(vocab, frequent["word"])
        counts, scores = (
            frequent[name].take(frequent_indices).fill_null(0).to_numpy().copy()
            for name in ("n", "marginal")
        )
        scores[counts == 0] = marginals(vocab.filter(counts == 0))
        log_counts = np.where(counts > 0, np.log10(counts + _PSEUDO_COUNT), 0)
        doc_starts = lengths_to_offsets(n_tokens)[:-1]
        is_frequent = (counts > 0)[token_ids]
        n_frequent = np.add.reduceat(is_frequent, doc_starts, dtype=np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "score": np.add.reduceat(scores[token_ids], doc_starts),
                "n_frequent": n_frequent,
                "frequent_logs": np.add.reduceat(log_counts[token_ids], doc_starts),
                "rare": to_list_array(
                    vocab.take(token_ids[~is_frequent]),
                    lengths_to_offsets(n_tokens - n_frequent),
                ),
            }
        )

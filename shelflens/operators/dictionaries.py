"""Map text tokens to lemmas or word ids by dictionary lookup."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    posexplode_outer,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from shelflens.domain import MAX_SEQUENCE_WORDS, VOCABULARY_SIZE
from shelflens.functions.text import letter_tokens, space_tokens
from shelflens.sizing import collect_if_small, collect_bounded, create_local_df

PAD, UNKNOWN = "<pad>", "<unk>"
PAD_ID, UNKNOWN_ID = 0, 1

MAX_BROADCAST_ENTRIES = 1_000_000


class TokenIndex:
    """A hash index of distinct strings. Build it once per task."""

    def __init__(self, vocabulary: pa.Array | pa.ChunkedArray) -> None:
        self._index = pd.Index(vocabulary.to_numpy(zero_copy_only=False), object)

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in the vocabulary, or -1 if it is not found."""
        encoded = pc.dictionary_encode(tokens)
        return self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]


def _lookup_tokens(
    spark: SparkSession,
    tokens: Column,
    keys: pa.Array,
    values: pa.Array,
    default: object = None,
) -> Column:
    """Look up each token in a small broadcast dictionary. Token arrays are mapped per row, avoiding a shuffle."""
    broadcast_dictionary = spark.sparkContext.broadcast((keys, values))

    @arrow_udf(ArrayType(from_arrow_type(values.type)))
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_keys, lookup_values = broadcast_dictionary.value
        token_index = TokenIndex(lookup_keys)
        for batch in batches:
            indices = token_index.places(batch.flatten())
            mapped_values = lookup_values.take(
                pa.array(indices, mask=indices < 0)
            ).fill_null(pa.scalar(default, lookup_values.type))
            yield pa.ListArray.from_arrays(
                pc.subtract(batch.offsets, batch.offsets[0]), mapped_values
            )

    return look_up(tokens)


def lemmatize(
    reviews: DataFrame, lemmas: DataFrame, max_broadcast: int = MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Lemmatize each review. Words missing from the dictionary are left unchanged and counted as unknown.

    Dictionaries with up to ``max_broadcast`` entries are broadcast; larger ones are joined.
    """
    tokenized = reviews.select("review_id", letter_tokens("text_norm").alias("words"))
    dictionary = collect_if_small(lemmas, max_broadcast)
    if dictionary is None:
        with_lemmas = _join_lemmas(tokenized, lemmas)
    else:
        lookup_arrays = (
            dictionary["word"].combine_chunks(),
            dictionary["lemma"].combine_chunks(),
        )
        with_lemmas = tokenized.withColumn(
            "listed", _lookup_tokens(reviews.sparkSession, col("words"), *lookup_arrays)
        )
    return with_lemmas.selectExpr(
        "review_id",
        "zip_with(listed, words, (lemma, word) -> coalesce(lemma, word)) AS lemma_list",
        "size(words) AS n_tokens",
        "size(filter(listed, lemma -> lemma IS NULL)) AS n_unknown",
    )


def _join_lemmas(tokenized: DataFrame, lemmas: DataFrame) -> DataFrame:
    words = tokenized.select(
        "review_id", posexplode_outer("words").alias("place", "word")
    ).join(lemmas, "word", "left")
    sorted_entries_sql = "sort_array(collect_list(struct(place, word, lemma)) FILTER (WHERE word IS NOT NULL)) AS entries"
    review_entries = words.groupBy("review_id").agg(expr(sorted_entries_sql))
    return review_entries.selectExpr(
        "review_id", "entries.word AS words", "entries.lemma AS listed"
    )


def build_word_vocabulary(train: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build a vocabulary of up to ``size`` entries: two reserved tokens, then the most frequent training tokens."""
    reserved = [(PAD, PAD_ID, 0), (UNKNOWN, UNKNOWN_ID, 0)]
    sort_keys = (desc("count"), "token")
    counts = (
        train.select(explode(space_tokens("text_norm")).alias("token"))
        .groupBy("token")
        .count()
    )
    token_id = row_number().over(Window.orderBy(*sort_keys)) + UNKNOWN_ID
    top_tokens = (
        counts.orderBy(*sort_keys)
        .limit(size - len(reserved))
        .select("token", token_id, "count")
    )
    return create_local_df(
        train.sparkSession, reserved, "token STRING, token_id INT, n_occurrences BIGINT"
    ).union(top_tokens)


def fetch_vocabulary_tokens(vocabulary: DataFrame) -> list[str]:
    """Collect the tokens from ``build_word_vocabulary`` into a list indexed by token id."""
    return (
        collect_bounded(vocabulary, MAX_BROADCAST_ENTRIES, "vocabulary entries")
        .sort_by("token_id")["token"]
        .to_pylist()
    )


def word_ids(
    spark: SparkSession, vocabulary: Sequence[str], length: int | None
) -> Column:
    """Encode ``text_norm`` as unpadded token ids. ``length`` is the model's input length, or None for no limit."""
    tokens = space_tokens("text_norm")
    ids = pa.array(range(len(vocabulary)), pa.int32())
    return _lookup_tokens(
        spark,
        F.slice(tokens, 1, length) if length else tokens,
        pa.array(vocabulary),
        ids,
        UNKNOWN_ID,
    )


def encode_sequences(
    reviews: DataFrame, vocabulary: Sequence[str], length: int = MAX_SEQUENCE_WORDS
) -> DataFrame:
    """Add a zero-based ``label``, and ``token_ids`` padded or truncated to exactly ``length`` entries."""
    encoded = reviews.withColumn(
        "token_ids", word_ids(reviews.sparkSession, vocabulary, length)
    )
    padded_ids = expr(
        f"concat(token_ids, array_repeat({PAD_ID}, {length} - size(token_ids)))"
    )
    return encoded.withColumns({"label": col("mark") - 1, "token_ids": padded_ids})

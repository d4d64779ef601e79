"""Encode text as subword ids for transformer models, using a tokenizer file.

Spark splits each text into words and reassembles their ids in order, so each distinct word is tokenized only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, lit, regexp_extract_all

from shelflens.domain import MAX_SEQUENCE_SUBWORDS
from shelflens.operators.spelling import with_spelled_words
from shelflens.sizing import broadcast_small
from shelflens.sources.files import StoragePath

# The default public byte-level vocabulary and its end-of-text id, which is also used for padding.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PAD_ID = 50256

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_WORD_WITH_WHITESPACE_PATTERN = r"(?U)\s*+\S++|\s++"


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return "file:" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def subword_ids(spark: SparkSession, text_col: str, tokenizer_file: str) -> Column:
    """Encode a text column as subword ids, without padding, truncation or added special tokens.

    Special token strings in the input are treated as ordinary text.
    """
    tokenizer_bytes = StoragePath.of(spark, tokenizer_file).read_bytes()
    tokenizer_broadcast = broadcast_small(
        spark, tokenizer_bytes, len(tokenizer_bytes), "tokenizer"
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for texts in batches:
            encodings = tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    return encode(text_col)


def with_subwords(
    df: DataFrame, output_col: str, text_col: str, tokenizer_file: str
) -> DataFrame:
    """Add ``output_col`` with the ids of each full text, matching ``subword_ids``. Null text yields no ids.

    If a word's tokenization could depend on its context, each distinct text is encoded whole instead of word by word.
    """
    spark = df.sparkSession
    if _respects_word_boundaries(StoragePath.of(spark, tokenizer_file).read_json()):
        words = regexp_extract_all(text_col, lit(_WORD_WITH_WHITESPACE_PATTERN), 0)
    else:
        words = array(text_col)
    ids = subword_ids(spark, "word", tokenizer_file)
    return with_spelled_words(
        df,
        output_col,
        words,
        lambda distinct_words: distinct_words.withColumn("ids", ids),
    )


def _respects_word_boundaries(tokenizer_config: dict) -> bool:
    """Return whether tokens never span a word and the whitespace after it, as in plain byte-level tokenizers."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", ()))
    )


def encode_subwords(
    reviews: DataFrame,
    tokenizer_file: str,
    length: int = MAX_SEQUENCE_SUBWORDS,
    pad_id: int = DEFAULT_PAD_ID,
    text_col: str = "text_norm",
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, padded or truncated to ``length``.

    Also add ``n_subwords``, the token count before padding or truncation.
    """
    encoded = with_subwords(reviews, "_ids", text_col, tokenizer_file)
    unpadded_length = f"least(size(_ids), {length})"
    return encoded.selectExpr(
        *reviews.columns,
        "size(_ids) AS n_subwords",
        f"concat(slice(_ids, 1, {length}), array_repeat({pad_id}, {length} - {unpadded_length})) AS input_ids",
        f"concat(array_repeat(1, {unpadded_length}), array_repeat(0, {length} - {unpadded_length})) AS attention_mask",
    )

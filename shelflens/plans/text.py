"""Queries that preprocess and encode review text for the aspect rules and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelflens.domain import MAX_SEQUENCE_SUBWORDS
from shelflens.functions import text
from shelflens.operators import dictionaries, profiling, subwords, terms
from shelflens.operators.cleaning import normalize_reviews
from shelflens.operators.lexicon import fetch_stop_words
from shelflens.plans import inputs
from shelflens.sizing import repartition_if_needed
from shelflens.sources.tables import read_table
from shelflens.workspace import materialize


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised text and word count of each review."""
    return normalize_reviews(
        repartition_if_needed(read_table(spark, data_dir, "reviews"))
    ).select("review_id", "text_norm", "n_words")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each cleaned review for the sequence models, aspect rules, TF-IDF and topic models."""
    stop_words = fetch_stop_words(read_table(spark, data_dir, "lexicon"), "topics")
    return (
        inputs.reviews(spark, data_dir)
        .withColumn("word_tokens", text.word_tokens("text_norm"))
        .select(
            "review_id",
            text.space_tokens("text_norm").alias("space_tokens"),
            text.letter_tokens("text_norm").alias("letter_tokens"),
            "word_tokens",
            text.bigrams("word_tokens").alias("bigrams"),
            text.topic_tokens("text_norm", stop_words).alias("topic_tokens"),
        )
    )


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each cleaned review and count the tokens missing from the lemma dictionary."""
    return dictionaries.lemmatize(
        inputs.reviews(spark, data_dir), read_table(spark, data_dir, "lemmas")
    )


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence models' word-to-id vocabulary from the training split."""
    return dictionaries.build_word_vocabulary(
        inputs.reviews(spark, data_dir).filter("split = 'train'")
    )


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned review as a label and fixed-length token ids for the sequence models."""
    reviews = materialize(
        inputs.reviews(spark, data_dir).select(
            "review_id", "split", "mark", "text_norm"
        )
    )
    tokens = dictionaries.fetch_vocabulary_tokens(
        dictionaries.build_word_vocabulary(reviews.filter("split = 'train'"))
    )
    return dictionaries.encode_sequences(reviews, tokens).select(
        "review_id", "split", "label", "token_ids"
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF vocabulary of unigrams and bigrams from the training split."""
    return terms.build_tfidf_vocabulary(
        inputs.reviews(spark, data_dir).filter("split = 'train'")
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned review's L2-normalised TF-IDF vector, with one row per term."""
    reviews = materialize(
        inputs.reviews(spark, data_dir).select("review_id", "split", "text_norm")
    )
    vocabulary = terms.fetch_vocabulary(
        terms.build_tfidf_vocabulary(reviews.filter("split = 'train'"))
    )
    return terms.compute_tfidf_weights(reviews, vocabulary).select(
        "review_id", "split", "term", "weight"
    )


def subword_encode(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    length: int = MAX_SEQUENCE_SUBWORDS,
) -> DataFrame:
    """Encode each cleaned review as fixed-length subword ids and an attention mask for a transformer."""
    reviews = inputs.reviews(spark, data_dir).select("review_id", "text_norm")
    encoded = subwords.encode_subwords(
        reviews, tokenizer_file or subwords.get_default_tokenizer_path(), length
    )
    return encoded.drop("text_norm")


def subword_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_length: int = MAX_SEQUENCE_SUBWORDS,
) -> DataFrame:
    """Compute subword length quantiles of the raw review text and count reviews over a transformer's input length."""
    reviews = inputs.reviews(spark, data_dir).select("mark", "text")
    encoded = subwords.with_subwords(
        reviews, "ids", "text", tokenizer_file or subwords.get_default_tokenizer_path()
    )
    lengths = encoded.select("mark", size("ids").alias("n_subwords"))
    return profiling.length_quantiles(
        lengths, "n_subwords", max_length, {"all": "true"}
    ).drop("segment")

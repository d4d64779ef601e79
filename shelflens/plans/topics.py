"""Topic modelling queries for negative reviews, used as an independent check on the aspect rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.feedback import is_negative
from shelflens.models import topics
from shelflens.operators import terms
from shelflens.operators.lexicon import fetch_stop_words
from shelflens.plans import inputs
from shelflens.sources.tables import read_table


def topic_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document-term counts for each category's negative reviews."""
    stop_words = fetch_stop_words(read_table(spark, data_dir, "lexicon"), "topics")
    return terms.count_topic_terms(
        inputs.reviews(spark, data_dir).filter(is_negative()), stop_words
    )


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four LDA topics on each category's negative reviews and return the top eight words per topic."""
    return topics.fit_lda_topics(topic_term_counts(spark, data_dir))


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five NMF topics on all negative reviews and return the top eight terms per topic."""
    stop_words = fetch_stop_words(read_table(spark, data_dir, "lexicon"), "general")
    return topics.fit_nmf_topics(
        inputs.reviews(spark, data_dir).filter(is_negative()), stop_words
    )

"""Document-term matrices in long format: TF-IDF for classifiers and themes, raw counts for topic models."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat,
    count,
    desc,
    expr,
    inline_outer,
    log,
    unwrap_udt,
)

from shelflens.domain import VOCABULARY_SIZE
from shelflens.functions import text
from shelflens.functions.columns import evaluate_once
from shelflens.operators.dictionaries import MAX_BROADCAST_ENTRIES
from shelflens.operators.joins import join_lookup
from shelflens.sizing import collect_bounded, create_local_df
from shelflens.workspace import materialize


def with_terms(reviews: DataFrame, stop_words: Collection[str] = ()) -> DataFrame:
    """Add ``terms``: the unigrams and bigrams of ``text_norm``. Stop words are removed before forming bigrams."""
    tokenized = reviews.withColumn(
        "_words", text.remove_stop_words(text.word_tokens("text_norm"), stop_words)
    )
    return tokenized.withColumn("terms", concat("_words", text.bigrams("_words"))).drop(
        "_words"
    )


def build_tfidf_vocabulary(
    train: DataFrame,
    max_terms: int = VOCABULARY_SIZE,
    min_docs: int = 3,
    stop_words: Collection[str] = (),
) -> DataFrame:
    """Return the ``max_terms`` most frequent terms found in at least ``min_docs`` reviews, with their smoothed IDF."""
    # Prepend each review's distinct terms so one aggregation yields both document frequency and total occurrences.
    review_terms = with_terms(train, stop_words).selectExpr(
        "terms", "array_distinct(terms) AS once"
    )
    exploded = review_terms.selectExpr(
        "size(once) AS n_distinct", "posexplode(concat(once, terms)) AS (place, term)"
    )
    counts = exploded.groupBy("term").agg(
        expr("count_if(place < n_distinct) AS n_docs"),
        expr("count_if(place >= n_distinct) AS n_occurrences"),
    )
    top_terms = (
        counts.filter(col("n_docs") >= min_docs)
        .orderBy(desc("n_occurrences"), "term")
        .limit(max_terms)
    )
    n_reviews = train.agg(count("*")).scalar()
    return top_terms.withColumn("idf", log((1 + n_reviews) / (1 + col("n_docs"))) + 1)


def fetch_vocabulary(vocabulary: DataFrame) -> pa.Table:
    """Collect ``term``, ``idf`` and any other columns to the driver as an Arrow table, in term id order."""
    return collect_bounded(vocabulary, MAX_BROADCAST_ENTRIES, "terms").sort_by("term")


def build_tfidf_vectorizer(spark: SparkSession, vocabulary: pa.Table) -> PipelineModel:
    """Build a pipeline that maps ``terms`` to ``counts`` and L2-normalized sparse ``features``, indexed by term id.

    It runs as a projection in the JVM. MLlib only applies the vocabulary, since its own term selection and IDF differ.
    """
    # MLlib needs at least one feature, so an empty vocabulary gets a placeholder term that never occurs.
    terms = vocabulary["term"].to_pylist() or [""]
    idf = vocabulary["idf"].to_pylist() or [1.0]
    # Send the terms to the JVM as one string, because ``from_vocabulary`` makes a Py4J round trip per term.
    java_terms = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(terms), -1)
    )
    counter = CountVectorizerModel._create_from_java_class(
        "org.apache.spark.ml.feature.CountVectorizerModel", java_terms
    )
    counter.setInputCol("terms").setOutputCol("counts")
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="weighted"
    )
    return PipelineModel(
        [counter, idf_scaler, Normalizer(inputCol="weighted", outputCol="features")]
    )


def compute_tfidf_weights(
    reviews: DataFrame, vocabulary: pa.Table, stop_words: Collection[str] = ()
) -> DataFrame:
    """Return one row per review and in-vocabulary term, with ``term``, ``term_id`` and the TF-IDF ``weight``.

    All review columns except ``text_norm`` are preserved. A review with no in-vocabulary terms yields one row
    with an empty term, a null id and weight 0.
    """
    spark = reviews.sparkSession
    review_cols = [name for name in reviews.columns if name != "text_norm"]
    vectors = build_tfidf_vectorizer(spark, vocabulary).transform(
        with_terms(reviews, stop_words)
    )
    entries = inline_outer(arrays_zip("vector.indices", "vector.values")).alias(
        "term_id", "weight"
    )
    weights = vectors.select(
        *review_cols, evaluate_once(unwrap_udt("features")).alias("vector")
    ).select(*review_cols, entries)
    term_lookup = create_local_df(
        spark, enumerate(vocabulary["term"].to_pylist()), "term_id INT, term STRING"
    )
    term_weights = weights.join(broadcast(term_lookup), "term_id", "left").fillna(
        {"term": "", "weight": 0.0}
    )
    return term_weights.select(
        *review_cols, "term", col("term_id").cast("long"), "weight"
    )


def count_topic_terms(
    reviews: DataFrame,
    stop_words: Collection[str],
    min_docs: int = 5,
    max_doc_fraction: float = 0.5,
) -> DataFrame:
    """Count words per review, keeping those whose document frequency in the category is within the given bounds."""
    documents = materialize(
        reviews.select(
            "review_id",
            "category",
            text.topic_tokens("text_norm", stop_words).alias("words"),
        )
    )
    category_sizes = documents.groupBy("category").agg(count("*").alias("n_reviews"))
    grouped_words = documents.selectExpr(
        "category", "explode(array_distinct(words)) AS word"
    ).groupBy("category", "word")
    frequent_words = grouped_words.agg(count("*").alias("n_docs")).filter(
        col("n_docs") >= min_docs
    )
    vocabulary = join_lookup(frequent_words, category_sizes, "category").filter(
        col("n_docs") <= max_doc_fraction * col("n_reviews")
    )
    words = documents.selectExpr("review_id", "category", "explode(words) AS word")
    in_vocabulary_words = join_lookup(words, vocabulary, ["category", "word"])
    counts = in_vocabulary_words.groupBy(
        "review_id", "category", "word", "n_docs"
    ).count()
    return counts.selectExpr(
        "review_id", "category", "word", "int(count) AS n", "n_docs"
    )

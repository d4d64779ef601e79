"""Data profiling queries for the cleaned catalog and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs.explore import explore
from shelflens.operators import cleaning, distributions, profiling
from shelflens.plans import inputs
from shelflens.sources.tables import read_table
from shelflens.workspace import materialize_as_parquet, run_concurrently


def explore_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each dataset once, write all profile tables and return the summary statistics."""
    products, reviews = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            inputs.load_products(spark, data_dir).drop("name", "brand")
        ),
        lambda: materialize_as_parquet(
            inputs.load_tagged_reviews(spark, data_dir).drop("color", "answer")
        ),
    )
    return explore(
        inputs.create_scratch_project(spark),
        products,
        reviews,
        read_table(spark, data_dir, "lexicon"),
    )


def category_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per category."""
    return profiling.price_medians(inputs.load_products(spark, data_dir))


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and review-count quantiles per category in a single aggregation."""
    products = inputs.load_products(spark, data_dir)
    return distributions.approximate_quantiles(
        products, ["price", "n_reviews"], [25, 50, 75, 95, 99], "category"
    )


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ratings by category."""
    return distributions.box_stats(
        inputs.load_products(spark, data_dir), "rating", "category"
    )


def catalog_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of ratings (linear bins), review counts (log scale) and prices per category (geometric bins)."""
    return profiling.catalog_histograms(inputs.load_products(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the rating and numeric features to detect leakage and redundant features."""
    return profiling.catalog_correlations(inputs.load_products(spark, data_dir))


def mark_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of marks, overall and per split."""
    return profiling.mark_distribution(inputs.reviews(spark, data_dir))


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of word counts for the cleaned reviews."""
    return profiling.review_length_histogram(inputs.reviews(spark, data_dir))


def review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of review length in words, for choosing a sequence length."""
    return profiling.review_length_quantiles(inputs.reviews(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words for each mark, excluding stop words."""
    return profiling.top_words_by_mark(
        inputs.reviews(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of products with reviews per category; only these can appear in a risk list."""
    return profiling.review_coverage(
        inputs.load_products(spark, data_dir), inputs.reviews(spark, data_dir)
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings and reviews that cleaning keeps, and those it drops by reason."""
    return cleaning.summarize_cleaning_outcomes(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "reviews")
    )

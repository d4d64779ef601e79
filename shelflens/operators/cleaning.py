"""The clean catalog and the clean reviews, which every analysis and model starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, when

from shelflens.functions import products, text

# What a product's first listing must satisfy, by the reason it is dropped for otherwise.
PRODUCT_REQUIREMENTS = {
    "no_price": "price > 0",
    "no_rating": "rating > 0",
    "no_reviews": "n_reviews > 0",
}

# Reviews that agree in these columns are copies.
REVIEW_DEDUP_KEYS = ("nm_id", "text", "mark")


def keep_first(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each value of ``keys``, the row with the lowest ``order``, which must be unique.

    As an aggregate, this collapses copies before the shuffle, and unused columns are never read.
    """
    others = [name for name in frame.columns if name not in (*keys, order)]
    firsts = [expr(f"min_by({name}, {order}) AS {name}") for name in others]
    return (
        frame.groupBy(*keys)
        .agg(F.min(order).alias(order), *firsts)
        .select(*frame.columns)
    )


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Each product's first listing, if it has a price, a rating and reviews.

    Deduplication comes first, so an invalid first listing removes the product even if a later one is valid.
    """
    valid = keep_first(listings, ["nm_id"], "seq").filter(
        " AND ".join(PRODUCT_REQUIREMENTS.values())
    )
    return valid.select(
        "nm_id",
        "name",
        products.clean_brand("brand").alias("brand"),
        "category",
        "price",
        "rating",
        "n_reviews",
        "n_photos",
        "n_colors",
        products.title_length("name").alias("title_len"),
    )


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``text_norm`` and ``n_words``."""
    normalized = reviews.withColumn("text_norm", text.normalize_text("text"))
    return normalized.withColumn("n_words", text.word_count("text_norm"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The first of the reviews with equal product, raw text and mark, normalised, unless no text is left."""
    worded = reviews.filter(text.is_nonempty_after_normalization("text"))
    return normalize_reviews(keep_first(worded, REVIEW_DEDUP_KEYS, "review_id"))


def summarize_cleaning_outcomes(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The rows of both tables by ``outcome``: 'kept', 'repeated', or the first requirement that they miss."""

    def outcomes(dataset: str, groups: DataFrame) -> DataFrame:
        return groups.selectExpr(
            f"'{dataset}' AS dataset",
            "stack(2, first, 1L, 'repeated', size - 1) AS (outcome, n)",
        )

    missed = [
        f"if({condition}, NULL, '{reason}')"
        for reason, condition in PRODUCT_REQUIREMENTS.items()
    ]
    first_listing = min_by(expr(f"coalesce({', '.join(missed)}, 'kept')"), "seq")
    first_review = when(text.is_nonempty_after_normalization("text"), "kept").otherwise(
        "no_text"
    )
    size = count("*").alias("size")
    both = outcomes(
        "catalog", listings.groupBy("nm_id").agg(first_listing.alias("first"), size)
    ).union(
        outcomes(
            "reviews",
            reviews.groupBy(*REVIEW_DEDUP_KEYS).agg(first_review.alias("first"), size),
        )
    )
    return both.filter("n > 0").groupBy("dataset", "outcome").agg(F.sum("n").alias("n"))

"""Queries that encode product features for the rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelflens.operators import encoding
from shelflens.plans import inputs
from shelflens.workspace import materialize, new_scratch_path

_Z_SCORE_COLUMNS = [f"z_{name}" for name in encoding.DEFAULT_FEATURES.numeric]
_FEATURES_SCHEMA = """nm_id BIGINT, split STRING, z_price DOUBLE, z_n_reviews DOUBLE, z_n_photos DOUBLE, z_n_colors DOUBLE,
    z_title_len DOUBLE, category_hot ARRAY<INT>, brand_code DOUBLE, fold INT"""


def _load_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return materialize(
        inputs.load_products(spark, data_dir).select("nm_id", "split", *columns)
    )


def brand_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each brand as its smoothed mean training rating. Brands unseen in training get the global mean."""
    products = _load_products(spark, data_dir, "brand", "rating")
    brands = products.groupBy("brand").agg(expr("count_if(split = 'train') AS n_train"))
    return encoding.BrandEncoder.fit(products.filter("split = 'train'")).transform(
        brands
    )


def brand_crossfit_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training product's out-of-fold brand encoding, which avoids target leakage."""
    train = _load_products(spark, data_dir, "brand", "rating").filter("split = 'train'")
    return encoding.crossfit_brand_codes(train).select(
        "nm_id", "brand", "rating", "fold", "brand_code"
    )


def brand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's index into the brand embedding table. Brands unseen in training get index 0."""
    products = _load_products(spark, data_dir, "brand")
    brand_ids = encoding.build_brand_index(products.filter("split = 'train'"))
    return encoding.with_brand_ids(products, brand_ids).select(
        "nm_id", "split", "brand", "brand_id"
    )


@inputs.return_empty_if_no_train_rows(_FEATURES_SCHEMA)
def tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features for every product. The validation and test splits use the saved and reloaded encoder."""
    products = _load_products(
        spark, data_dir, "rating", *encoding.DEFAULT_FEATURES.columns
    )
    encoder_path = new_scratch_path(spark, "encoding")
    encoder, train = encoding.TabularEncoder.fit_transform(
        products.filter("split = 'train'")
    )
    encoder.save(encoder_path)
    holdout = encoding.TabularEncoder.load(spark, encoder_path).transform(
        products.filter("split != 'train'")
    )
    encoded = train.unionByName(holdout, allowMissingColumns=True)
    return encoded.select(
        "nm_id", "split", *_Z_SCORE_COLUMNS, "category_hot", "brand_code", "fold"
    )

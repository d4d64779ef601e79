import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens.operators import encoding
from shelflens.plans import features, inputs
from shelflens.sizing import create_local_df
from tests.support import to_sorted_rows


def smoothed_mean(train_pdf, brand):
    brand_ratings = train_pdf.rating[train_pdf.brand == brand]
    all_ratings = train_pdf.rating
    scaled_variance = len(brand_ratings) * all_ratings.var(ddof=0)
    weight = (
        scaled_variance / (scaled_variance + brand_ratings.var(ddof=0))
        if scaled_variance
        else 0
    )
    return all_ratings.mean() + (
        weight * (brand_ratings.mean() - all_ratings.mean()) if weight else 0
    )


def test_brand_target_encoding_matches_hand_computed_values(spark):
    train_df = create_local_df(
        spark,
        zip("AABBBBC", [5.0, 4.0, 4.0, 4.0, 5.0, 5.0, 3.0]),
        "brand STRING, rating DOUBLE",
    )
    encoded_df = encoding.BrandEncoder.fit(train_df).transform(
        create_local_df(spark, "ABCD", "brand STRING")
    )
    assert to_sorted_rows(encoded_df.select("brand", F.round("brand_code", 6))) == list(
        zip("ABCD", [4.456432, 4.475751, 3.0, 4.285714])
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_crossfit_encoding_uses_out_of_fold_rows(spark, request, tables):
    result = features.brand_crossfit_encoding(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    expected = [
        smoothed_mean(result[result.fold != row.fold], row.brand)
        for row in result.itertuples()
    ]
    assert list(result.brand_code) == pytest.approx(expected) and set(result.fold) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_crossfit_encoding_is_null_for_single_training_row(spark):
    train_df = create_local_df(
        spark, [(1, "A", 4.0)], "nm_id BIGINT, brand STRING, rating DOUBLE"
    )
    assert encoding.crossfit_brand_codes(train_df).first().brand_code is None


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_tabular_features_match_pandas_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    products = inputs.load_products(spark, data_dir).toPandas()
    result = (
        features.tabular_features(spark, data_dir)
        .toPandas()
        .merge(products, validate="one_to_one")
    )
    train_pdf = result[result.split == "train"]
    assert len(result) == len(products) and list(result.fold.notna()) == list(
        result.split == "train"
    )

    for name in ("price", "n_reviews", "n_photos", "n_colors", "title_len"):
        values = (
            np.log1p(result[name]) if name in ("price", "n_reviews") else result[name]
        )
        expected = (values - values[train_pdf.index].mean()) / (
            values[train_pdf.index].std(ddof=0) or 1
        )
        assert list(result[f"z_{name}"]) == pytest.approx(list(expected))
    for row in result.itertuples():
        assert list(row.category_hot) == [
            int(row.category == category)
            for category in sorted(set(train_pdf.category))
        ]
        assert row.brand_code == pytest.approx(
            smoothed_mean(train_pdf[train_pdf.fold != row.fold], row.brand)
        )

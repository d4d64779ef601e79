"""Feature encoding for products. All encoders are fitted on training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct

from shelflens.domain import SEED, NoTrainingDataError
from shelflens.operators.joins import join_lookup
from shelflens.operators.ranking import with_row_number
from shelflens.operators.sampling import random_folds
from shelflens.sizing import collect_bounded
from shelflens.sources.versions import VersionedOutput

N_FOLDS = 5
MAX_ONE_HOT_WIDTH = 10_000

ScalerStats = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Features:
    """The product columns used as model features, grouped by encoding and listed in input order.

    ``numeric`` columns are standardised, after ln(1 + x) for those also in ``skewed``. The ``one_hot`` column is
    one-hot encoded. The ``by_rating`` column, which may have high cardinality, is target-encoded as ``brand_code``.
    """

    numeric: Sequence[str] = ("price", "n_reviews", "n_photos", "n_colors", "title_len")
    skewed: Sequence[str] = ("price", "n_reviews")
    one_hot: str = "category"
    by_rating: str = "brand"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*self.numeric, self.one_hot, self.by_rating]))

    def fit_scales(self, train: DataFrame) -> ScalerStats:
        """Compute each numeric feature's mean and population standard deviation (1 for a constant feature)."""
        moments = [
            f"array(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 1D)) AS {feature}"
            for feature, expr in self._unscaled.items()
        ]
        return dict(zip(self.numeric, train.selectExpr(*moments).first()))

    def z_scores(self, scales: ScalerStats) -> dict[str, Column]:
        return {
            f"z_{feature}": F.expr(
                f"({expr} - {scales[feature][0]!r}D) / {scales[feature][1]!r}D"
            )
            for feature, expr in self._unscaled.items()
        }

    @property
    def _unscaled(self) -> dict[str, str]:
        return {
            name: f"log1p({name})" if name in self.skewed else f"double({name})"
            for name in self.numeric
        }


DEFAULT_FEATURES = Features()


def _rating_moments_sql(condition: str = "true") -> str:
    rating = f"if({condition}, rating, NULL)"
    return f"struct(count({rating}) AS n, avg({rating}) AS mean, var_pop({rating}) AS variance)"


def _smoothed_mean_sql(brand_stats: str, global_stats: str) -> str:
    """Build SQL that shrinks a brand's mean toward the global mean as its uncertainty grows (Micci-Barreca, 2001)."""
    weight = f"try_divide({brand_stats}.n * {global_stats}.variance, {brand_stats}.n * {global_stats}.variance + {brand_stats}.variance)"
    return f"coalesce({weight} * {brand_stats}.mean + (1 - {weight}) * {global_stats}.mean, {global_stats}.mean)"


@dataclass(frozen=True)
class BrandEncoder:
    """Target encoder using smoothed mean training ratings. ``codes`` stays a DataFrame, as it grows with the catalog."""

    codes: DataFrame
    default: float | None

    @classmethod
    def fit(cls, train: DataFrame, column: str = "brand") -> BrandEncoder:
        _, mean, variance = train.selectExpr(_rating_moments_sql()).first()[0]
        global_stats = struct(
            lit(mean).cast("double").alias("mean"),
            lit(variance).cast("double").alias("variance"),
        )
        brand_stats = (
            train.groupBy(column)
            .agg(F.expr(_rating_moments_sql()).alias("own"))
            .withColumn("overall", global_stats)
        )
        return cls(
            brand_stats.selectExpr(
                column, f"{_smoothed_mean_sql('own', 'overall')} AS brand_code"
            ),
            mean,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        encoded = join_lookup(df, self.codes, self.codes.columns[0], "left")
        return encoded.withColumn(
            "brand_code", coalesce("brand_code", lit(self.default))
        )


def crossfit_brand_codes(
    train: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED, column: str = "brand"
) -> DataFrame:
    """Add a random ``fold`` and an out-of-fold target encoding, ``brand_code``.

    Without folds, a brand with one product would be encoded as that product's rating, leaking the label.
    The moments for all folds are computed in one aggregation.
    """
    with_folds = train.withColumn("fold", random_folds(train, "nm_id", n_folds, seed))
    out_of_fold_stats = F.expr(
        f"array({', '.join(_rating_moments_sql(f'fold != {fold + 1}') for fold in range(n_folds))})"
    )
    # Wrap the join key in a struct to make the join null-safe.
    with_folds = with_folds.withColumn("_key", struct(column))
    brand_stats = (
        with_folds.groupBy("_key")
        .agg(out_of_fold_stats.alias("own"))
        .withColumn("overall", with_folds.agg(out_of_fold_stats).scalar())
    )
    codes = brand_stats.selectExpr(
        "_key",
        f"zip_with(own, overall, (b, o) -> {_smoothed_mean_sql('b', 'o')}) AS fold_codes",
    )
    encoded = join_lookup(with_folds, codes, "_key", "left")
    return encoded.withColumn("brand_code", F.expr("fold_codes[fold - 1]")).drop(
        "_key", "fold_codes"
    )


def build_brand_index(train: DataFrame) -> DataFrame:
    """Assign a one-based ``brand_id`` to each training brand, in code point order."""
    return with_row_number(train.select("brand").distinct(), "brand_id", ["brand"])


def with_brand_ids(products: DataFrame, brand_index: DataFrame) -> DataFrame:
    """Add ``brand_id``, using 0 for unseen brands."""
    return join_lookup(products, brand_index, "brand", "left").fillna({"brand_id": 0})


@dataclass(frozen=True)
class TabularEncoder:
    """Encodes products as standardised numeric features, a one-hot category and a target-encoded brand."""

    features: Features
    scales: ScalerStats
    categories: Sequence[str]
    brands: BrandEncoder

    @classmethod
    def fit(
        cls, train: DataFrame, features: Features = DEFAULT_FEATURES
    ) -> TabularEncoder:
        distinct_values = train.select(
            col(features.one_hot).cast("string").alias("value")
        ).distinct()
        categories = collect_bounded(
            distinct_values, MAX_ONE_HOT_WIDTH, "values to one-hot encode"
        ).sort_by("value")["value"]
        if not len(categories):
            raise NoTrainingDataError("There are no train products.")
        brand_encoder = BrandEncoder.fit(train, features.by_rating)
        return cls(
            features, features.fit_scales(train), categories.to_pylist(), brand_encoder
        )

    @classmethod
    def fit_transform(
        cls,
        products: DataFrame,
        seed: int = SEED,
        features: Features = DEFAULT_FEATURES,
    ) -> tuple[TabularEncoder, DataFrame]:
        """Fit on the train split and encode all splits. Training rows get cross-fitted brand codes and a ``fold``."""
        train = products.filter("split = 'train'")
        encoder = cls.fit(train, features)
        encoded_holdout = encoder.brands.transform(products.filter("split != 'train'"))
        encoded_train = crossfit_brand_codes(
            train, seed=seed, column=features.by_rating
        )
        return encoder, encoder._assemble(
            encoded_train.unionByName(encoded_holdout, allowMissingColumns=True)
        )

    def transform(self, products: DataFrame) -> DataFrame:
        """Encode products that the encoder was not fitted on."""
        return self._assemble(self.brands.transform(products))

    def _assemble(self, brand_encoded: DataFrame) -> DataFrame:
        z_scores = self.features.z_scores(self.scales)
        category_col = col(self.features.one_hot).cast("string")
        one_hot = F.transform(
            lit(list(self.categories)),
            lambda category: category.eqNullSafe(category_col).cast("int"),
        )
        features = concat(
            array(*z_scores),
            col("category_hot").cast("array<double>"),
            array("brand_code"),
        )
        return brand_encoded.withColumns(
            {**z_scores, "category_hot": one_hot}
        ).withColumn("features", features)

    @property
    def feature_names(self) -> list[str]:
        """Return the feature names in the order of the ``features`` array column."""
        return [
            *(f"z_{name}" for name in self.features.numeric),
            *(f"{self.features.one_hot}={name}" for name in self.categories),
            "brand_code",
        ]

    def save(self, path: str) -> None:
        """Save the brand codes as Parquet and the remaining encoder state as commit metadata."""
        metadata = {
            "features": asdict(self.features),
            "feature_names": self.feature_names,
            "scales": self.scales,
            "categories": self.categories,
            "default_brand_code": self.brands.default,
        }
        with VersionedOutput(self.brands.codes.sparkSession, path).new_version(
            **metadata
        ) as version_dir:
            self.brands.codes.write.parquet(version_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TabularEncoder:
        version_dir, metadata = VersionedOutput(spark, path).open()
        brand_encoder = BrandEncoder(
            spark.read.parquet(version_dir), metadata["default_brand_code"]
        )
        return cls(
            Features(**metadata["features"]),
            metadata["scales"],
            metadata["categories"],
            brand_encoder,
        )

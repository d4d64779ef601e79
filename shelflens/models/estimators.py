"""Feed-forward regressors as ``pyspark.ml`` stages, with support for pipelines, tuning and persistence.

stages = [VectorAssembler(inputCols=["price", "n_photos"], outputCol="features"),
          NetworkRegressor(labelCol="rating", hiddenLayers=[128, 64], embeddingCol="brand")]
Pipeline(stages=stages).fit(products).write().save(path)
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, lit, struct, when, xxhash64

from shelflens.domain import SEED, NoTrainingDataError
from shelflens.models.blocks import BLOCK_ROWS
from shelflens.models.minibatches import Trial
from shelflens.models.networks.feedforward import DenseNetwork
from shelflens.models.rating_networks import RatingNetwork, rating_trainer
from shelflens.operators.sampling import with_duplicate_index
from shelflens.workspace import materialize


def _make_param(name: str, converter: Any, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _NetworkParams(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasPredictionCol,
    shared.HasValidationIndicatorCol,
    shared.HasMaxIter,
    shared.HasStepSize,
    shared.HasRegParam,
    shared.HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Params shared by ``NetworkRegressor`` and ``NetworkRegressionModel``.

    ``maxIter`` is the maximum number of epochs, ``stepSize`` is Adam's learning rate, and ``regParam`` is the weight
    decay.
    """

    hiddenLayers = _make_param(
        "hiddenLayers", TypeConverters.toListInt, "units of each hidden layer"
    )
    activation = _make_param(
        "activation", TypeConverters.toString, "relu, gelu or selu"
    )
    dropout = _make_param(
        "dropout",
        TypeConverters.toFloat,
        "share of the hidden units to drop in training",
    )
    batchNorm = _make_param(
        "batchNorm",
        TypeConverters.toBoolean,
        "whether to normalise batches before each activation",
    )
    embeddingCol = _make_param(
        "embeddingCol",
        TypeConverters.toString,
        "column whose values each get a learned vector",
    )
    embeddingSize = _make_param(
        "embeddingSize", TypeConverters.toInt, "length of those vectors"
    )
    patience = _make_param(
        "patience",
        TypeConverters.toInt,
        "epochs without a lower validation error before stopping",
    )
    batchSize = _make_param("batchSize", TypeConverters.toInt, "rows per training step")
    blockRows = _make_param(
        "blockRows",
        TypeConverters.toInt,
        "rows that a lane trains on between synchronisations",
    )
    numTasks = _make_param(
        "numTasks",
        TypeConverters.toInt,
        "tasks per job, or 0 for one per core; affects no result",
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(
            hiddenLayers=[64],
            activation="relu",
            dropout=0.0,
            batchNorm=False,
            embeddingSize=16,
        )
        self._setDefault(
            maxIter=50,
            patience=10,
            stepSize=0.001,
            regParam=0.0,
            batchSize=64,
            seed=SEED,
        )
        self._setDefault(blockRows=BLOCK_ROWS, numTasks=0)
        self._set(**params)

    def _inputs(self, dataset: DataFrame) -> list[Column]:
        """Return a rating network's input columns: ``features``, plus ``brand`` if ``embeddingCol`` is set.

        The embedding replaces the last feature, so a placeholder is appended for it.
        """
        features_col = self.getFeaturesCol()
        is_vector = isinstance(dataset.schema[features_col].dataType, VectorUDT)
        features = (
            vector_to_array(features_col)
            if is_vector
            else col(features_col).cast("array<double>")
        )
        if not self.isSet("embeddingCol"):
            return [features.alias("features")]
        brand = col(self.getOrDefault("embeddingCol")).cast("string").alias("brand")
        return [array_append(features, 0.0).alias("features"), brand]


class NetworkRegressor(Estimator, _NetworkParams):
    """Feed-forward network regressor trained with squared error loss.

    Setting ``validationIndicatorCol`` enables early stopping and keeps the weights from the best epoch. The fit depends
    on the row values and the seed, but not on row order, partitioning or cluster size.
    """

    def _fit(self, dataset: DataFrame) -> NetworkRegressionModel:
        get_param = self.getOrDefault
        use_embedding = self.isSet("embeddingCol")
        is_validation = (
            col(get_param("validationIndicatorCol"))
            if self.isSet("validationIndicatorCol")
            else lit(False)
        )
        label = col(get_param("labelCol")).cast("double")
        split = when(is_validation, "val").otherwise("train")
        examples_df = with_duplicate_index(
            dataset.select(
                *self._inputs(dataset), label.alias("rating"), split.alias("split")
            )
        )
        examples_df = materialize(
            examples_df.withColumn("nm_id", xxhash64(*examples_df.columns))
        )
        if (first_row := examples_df.first()) is None:
            raise NoTrainingDataError("There are no train examples.")

        layer_config = (
            tuple(get_param("hiddenLayers")),
            get_param("activation"),
            get_param("dropout"),
            get_param("batchNorm"),
        )
        network = DenseNetwork(
            *layer_config,
            embedding_size=get_param("embeddingSize") if use_embedding else 0,
        )
        trial = Trial(
            self.uid,
            network,
            *map(
                get_param, ["maxIter", "patience", "stepSize", "regParam", "batchSize"]
            ),
        )
        trainer_kwargs = {
            "seed": get_param("seed"),
            "block_rows": get_param("blockRows"),
            "n_tasks": get_param("numTasks"),
        }
        with rating_trainer(
            examples_df, len(first_row.features), use_embedding, **trainer_kwargs
        ) as trainer:
            (fit_result,) = trainer.fit([trial])
        return self._copyValues(
            NetworkRegressionModel(trainer.model(fit_result), fit_result.history)
        )


class NetworkRegressionModel(Model, _NetworkParams):
    """Model fitted by ``NetworkRegressor``. Unseen ``embeddingCol`` values, including null, map to the zero vector.

    ``history`` holds the per-epoch metrics. Like MLlib's training summaries, it is not saved with the model.
    """

    def __init__(
        self,
        network: RatingNetwork | None = None,
        history: list[dict[str, float]] | None = None,
    ) -> None:
        super().__init__()
        self.network = network
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.network.predict(
            dataset.select(struct("*").alias("row"), *self._inputs(dataset))
        )
        return scored_df.select(
            "row.*", col("pred_rating").alias(self.getPredictionCol())
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.network.save(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkRegressionModel:
        model = super().load(path)
        model.network = RatingNetwork.load(self.sparkSession, f"{path}/data")
        return model

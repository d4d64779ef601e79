"""Tests for the networks as ML pipeline stages, using synthetic products whose rating depends on price and maker."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import array, explode, lit

from shelflens.domain import NoTrainingDataError
from shelflens.models.estimators import NetworkRegressor
from tests.support import to_sorted_rows


def make_rmse_evaluator():
    return RegressionEvaluator(labelCol="stars")


@pytest.fixture(scope="module")
def products(spark):
    return spark.range(1500).selectExpr(
        "id % 101 / 50 - 1 AS price",
        "id % 7 AS maker",
        "id % 10 = 0 AS held_out",
        "3 + price + maker % 2 AS stars",
        "'mine' AS brand",
    )


def pipeline(**params):
    defaults = {
        "labelCol": "stars",
        "validationIndicatorCol": "held_out",
        "maxIter": 3,
        "stepSize": 0.02,
    }
    assembler = VectorAssembler(inputCols=["price"], outputCol="features")
    return Pipeline(stages=[assembler, NetworkRegressor(**defaults | params)])


def collect_predictions(model, df):
    return to_sorted_rows(model.transform(df).drop("features"))


@pytest.mark.parametrize(
    ("params", "bar"),
    [({}, 0.55), ({"embeddingCol": "maker", "hiddenLayers": [16, 8]}, 0.15)],
)
def test_pipeline_and_fitted_model_save_load_round_trip(
    products, tmp_path, params, bar
):
    pipeline(**params).save(str(tmp_path / "pipeline"))
    model = Pipeline.load(str(tmp_path / "pipeline")).fit(products)
    assert (
        make_rmse_evaluator().evaluate(model.transform(products.filter("held_out")))
        < bar
    )
    assert model.transform(products).columns == [
        *products.columns,
        "features",
        "prediction",
    ]

    model.save(str(tmp_path / "model"))
    with_unseen_df = products.union(
        products.limit(1).withColumn("maker", explode(lit([99, None])))
    )
    assert collect_predictions(
        PipelineModel.load(str(tmp_path / "model")), with_unseen_df
    ) == collect_predictions(model, with_unseen_df)


def test_fit_is_independent_of_partitioning_and_task_count(products):
    settings = {
        "embeddingCol": "maker",
        "blockRows": 100,
        "maxIter": 2,
        "dropout": 0.1,
        "batchNorm": True,
    }
    single_task_model, multi_task_model = (
        pipeline(**settings, numTasks=n).fit(products.repartition(n)) for n in (1, 5)
    )
    assert single_task_model.stages[-1].history == multi_task_model.stages[-1].history
    assert collect_predictions(single_task_model, products) == collect_predictions(
        multi_task_model, products
    )


def test_supports_mllib_tuning_with_array_features(products):
    regressor = NetworkRegressor(labelCol="stars", maxIter=1)
    grid = ParamGridBuilder().addGrid(regressor.stepSize, [1e-6, 0.02]).build()
    tuner = TrainValidationSplit(
        estimator=regressor,
        estimatorParamMaps=grid,
        evaluator=make_rmse_evaluator(),
        parallelism=2,
        seed=1,
    )
    assert (
        tuner.fit(
            products.withColumn("features", array("price"))
        ).bestModel.getStepSize()
        == 0.02
    )


def test_fit_raises_on_empty_input(products):
    with pytest.raises(NoTrainingDataError):
        pipeline().fit(products.limit(0))

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shelflens.jobs.project import Project
from shelflens.session import build_session, session_settings
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: the test queries are too short to amortize its cost.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Fail on implicit cross joins: a missing join condition would be quadratic at scale.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def saved_weights(tiny_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{tiny_dir}/model_weights.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
    saved_weights: list[tuple],
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **awkward.TABLES,
        model_weights=saved_weights,
    )


@pytest.fixture(scope="session")
def empty_dir(
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
    saved_weights: list[tuple],
) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), model_weights=saved_weights)


@pytest.fixture
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so that small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def project(spark: SparkSession, tmp_path) -> Project:
    return Project(spark, str(tmp_path / "project"))

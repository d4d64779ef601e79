"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.files import qualify_path

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name a shared one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(_create_temp_folder(sc))
        return sc.getCheckpointDir()


def _create_temp_folder(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shelflens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint to avoid recomputing results that are read repeatedly."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so that downstream reads can use column and partition pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

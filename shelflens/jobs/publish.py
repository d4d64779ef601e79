"""Publish versioned datasets to the experiment store, so that any result can be reproduced from the store alone.

Each version is written once under a new run id and committed by its run record. Its manifest consists of
``manifest/files`` (JSON Lines with each file's path and size) and ``manifest/dataset.json`` (schema and fingerprints).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from shelflens.domain import DATASET_RUN, SEED, SPLITS
from shelflens.sizing import create_local_df
from shelflens.sources.file_tasks import list_files
from shelflens.sources.files import StoragePath
from shelflens.sources.reports import read_json_lines
from shelflens.sources.run_store import Run, RunStore


def _fingerprint_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregate expressions for each split's row count and order-independent checksum."""
    row_hash = f"cast(xxhash64(to_json(struct({', '.join(sorted(df.columns))}))) AS DECIMAL(28, 0))"
    return [
        expr(aggregate)
        for split in SPLITS
        for aggregate in (
            f"count_if(split = '{split}') AS {split}_rows",
            f"string(sum(if(split = '{split}', {row_hash}, NULL))) AS {split}_checksum",
        )
    ]


def _list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder``, excluding marker and checksum files."""
    return list_files(spark, folder).filter(~col("path").rlike("(^|/)[_.]"))


def publish_dataset(
    store: RunStore,
    name: str,
    task: str,
    splits: DataFrame,
    class_weights: DataFrame | None = None,
    seed: int = SEED,
) -> str:
    """Write ``splits`` as a new version of the dataset ``name`` and return its run id. Earlier versions are retained."""
    run = Run(name, task, DATASET_RUN)
    observation = Observation()
    data_dir, manifest_dir = (
        store.artifact(run.run_id, subdir) for subdir in ("data", "manifest")
    )
    splits.observe(observation, *_fingerprint_aggregates(splits)).write.parquet(
        f"{data_dir}/splits", partitionBy="split"
    )
    if class_weights is not None:
        class_weights.coalesce(1).write.json(f"{data_dir}/class_weights")

    files = _list_data_files(store.spark, data_dir)
    files.write.json(f"{manifest_dir}/files")
    metadata = {"fingerprints": observation.get, "schema": splits.schema.jsonValue()}
    StoragePath.of(store.spark, f"{manifest_dir}/dataset.json").create_json(metadata)
    run.params = {"seed": seed, "n_files": files.count()}
    store.record(run)
    return run.run_id


@dataclass(frozen=True)
class Dataset:
    """A published dataset version. ``files`` and ``fingerprints`` are the manifest's expected values for ``folder``."""

    name: str
    run_id: str
    splits: DataFrame
    files: DataFrame
    fingerprints: dict
    folder: str

    @classmethod
    def newest(cls, store: RunStore, name: str) -> Dataset:
        spark = store.spark
        run_id = store.newest(name, DATASET_RUN)
        data_dir, manifest_dir = (
            store.artifact(run_id, subdir) for subdir in ("data", "manifest")
        )
        metadata = StoragePath.of(spark, f"{manifest_dir}/dataset.json").read_json()
        splits = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{data_dir}/splits"
        )
        files = read_json_lines(
            spark, f"{manifest_dir}/files", "path STRING, size BIGINT"
        )
        return cls(name, run_id, splits, files, metadata["fingerprints"], data_dir)

    def verify(self) -> DataFrame:
        """Return each split's row count, size in bytes, and whether its fingerprint and files match the manifest."""
        spark = self.splits.sparkSession
        actual_fingerprints = self.splits.agg(
            *_fingerprint_aggregates(self.splits)
        ).first()
        joined_files = self.files.join(
            _list_data_files(spark, self.folder).toDF("path", "present"), "path", "full"
        )
        file_aggregates = [
            f"struct(zeroifnull(sum(size) {split_filter}), count_if(NOT size <=> present) {split_filter}) AS {split}"
            for split in SPLITS
            for split_filter in [
                f"FILTER (WHERE startswith(path, 'splits/split={split}/'))"
            ]
        ]
        file_stats = joined_files.selectExpr(*file_aggregates).first()

        def verify_split(split: str) -> tuple:
            (n_bytes, n_changed), keys = file_stats[split], (
                f"{split}_rows",
                f"{split}_checksum",
            )
            is_intact = not n_changed and all(
                actual_fingerprints[key] == self.fingerprints[key] for key in keys
            )
            return (
                self.name,
                split,
                self.run_id,
                actual_fingerprints[f"{split}_rows"],
                n_bytes,
                is_intact,
            )

        schema = "dataset STRING, split STRING, run_id STRING, n_rows BIGINT, n_bytes BIGINT, intact BOOLEAN"
        return create_local_df(spark, map(verify_split, SPLITS), schema)

"""Read and write Parquet tables, optionally partitioned by dataset split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflens.sources import schemas
from shelflens.sources.versions import VersionedOutput


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current version of a versioned table, or an unversioned Parquet table."""
    return spark.read.schema(schema).parquet(VersionedOutput(spark, path).current())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name), schemas.TABLES[name])


def overwrite_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new version of the table at ``path`` and read it back."""
    with VersionedOutput(frame.sparkSession, path).new_version() as version_dir:
        frame.write.parquet(version_dir, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(version_dir)


def write_splits(frame: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned into ``split=<name>`` directories and read it back."""
    return overwrite_table(frame, path, partition_by="split")


def read_splits(
    spark: SparkSession, path: str, schema: str, split_name: str | None = None
) -> DataFrame:
    """Read all splits, or only ``split_name`` using partition pruning."""
    splits = read_parquet(spark, path, f"{schema}, split STRING")
    return splits.filter(col("split") == split_name) if split_name else splits

"""Size checks and helpers for collecting, broadcasting and repartitioning data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 256 << 20


class TableTooLargeError(ValueError):
    """Raised when a table that must be small, such as a word list or a model layer, exceeds its size limit."""


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect a table that does not grow with the input. Raises instead of truncating if it exceeds ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise TableTooLargeError(f"Expected at most {max_rows:,} {what}.")
    return table


def broadcast_small(
    spark: SparkSession, value: object, n_bytes: int, what: str
) -> Broadcast:
    """Broadcast a value that every task needs in full, such as a model. Raises above ``MAX_BROADCAST_BYTES``."""
    if n_bytes > MAX_BROADCAST_BYTES:
        raise TableTooLargeError(
            f"Expected at most {MAX_BROADCAST_BYTES:,} bytes of {what}, but found {n_bytes:,}."
        )
    return spark.sparkContext.broadcast(value)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be scanned without a Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_underpartitioned(df: DataFrame) -> bool:
    return (
        df.rdd.getNumPartitions() * 2 < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it would leave most cores idle.

    The shuffle pays off before parsing or tokenising when the input is a few non-splittable files.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )

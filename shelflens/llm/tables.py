"""Helpers for reading corpus tables, materializing intermediate results and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelflens.llm.arrays import ColumnArrays, coalesce_batches, iter_sorted_groups
from shelflens.operators.joins import join_lookup
from shelflens.session import session_settings
from shelflens.sizing import get_shuffle_partitions
from shelflens.sources.tables import get_table_path
from shelflens.workspace import new_scratch_path

_MIN_DOC_ID = -(2**63)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, so that executor loss does not trigger recomputation.

    The upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def document_id() -> Column:
    """Return ``doc_id`` as a non-null BIGINT. A missing id falls back to a hash of the text, below -2^62."""
    return coalesce(
        col("doc_id").cast("long"),
        shiftrightunsigned(xxhash64(document_text()), 2) + _MIN_DOC_ID,
    )


def document_text(name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_id().alias("doc_id"), document_text().alias("text"))


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Select the original columns nested by ``pack_rows``, followed by ``output_cols``."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *output_cols
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Apply ``pack_rows`` to ``docs`` and left join ``results``, which must have at most one row per ``doc_id``."""
    return join_lookup(pack_rows(docs, doc_id=document_id()), results, "doc_id", "left")


def apply_to_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
    combine: Callable[[Iterator[ColumnArrays]], Iterator[ColumnArrays]] = iter,
) -> DataFrame:
    """Apply ``func`` to bounded-size groups with one integer key, like ``applyInArrow`` but with far less overhead.

    Group processing costs more per byte than adaptive query execution assumes, so partition coalescing is avoided.
    Consecutive keys are assigned round-robin, which spreads a few large groups more evenly than hash partitioning.
    ``combine`` can pre-aggregate the group results within each task.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(combine(map(func, iter_sorted_groups(batches, key))))

    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions, pmod(key, lit(n_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )

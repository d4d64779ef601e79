"""Consume Parquet files from a landing directory with checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from shelflens.session import session_settings
from shelflens.sizing import repartition_if_needed
from shelflens.sources import schemas
from shelflens.sources.files import StoragePath

# State grows with key cardinality, so store it off-heap in RocksDB. Each batch checkpoints only its changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of disk space, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming Parquet source. ``batch_bytes`` limits the micro-batch size regardless of the backlog."""

    spark: SparkSession
    path: str
    batch_bytes: int = 64 * 2**30

    def read(self, table: str) -> DataFrame:
        """Return a streaming DataFrame with the schema of the named input table."""
        reader = self.spark.readStream.schema(schemas.TABLES[table]).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            self.path, recursiveFileLookup=True
        )

    def drain(self, writer: DataStreamWriter, output: str) -> None:
        """Resume from the checkpoint under ``output`` and block until all available files are processed."""
        # A streaming query copies the session configuration at startup.
        with session_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            query = (
                writer.option("checkpointLocation", f"{output}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()


def replay_as_stream(
    df: DataFrame,
    key_col: str,
    work_dir: str,
    job: Callable[[Inbox, str], DataFrame],
    n_batches: int = 3,
) -> DataFrame:
    """Backfill an incremental ``job`` from ``df`` in a new ``work_dir`` and return the job's final result.

    Rows are hash-partitioned by ``key_col`` into ``n_batches`` batches. The job stops after each batch and resumes
    from its checkpoint for the next. The final run has no new input.
    """
    spark = df.sparkSession
    staging_dir = StoragePath.of(spark, f"{work_dir}/waiting")
    inbox_dir = StoragePath.of(spark, f"{work_dir}/inbox")
    batched = repartition_if_needed(df).withColumn(
        "delivery", pmod(xxhash64(key_col), n_batches)
    )
    batched.write.parquet(staging_dir.uri, partitionBy="delivery")
    inbox_dir.make_folder()

    inbox = Inbox(spark, inbox_dir.uri)
    output = f"{work_dir}/output"
    for index, partition_name in enumerate(staging_dir.names()):
        (staging_dir / partition_name).move_to(inbox_dir / f"{index:03d}")
        job(inbox, output)
    return job(inbox, output)

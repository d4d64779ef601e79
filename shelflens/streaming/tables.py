"""A Parquet table with one row per key, maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from shelflens.sizing import collect_bounded, create_local_df
from shelflens.sources.versions import Record, VersionedOutput


class UpsertTable:
    """A merge-on-read table, hash-partitioned by key into ``n_buckets`` buckets that each have a *base* folder.

    Each micro-batch writes only its changed rows, as a delta. Once ``compact_every`` deltas are pending, they are
    compacted into new bases for the affected buckets. Reads also merge only those buckets and scan the rest directly.
    Each step commits atomically with a single record, so a failure leaves the table unchanged and replaying a batch
    is idempotent. The bucket count is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 20,
        n_buckets: int = 256,
    ) -> None:
        self.spark = spark
        self.versions = VersionedOutput(spark, path)
        self.columns = schema.toNullable().toDDL()
        self.keys = keys
        self.compact_every = compact_every
        self._initial = {
            "n_buckets": n_buckets,
            "batch_id": -1,
            "bases": {},
            "changes": [],
            "touched": [],
        }

    def state(self) -> Record:
        """Return the last ``batch_id``, the ``bases`` by bucket, pending ``changes`` and their ``touched`` buckets."""
        latest_commit = self.versions.latest()
        state = {
            name: latest_commit.get(name, default)
            for name, default in self._initial.items()
        }
        return state | {
            "bases": {
                int(bucket): version for bucket, version in state["bases"].items()
            }
        }

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows of ``batch_df``, which must have unique keys."""
        state = self.state()
        version = self.versions.new_name()
        if batch_id <= state["batch_id"]:
            # Consume the replayed batch anyway: the stream's state store advances only when its rows are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            bucket = pmod(xxhash64(*self.keys), lit(state["n_buckets"])).cast("int")
            delta_df = batch_df.withColumns(
                {"_bucket": bucket, "_batch": lit(batch_id).cast("long")}
            )
            delta_df.write.parquet(self.versions.folder(version))
            buckets = collect_bounded(
                self._changes([version]).select("_bucket").distinct(),
                state["n_buckets"],
                "buckets",
            )
            affected_buckets = sorted(
                {*state["touched"], *buckets["_bucket"].to_pylist()}
            )
            state |= {
                "batch_id": batch_id,
                "changes": [*state["changes"], version],
                "touched": affected_buckets,
            }
            self._commit(state)
        if len(state["changes"]) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        state = self.state()
        version = self.versions.new_name()
        merged_df = (
            self._touched_buckets(state)
            .hint("rebalance", "_bucket")
            .withColumn("key_bucket", col("_bucket"))
        )
        merged_df.write.parquet(self.versions.folder(version), partitionBy="key_bucket")
        bases = state["bases"] | dict.fromkeys(state["touched"], version)
        self._commit(state | {"bases": bases, "changes": [], "touched": []})

    def read(self) -> DataFrame:
        state = self.state()
        unchanged_df = self._bases(state, state["bases"].keys() - set(state["touched"]))
        return unchanged_df.unionByName(self._touched_buckets(state)).drop("_bucket")

    def _touched_buckets(self, state: Record) -> DataFrame:
        base_df = self._bases(state, state["bases"].keys() & set(state["touched"]))
        df = base_df.withColumn("_batch", lit(-1)).unionByName(
            self._changes(state["changes"])
        )
        return (
            df.groupBy(*self.keys)
            .agg(max_by(struct(*base_df.columns), "_batch").alias("row"))
            .select("row.*")
        )

    def _bases(self, state: Record, buckets: Collection[int]) -> DataFrame:
        return self._scan(
            [f"{state['bases'][bucket]}/key_bucket={bucket}" for bucket in buckets],
            "_bucket INT",
        )

    def _changes(self, folder_names: Sequence[str]) -> DataFrame:
        return self._scan(folder_names, "_bucket INT, _batch BIGINT")

    def _scan(self, folder_names: Sequence[str], extra_columns: str) -> DataFrame:
        schema = f"{self.columns}, {extra_columns}"
        if not folder_names:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(self.versions.folder, folder_names), recursiveFileLookup=True
        )

    def _commit(self, state: Record) -> None:
        self.versions.commit(
            sorted({*state["bases"].values(), *state["changes"]}), **state
        )

"""Parameter tables, such as word or brand embeddings. Small tables are broadcast and large ones are joined."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelflens.sizing import collect_if_small
from shelflens.workspace import materialize

MAX_BROADCAST_VALUES = 2_000_000

# Takes a subset of a table's rows and the sums aggregated for them in one pass, and returns the updated rows.
UpdateRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), width)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


class HeldTable(NamedTuple):
    """A parameter table that fits in driver memory, sorted by row id."""

    row_ids: np.ndarray
    vectors: np.ndarray

    def leading(self, width: int) -> HeldTable:
        return HeldTable(self.row_ids, self.vectors[:, :width])

    def only(self, row_ids: np.ndarray) -> HeldTable:
        return HeldTable(row_ids, self.vectors[np.searchsorted(self.row_ids, row_ids)])

    def updated(
        self, sums: HeldTable, update_fn: UpdateRule, reuse: bool = False
    ) -> HeldTable:
        """Return a table with ``update_fn`` applied to the rows present in ``sums``. With ``reuse``, update in place."""
        vectors = self.vectors if reuse else self.vectors.copy()
        indices = np.searchsorted(self.row_ids, sums.row_ids)
        vectors[indices] = update_fn(vectors[indices], sums.vectors)
        return HeldTable(self.row_ids, vectors)


class JoinedTable(NamedTuple):
    """A parameter table stored as a ``(row_id, vector)`` DataFrame. Each block looks up its rows with a join."""

    frame: DataFrame
    width: int

    def leading(self, width: int) -> JoinedTable:
        return JoinedTable(
            self.frame.withColumn("vector", F.slice("vector", 1, width)), width
        )

    def updated(
        self, sums: JoinedTable, update_fn: UpdateRule, reuse: bool = False
    ) -> JoinedTable:
        @arrow_udf("array<double>")
        def apply_update(vectors: pa.Array, totals: pa.Array) -> pa.Array:
            rows = to_matrix(vectors).copy()
            has_update = totals.is_valid().to_numpy(zero_copy_only=False)
            if has_update.any():
                rows[has_update] = update_fn(
                    rows[has_update], to_matrix(totals.drop_null())
                )
            return to_vectors(rows)

        joined_df = self.frame.join(
            sums.frame.toDF("row_id", "total"), "row_id", "left"
        )
        return JoinedTable(
            materialize(
                joined_df.select(
                    "row_id", apply_update("vector", "total").alias("vector")
                )
            ),
            self.width,
        )


Table = HeldTable | JoinedTable


def build_parameter_table(
    df: DataFrame, width: int, max_held_values: int = MAX_BROADCAST_VALUES
) -> Table:
    """Build a ``HeldTable`` from ``(row_id, vector)`` rows if they are small enough, else a ``JoinedTable``."""
    rows = collect_if_small(df, max_held_values // width)
    if rows is None:
        return JoinedTable(materialize(df), width)
    rows = rows.sort_by("row_id")
    return HeldTable(rows["row_id"].to_numpy(), to_matrix(rows["vector"], width))


def table_to_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    if isinstance(table, JoinedTable):
        return table.frame
    return spark.createDataFrame(
        pa.table({"row_id": table.row_ids, "vector": to_vectors(table.vectors)})
    )

"""Exact ranks and running aggregates that avoid processing an entire group in a single task.

Rows are split into contiguous buckets along the sort order. One window runs within each bucket, a
second runs over the per-bucket totals, and the two results are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelflens.sizing import get_shuffle_partitions
from shelflens.workspace import materialize

# Maps each running aggregate type to (aggregate function, function that combines two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_running_aggregates(
    df: DataFrame,
    aggregations: Mapping[str, tuple[str, Column]],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``aggregations`` maps each output column to ("sum" | "min" | "max", value). A group's first row gets 0 for
    a sum and null otherwise. ``order_by`` must have no ties. ``bucket`` must be non-decreasing in that order;
    if omitted, the rows are range-partitioned and checkpointed, which works for any ordering.
    """
    if bucket is None:
        df = materialize(
            df.repartitionByRange(*within, *order_by).withColumn(
                "_bucket", spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_bucket", bucket)
    # AQE coalesces a small input into a single partition, which needs no cross-bucket offsets.
    is_single_bucket = bucket is None and df.rdd.getNumPartitions() <= 1
    # Wrap the join key in a struct so that null group values also match.
    df = df.withColumn("_slot", struct(*within, "_bucket")).drop("_bucket")

    bounds = (Window.unboundedPreceding, -1)
    row_window = Window.partitionBy("_slot").orderBy(*order_by).rowsBetween(*bounds)
    bucket_window = (
        Window.partitionBy(*[f"_slot.{key}" for key in within])
        .orderBy("_slot._bucket")
        .rowsBetween(*bounds)
    )

    total_exprs = []
    offset_exprs = []
    output_cols = {}
    for name, (agg_type, value) in aggregations.items():
        agg_fn, combine_fn = _AGGREGATES[agg_type]
        total_exprs.append(agg_fn(value).alias(name))
        offset_exprs.append(agg_fn(name).over(bucket_window).alias(name))
        offset = lit(None) if is_single_bucket else col(f"_carried.{name}")
        output_cols[name] = combine_fn(offset, agg_fn(value).over(row_window))

    if is_single_bucket:
        return df.withColumns(output_cols).drop("_slot")
    offsets = (
        df.groupBy("_slot")
        .agg(*total_exprs)
        .select("_slot", struct(*offset_exprs).alias("_carried"))
    )
    return (
        df.join(offsets, "_slot", "left")
        .withColumns(output_cols)
        .drop("_slot", "_carried")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based BIGINT row number within each group."""
    numbered = with_running_aggregates(
        df, {output_col: ("sum", lit(1))}, order_by, within, bucket
    )
    return numbered.withColumn(output_col, col(output_col) + 1)


def with_random_position(
    df: DataFrame, output_col: str, row_hash: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a uniformly distributed 64-bit ``row_hash``."""
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    bucket = shiftright("_draw", 64 - bucket_bits)
    return with_row_number(
        df.withColumn("_draw", row_hash), output_col, ["_draw"], within, bucket
    ).drop("_draw")

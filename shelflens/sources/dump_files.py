"""Read and write the review dump: zstd-compressed JSON Lines files in any number of subdirectories.

A zstd file is a sequence of independently decodable frames. A frame index divides large files into *splits*, so scan
parallelism scales with the size of the dump rather than its file count. Lines are decoded in the JVM, in the same
stage as the downstream filters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from shelflens.operators.ranking import with_running_aggregates
from shelflens.sizing import TableTooLargeError, get_shuffle_partitions
from shelflens.sources.file_tasks import apply_to_files, list_files, write_files
from shelflens.sources.files import StoragePath
from shelflens.workspace import materialize

# A line ID packs the file's rank by path into the high bits and the line number into this many low bits.
LINE_NUMBER_BITS = 40
SPLIT_BYTES = 16 << 20


def read_dump(
    spark: SparkSession,
    base_dir: str,
    n_tasks: int | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all ``.zst`` files under ``base_dir`` as rows of ``line_id``, ``file_name`` and ``line``.

    Lines end with LF, CRLF or EOF. ``line_id`` is unique and depends only on the file names and the line number.
    Files with multiple splits need an extra pass that counts newlines to determine line numbers. A single-frame
    file is one split regardless of its size.
    Truncated files raise an error.
    """
    files = list_files(spark, base_dir).filter(col("path").endswith(".zst"))
    n_files, n_bytes, max_size = files.selectExpr(
        "count(*)", "zeroifnull(sum(size))", "zeroifnull(max(size))"
    ).first()
    if n_files > 1 << (63 - LINE_NUMBER_BITS):
        raise TableTooLargeError(
            f"Line ids have room for {1 << (63 - LINE_NUMBER_BITS):,} files, but {base_dir} has {n_files:,}."
        )
    max_splits = n_files + n_bytes // split_bytes
    n_tasks = n_tasks or max(
        min(spark.sparkContext.defaultParallelism, max_splits),
        n_bytes // split_bytes,
        1,
    )

    def repartition_by_offset(splits: DataFrame) -> DataFrame:
        """Partition the dump into equal byte ranges, assigning each split by its midpoint."""
        partition_id = expr(
            f"int((bytes_before + (start + end) div 2) div {math.ceil((n_bytes + 1) / n_tasks)})"
        )
        return splits.repartitionById(n_tasks, partition_id)

    files = with_running_aggregates(
        files,
        {"place": ("sum", lit(1)), "bytes_before": ("sum", col("size"))},
        ["path"],
    )
    splits = build_split_index(files, base_dir, split_bytes)
    if max_size <= split_bytes:
        splits = splits.withColumn("lines_before", lit(0))
    else:
        splits = materialize(splits)
        splits = _with_line_offsets(
            splits, repartition_by_offset(splits.filter("end < size")), base_dir
        )

    first_line_id = f"shiftleft(place, {LINE_NUMBER_BITS}) + lines_before + 1"
    read_ranges = repartition_by_offset(splits).selectExpr(
        "path", "start", "end", "size", first_line_id
    )
    lines = apply_to_files(
        read_ranges, base_dir, "Lines", "line_id BIGINT, file_name STRING, line BINARY"
    )
    return lines.withColumn("line", col("line").cast("string"))


def extract_line_number(line_id_col: str = "line_id") -> Column:
    """Extract the 1-based line number within the file from a line ID."""
    return col(line_id_col).bitwiseAND((1 << LINE_NUMBER_BITS) - 1)


def build_split_index(
    files: DataFrame, base_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Expand zstd ``files`` (path, size) to one row per split, with ``start`` and ``end`` byte offsets.

    Each split holds the fewest frames needed to reach ``split_bytes`` or the end of the file.
    """
    partitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    ).select("path", "size", struct("*"))
    schema = (
        StructType().add("file", files.schema).add("start", "long").add("end", "long")
    )
    return apply_to_files(
        partitioned, base_dir, "FrameIndex", schema, split_bytes
    ).select("file.*", "start", "end")


def _with_line_offsets(
    splits: DataFrame, non_final_splits: DataFrame, base_dir: str
) -> DataFrame:
    ranges = non_final_splits.select("path", "start", "end")
    newline_counts = apply_to_files(
        ranges, base_dir, "LineCount", "path STRING, start BIGINT, n_feeds BIGINT"
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = splits.join(newline_counts, ["path", "start"], "left")
    return materialize(
        joined.withColumn(
            "lines_before", zeroifnull(F.sum("n_feeds").over(preceding_window))
        )
    )


def write_dump(lines: DataFrame, base_dir: str) -> int:
    """Compress each ``line`` into the file ``file_name``, in ``line_id`` order, and return the file count.

    Line ranges are compressed into frames in parallel, even within one large file. A single task per file then
    streams the compressed frames to storage.
    """
    StoragePath.of(lines.sparkSession, base_dir).make_folder()
    sort_keys = "file_name", "line_id"
    sorted_lines = (
        lines.select(*sort_keys, "line")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    frames = sorted_lines.mapInArrow(
        _compress_batches, "file_name STRING, line_id BIGINT, frame BINARY"
    )
    return write_files(
        frames.repartition("file_name")
        .sortWithinPartitions(*sort_keys)
        .drop("line_id"),
        base_dir,
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for stop in pc.run_end_encode(batch["file_name"]).run_ends.to_pylist():
            text = "\n".join(batch["line"][start:stop].to_pylist()) + "\n"
            frame = pa.array([pa.compress(text.encode(), "zstd", asbytes=True)])
            yield batch.slice(start, 1).drop_columns("line").append_column(
                "frame", frame
            )
            start = stop

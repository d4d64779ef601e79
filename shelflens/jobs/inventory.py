"""Report the retention status of a project's versioned output folders."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    lit,
    nullif,
    regexp_extract,
    row_number,
    when,
)

from shelflens.sources.file_tasks import list_files, with_file_contents
from shelflens.sources.versions import TIME_FORMAT

_VERSIONED_FILE_PATTERN = r"(?s)\A(.*?)/?(?<![^/])(_versions|_commits)/([^./][^/]*)"


def list_output_folders(
    spark: SparkSession,
    root: str,
    keep: int = 2,
    min_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return (output, folder, n_files, n_bytes, status) for each data folder of each versioned output under ``root``.

    A folder is 'current' if the output's latest version references it. It is 'kept' if one of the latest ``keep``
    versions does, or if it is newer than ``min_age``, since its write may still be in progress. All other folders, left
    by old versions and failed writes, are 'expired'. No retained version references them, so the storage owner can
    delete them; the library never does.
    """
    if keep < 1:
        raise ValueError("The current version must be kept.")
    regex_groups = enumerate(["output", "kind", "name"], start=1)
    path_columns = {
        name: regexp_extract("path", _VERSIONED_FILE_PATTERN, group)
        for group, name in regex_groups
    }
    files = list_files(spark, root).withColumns(path_columns)

    version_rank = row_number().over(Window.partitionBy("output").orderBy(desc("name")))
    commits = (
        files.filter("kind = '_commits'")
        .withColumn("age", version_rank)
        .filter(col("age") <= keep)
    )
    record = from_json(
        col("content").cast("string"), "folders ARRAY<STRING>", {"mode": "FAILFAST"}
    )
    folder_refs = with_file_contents(commits, root, "path").select(
        "output", "age", explode(record["folders"]).alias("name")
    )
    referenced_folders = folder_refs.groupBy("output", "name").agg(
        F.min("age").alias("age")
    )

    size_aggregates = count("*").alias("n_files"), F.sum("size").alias("n_bytes")
    folders = (
        files.filter("kind = '_versions'")
        .groupBy("output", "name")
        .agg(*size_aggregates)
    )
    is_retained = col("age").isNotNull() | (
        col("name") >= f"{datetime.now(UTC) - min_age:{TIME_FORMAT}}"
    )
    return folders.join(referenced_folders, ["output", "name"], "left").select(
        "output",
        concat_ws(
            "/", lit(root), nullif("output", lit("")), lit("_versions"), "name"
        ).alias("folder"),
        "n_files",
        "n_bytes",
        when(col("age") == 1, "current")
        .when(is_retained, "kept")
        .otherwise("expired")
        .alias("status"),
    )

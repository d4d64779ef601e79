"""Read and write exports for users and external tools: CSV reports, JSON Lines and single-document JSON summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflens.sources.versions import VersionedOutput

# RFC 4180 quoting, with no whitespace trimming.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unquoted empty fields are read as null with any nullValue. With the default, quoted empty strings would be too.
_NULL_SENTINEL = "￿\x00null"


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a new version of the CSV report at ``path`` and read it back."""
    with VersionedOutput(frame.sparkSession, path).new_version() as version_dir:
        frame.write.options(**_CSV_OPTIONS).csv(version_dir)
    return read_csv(frame.sparkSession, path, frame.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )
    return reader.csv(VersionedOutput(spark, path).current(), schema)


def write_json_lines(frame: DataFrame, path: str) -> DataFrame:
    """Write a new version of the UTF-8 JSON Lines output at ``path``, including null fields, and read it back."""
    with VersionedOutput(frame.sparkSession, path).new_version() as version_dir:
        frame.write.json(version_dir, ignoreNullFields=False)
    return read_json_lines(frame.sparkSession, path, frame.schema)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.json(
        VersionedOutput(spark, path).current(), schema, mode="FAILFAST"
    )


def write_json_document(summary: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as a nested JSON document, omitting null fields."""
    with VersionedOutput(summary.sparkSession, path).new_version() as version_dir:
        summary.coalesce(1).write.json(version_dir, ignoreNullFields=True)


def read_json_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a compact or pretty-printed JSON document as a single-row DataFrame."""
    return spark.read.json(
        VersionedOutput(spark, path).current(), schema, multiLine=True, mode="FAILFAST"
    )

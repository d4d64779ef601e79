"""The page store: one small file per saved search page, at ``<category>/<tag>/page_<NNN>.json``.

Listing and reading run on executors. Spark's built-in file index would hold all paths on the driver and skip
zero-length files, which must be reported as corrupt pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, split, try_validate_utf8

from shelflens.sources.file_tasks import list_files, with_file_contents, write_files
from shelflens.sources.files import StoragePath

_PAGE_PATH_PATTERN = r"\A[^/]+/[^/]+/page_[0-9]{3}\.json\z"


def write_page_files(pages: DataFrame, base_dir: str) -> int:
    """Write each ``body`` to its ``page_path`` and return the file count. Other files are not modified."""
    StoragePath.of(pages.sparkSession, base_dir).make_folder()
    return write_files(pages.select("page_path", "body"), base_dir)


def list_page_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the ``page_path`` and ``size`` of every page in the store."""
    return (
        list_files(spark, base_dir)
        .filter(col("path").rlike(_PAGE_PATH_PATTERN))
        .withColumnRenamed("path", "page_path")
    )


def read_page_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ``page_path`` and ``body`` of every page in the store."""
    return with_page_bodies(list_page_files(spark, base_dir).drop("size"), base_dir)


def compute_store_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count saved searches, pages, zero-length pages and bytes per category, using only the file listing."""
    category, tag = (
        split("page_path", "/")[index].alias(name)
        for index, name in enumerate(["category", "tag"])
    )
    agg_exprs = (
        "count(DISTINCT tag) AS n_searches",
        "count(*) AS n_pages",
        "count_if(size = 0) AS n_empty",
    )
    pages = list_page_files(spark, base_dir).select(category, tag, "size")
    return pages.groupBy("category").agg(
        *map(expr, agg_exprs), F.sum("size").alias("n_bytes")
    )


def with_page_bodies(pages: DataFrame, base_dir: str) -> DataFrame:
    """Add a ``body`` column read from each row's ``page_path``. No other pages are opened.

    A file with invalid UTF-8, such as one truncated mid-character, is read as an empty string and counts as corrupt.
    """
    body = coalesce(try_validate_utf8(col("content").cast("string")), lit(""))
    return (
        with_file_contents(pages, base_dir, "page_path")
        .withColumn("body", body)
        .drop("content")
    )

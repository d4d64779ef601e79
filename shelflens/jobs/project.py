"""Project directory layout and the outputs shared between pipeline stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources import schemas
from shelflens.sources.reports import read_json_document, write_json_document
from shelflens.sources.run_store import RunStore
from shelflens.sources.tables import (
    overwrite_table,
    read_parquet,
    read_splits,
    write_splits,
)
from shelflens.sources.versions import VersionedOutput


@dataclass(frozen=True)
class Output:
    spark: SparkSession
    path: str
    schema: str

    def completed_at(self) -> str | None:
        return VersionedOutput(self.spark, self.path).latest().get("committed_at")

    def is_complete(self) -> bool:
        return self.completed_at() is not None

    def is_current(self, source: Output) -> bool:
        """Return whether both outputs are committed and ``source`` is no newer than this output."""
        commit_times = source.completed_at(), self.completed_at()
        return None not in commit_times and commit_times[0] <= commit_times[1]


class Table(Output):
    def write(self, df: DataFrame) -> DataFrame:
        return overwrite_table(df, self.path)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.schema)

    def earlier(self, versions_back: int = 1) -> DataFrame:
        """Read the table as of ``versions_back`` versions before the latest."""
        return read_parquet(
            self.spark,
            VersionedOutput(self.spark, self.path).open(versions_back)[0],
            self.schema,
        )


class Splits(Output):
    def write(self, df: DataFrame) -> DataFrame:
        return write_splits(df, self.path)

    def read(self, split: str | None = None) -> DataFrame:
        return read_splits(self.spark, self.path, self.schema, split)


class JsonDocument(Output):
    def write(self, summary: DataFrame) -> DataFrame:
        write_json_document(summary, self.path)
        return self.read()

    def read(self) -> DataFrame:
        return read_json_document(self.spark, self.path, self.schema)


class Project:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

        self.catalog = Table(spark, f"{root}/interim/catalog", schemas.CATALOG)
        self.corrupt_pages = Table(
            spark, f"{root}/interim/corrupt_pages", "page_path STRING"
        )
        self.collection_summary = JsonDocument(
            spark, f"{root}/interim/collection_summary", schemas.COLLECTION_SUMMARY
        )
        self.reviews = Table(spark, f"{root}/interim/reviews", schemas.REVIEWS)
        self.sampling_summary = JsonDocument(
            spark, f"{root}/interim/sampling_summary", schemas.SAMPLING_SUMMARY
        )
        self.snapshot = JsonDocument(spark, f"{root}/snapshot", schemas.SNAPSHOT)

        self.clean_catalog = Table(
            spark, f"{root}/processed/catalog", schemas.CLEAN_CATALOG
        )
        self.catalog_splits = Splits(
            spark, f"{root}/processed/catalog_splits", schemas.CLEAN_CATALOG
        )
        self.clean_reviews = Table(
            spark, f"{root}/processed/reviews", schemas.CLEAN_REVIEWS
        )
        self.review_splits = Splits(
            spark, f"{root}/processed/review_splits", schemas.CLEAN_REVIEWS
        )
        self.class_weights = JsonDocument(
            spark, f"{root}/processed/class_weights", schemas.CLASS_WEIGHTS
        )

        self.store = RunStore(spark, f"{root}/experiments")

    def interim(self, name: str) -> str:
        return f"{self.root}/interim/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

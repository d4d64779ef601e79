"""Queries that ingest the raw review dump and extract reviews from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.domain import REVIEWS_PER_MARK
from shelflens.jobs import ingest
from shelflens.operators import matching
from shelflens.plans import inputs
from shelflens.sizing import is_underpartitioned
from shelflens.sources.reports import write_json_lines
from shelflens.sources.tables import read_table
from shelflens.workspace import new_scratch_path


def _load_matched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = matching.resolve_product_categories(
        read_table(spark, data_dir, "listings")
    )
    lines = read_table(spark, data_dir, "feedback_lines")
    return matching.match_lines_to_products(
        lines, categories, redistribute=is_underpartitioned(lines)
    )


def match_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews in the dump that match a catalog product and have both a mark and text."""
    return matching.filter_valid_reviews(_load_matched_lines(spark, data_dir))


def sampling_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump lines that match the catalog, and the valid reviews per mark before and after the sample cap."""
    return matching.compute_sampling_funnel(
        _load_matched_lines(spark, data_dir), REVIEWS_PER_MARK
    )


def approx_dump_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products in each dump file, and how many of them are in the catalog."""
    return matching.estimate_dump_coverage(
        read_table(spark, data_dir, "feedback_lines"),
        read_table(spark, data_dir, "listings"),
    )


def land_feedback_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the compressed dump into a landing table and return reconciliation counts for each file."""
    return ingest.land_dump(
        inputs.create_scratch_project(spark), inputs.dump(spark, data_dir)
    )


def locate_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and line number of each line in the compressed dump that is malformed or has no product id."""
    return ingest.damaged_lines(spark, inputs.dump(spark, data_dir))


def build_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review ingestion job on the compressed dump and return the capped sample it wrote."""
    catalog = read_table(spark, data_dir, "listings")
    return ingest.build_reviews(
        inputs.create_scratch_project(spark), inputs.dump(spark, data_dir), catalog
    ).drop("review_id")


def export_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as JSON Lines and return the rows read back from the export."""
    return write_json_lines(
        read_table(spark, data_dir, "reviews"), new_scratch_path(spark, "reviews-jsonl")
    )

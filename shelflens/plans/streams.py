"""Queries that backfill the streaming jobs by replaying the input tables across multiple batches and restarts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflens.plans import inputs
from shelflens.sources.tables import read_table
from shelflens.streaming import pages, reviews
from shelflens.streaming.inbox import Inbox, replay_as_stream
from shelflens.workspace import new_scratch_path


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    key_col: str,
    job: Callable[[Inbox, str], DataFrame],
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table),
        key_col,
        new_scratch_path(spark, "stream"),
        job,
    )


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append the products from each page as it arrives."""
    return _backfill(spark, data_dir, "search_pages", "page_path", pages.ingest_pages)


def stream_first_seen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate products per category, keeping the first occurrence regardless of arrival order."""
    return _backfill(
        spark, data_dir, "search_pages", "page_path", pages.track_first_sightings
    )


def stream_feedback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append the valid reviews of catalog products as dump lines arrive."""
    job = partial(
        reviews.ingest_feedback, catalog=read_table(spark, data_dir, "listings")
    )
    return _backfill(spark, data_dir, "feedback_lines", "line_id", job)


def stream_mark_reservoir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a uniform reservoir sample of valid reviews, capped per mark, as dump lines arrive."""
    job = partial(reviews.track_sample, catalog=read_table(spark, data_dir, "listings"))
    sample = _backfill(spark, data_dir, "feedback_lines", "line_id", job)
    return sample.select("mark", "slot", "n_seen", "line_id", "nm_id", "text")


def stream_product_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's main complaint as reviews arrive."""
    job = partial(
        reviews.track_complaints, rules=inputs.load_aspect_rules(spark, data_dir)
    )
    return _backfill(spark, data_dir, "reviews", "review_id", job)

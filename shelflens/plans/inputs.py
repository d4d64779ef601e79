"""Input loaders and setup helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelflens.domain import NoTrainingDataError
from shelflens.functions.draws import split_by_last_digit
from shelflens.jobs.project import Project
from shelflens.operators.aspects import AspectRules
from shelflens.operators.cleaning import clean_catalog, clean_reviews
from shelflens.sizing import create_local_df, repartition_if_needed
from shelflens.sources.dump_files import write_dump
from shelflens.sources.page_files import write_page_files
from shelflens.sources.tables import read_table
from shelflens.workspace import new_scratch_path

Query = Callable[[SparkSession, str], DataFrame]


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned products with a deterministic train/val/test split."""
    return clean_catalog(read_table(spark, data_dir, "listings")).withColumn(
        "split", split_by_last_digit("nm_id")
    )


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned reviews with a deterministic train/val/test split."""
    return clean_reviews(read_table(spark, data_dir, "reviews")).withColumn(
        "split", split_by_last_digit("review_id")
    )


def load_aspect_rules(spark: SparkSession, data_dir: str) -> AspectRules:
    return AspectRules.from_lexicon(
        read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "lemmas")
    )


def load_tagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_aspect_rules(spark, data_dir).tag(reviews(spark, data_dir))


def page_store(spark: SparkSession, data_dir: str) -> str:
    """Write the ``search_pages`` table to a page store in a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "pages")
    write_page_files(
        repartition_if_needed(read_table(spark, data_dir, "search_pages")), output_dir
    )
    return output_dir


def dump(spark: SparkSession, data_dir: str) -> str:
    """Write the ``feedback_lines`` table as compressed files in a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "dump")
    write_dump(read_table(spark, data_dir, "feedback_lines"), output_dir)
    return output_dir


def create_scratch_project(spark: SparkSession) -> Project:
    return Project(spark, new_scratch_path(spark, "project"))


def return_empty_if_no_train_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a training query to return an empty DataFrame instead of raising when there is no training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingDataError:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator

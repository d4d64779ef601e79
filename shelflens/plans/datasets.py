"""Queries that summarize, clean, split, balance and publish the catalog and review datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.domain import MARK_EXPERIMENT, RATING_EXPERIMENT
from shelflens.jobs import prepare, snapshot
from shelflens.jobs.publish import Dataset, publish_dataset
from shelflens.operators import profiling, sampling
from shelflens.plans import inputs
from shelflens.sources.tables import read_table
from shelflens.workspace import materialize, run_concurrently


def dataset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the raw catalog and reviews, and return its metrics."""
    catalog = read_table(spark, data_dir, "listings")
    reviews = read_table(spark, data_dir, "reviews")
    return snapshot.extract_snapshot_metrics(
        snapshot.take_snapshot(inputs.create_scratch_project(spark), catalog, reviews)
    )


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return random 70/10/20 splits of the cleaned catalog, with exact split sizes."""
    return prepare.prepare_catalog(
        inputs.create_scratch_project(spark), read_table(spark, data_dir, "listings")
    ).splits


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 70/10/20 splits of the cleaned, tagged reviews, stratified by ``mark``."""
    reviews = read_table(spark, data_dir, "reviews")
    rules = inputs.load_aspect_rules(spark, data_dir)
    return prepare.prepare_reviews(
        inputs.create_scratch_project(spark), reviews, rules
    ).splits


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and publish both datasets, then reload their latest versions and verify each split."""
    project = inputs.create_scratch_project(spark)

    def publish_products() -> DataFrame:
        prepared = prepare.prepare_catalog(
            project, read_table(spark, data_dir, "listings")
        )
        publish_dataset(project.store, RATING_EXPERIMENT, "rating", prepared.splits)
        return Dataset.newest(project.store, RATING_EXPERIMENT).verify()

    def publish_reviews() -> DataFrame:
        rules = inputs.load_aspect_rules(spark, data_dir)
        prepared = prepare.prepare_reviews(
            project, read_table(spark, data_dir, "reviews"), rules
        )
        publish_dataset(
            project.store,
            MARK_EXPERIMENT,
            "mark",
            prepared.splits,
            project.class_weights.read(),
        )
        return Dataset.newest(project.store, MARK_EXPERIMENT).verify()

    product_checks, review_checks = run_concurrently(
        spark, publish_products, publish_reviews
    )
    return product_checks.union(review_checks)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return inverse-frequency class weights that balance ``mark`` in the training split."""
    summary = profiling.class_weight_summary(
        inputs.reviews(spark, data_dir).filter("split = 'train'")
    )
    class_counts = (
        inputs.create_scratch_project(spark)
        .class_weights.write(summary)
        .selectExpr("explode(train_counts)", "weights")
    )
    return class_counts.selectExpr(
        "int(key) AS mark", "value AS n_train", "weights[key] AS weight"
    )


def balanced_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training review's position, if sampled, in a shuffled subsample with equal counts per ``mark``."""
    train = (
        inputs.reviews(spark, data_dir)
        .filter("split = 'train'")
        .select("review_id", "mark")
    )
    return sampling.balanced_subsample(materialize(train), "review_id", "mark")

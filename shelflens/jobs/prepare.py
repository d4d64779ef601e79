"""Clean the catalog and reviews, and split them into train, validation and test sets."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from shelflens.domain import SEED, SPLITS
from shelflens.jobs.project import Project, Splits
from shelflens.operators.aspects import AspectRules
from shelflens.operators.cleaning import clean_catalog, clean_reviews
from shelflens.operators.profiling import class_weight_summary
from shelflens.operators.sampling import random_split

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prepared:
    """The stored splits and their row counts, keyed by 'clean' (the total), 'train', 'val' and 'test'."""

    splits: DataFrame
    counts: dict[str, int]


def prepare_catalog(
    project: Project,
    catalog: DataFrame,
    test_fraction: float = 0.2,
    val_fraction: float = 0.1,
    seed: int = SEED,
) -> Prepared:
    """Write the clean catalog and its random splits."""
    clean_df = project.clean_catalog.write(clean_catalog(catalog))
    return _write_splits(
        project.catalog_splits,
        random_split(clean_df, "nm_id", test_fraction, val_fraction, seed=seed),
    )


def prepare_reviews(
    project: Project,
    reviews: DataFrame,
    rules: AspectRules,
    test_fraction: float = 0.2,
    val_fraction: float = 0.1,
    seed: int = SEED,
) -> Prepared:
    """Write the clean, tagged reviews, their splits stratified by mark, and the train split's class weights."""
    clean_df = project.clean_reviews.write(rules.tag(clean_reviews(reviews)))
    prepared = _write_splits(
        project.review_splits,
        random_split(clean_df, "review_id", test_fraction, val_fraction, "mark", seed),
    )
    project.class_weights.write(
        class_weight_summary(project.review_splits.read("train"))
    )
    return prepared


def _write_splits(output: Splits, df: DataFrame) -> Prepared:
    observation = Observation()
    split_counts = [count_if(col("split") == split).alias(split) for split in SPLITS]
    stored_df = output.write(
        df.observe(observation, count("*").alias("clean"), *split_counts)
    )
    log.info("Wrote %s: %s", output.path, observation.get)
    return Prepared(stored_df, observation.get)

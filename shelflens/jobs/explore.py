"""Profile the clean catalog and reviews, and export negative reviews by aspect."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shelflens.functions.feedback import is_negative
from shelflens.jobs.project import Project
from shelflens.operators import aspects, profiling
from shelflens.operators.distributions import box_stats
from shelflens.operators.lexicon import with_display_names
from shelflens.sources.reports import write_csv
from shelflens.workspace import run_concurrently


def explore(
    project: Project, products: DataFrame, reviews: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Write each chart's data as a CSV report and return the headline metrics.

    ``products`` and ``reviews`` are scanned many times, so pass materialized tables. ``reviews`` must have the aspect
    flag columns and a ``split`` column.
    """
    report_builders = {
        "catalog_histograms": lambda: profiling.catalog_histograms(products),
        "rating_box_stats": lambda: box_stats(products, "rating", "category"),
        "category_price_medians": lambda: profiling.price_medians(products),
        "correlation_matrix": lambda: profiling.catalog_correlations(products),
        "mark_distribution": lambda: profiling.mark_distribution(reviews),
        "review_length_histogram": lambda: profiling.review_length_histogram(reviews),
        "review_length_quantiles": lambda: profiling.review_length_quantiles(reviews),
        "top_words": lambda: profiling.top_words_by_mark(reviews, lexicon),
        "aspect_shares_by_mark": lambda: aspects.compute_aspect_shares(reviews, "mark"),
        "negative_aspects_by_category": lambda: with_display_names(
            aspects.negative_aspects_by_category(reviews),
            lexicon,
            "category",
            "leading_aspect",
        ),
        "aspect_examples": lambda: aspects.select_aspect_examples(reviews),
    }

    def write_report(
        name: str, build: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, write_csv(build(), project.report(name))

    reports = dict(
        run_concurrently(
            project.spark,
            *[partial(write_report, *item) for item in report_builders.items()],
        )
    )
    return profiling.headline_metrics(
        products, reviews, reports["review_length_quantiles"]
    )


def extract_negative_reviews(
    project: Project, tagged_reviews: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Write one row per negative review and mentioned aspect, with display names, and return the stored report."""
    mentions = aspects.explode_aspects(tagged_reviews.filter(is_negative()))
    report_df = with_display_names(mentions, lexicon, "aspect", "category")
    columns = (
        "review_id",
        "aspect",
        "aspect_title",
        "nm_id",
        "category",
        "category_title",
        "mark",
        "text",
    )
    return write_csv(report_df.select(*columns), project.report("negative_reviews"))

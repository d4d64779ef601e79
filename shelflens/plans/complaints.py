"""Queries that analyze buyer complaints and prioritize listings to fix."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflens.domain import ASPECT_FLAGS
from shelflens.jobs.diagnose import RawInputs, diagnose
from shelflens.jobs.explore import extract_negative_reviews
from shelflens.models.rating_networks import TabledRatingModel
from shelflens.operators import aspects, complaints
from shelflens.operators.cleaning import normalize_reviews
from shelflens.plans import inputs
from shelflens.sizing import repartition_if_needed
from shelflens.sources.tables import read_table
from shelflens.workspace import run_concurrently


def _load_model_and_rules(spark: SparkSession, data_dir: str) -> list:
    weights = read_table(spark, data_dir, "model_weights")
    return run_concurrently(
        spark,
        lambda: TabledRatingModel.load(weights),
        lambda: inputs.load_aspect_rules(spark, data_dir),
    )


def risk_report(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` reviewed products with the lowest predicted rating, each with its main complaint."""
    model, rules = _load_model_and_rules(spark, data_dir)
    scored_products = model.predict(inputs.load_products(spark, data_dir))
    tagged_reviews = rules.tag(inputs.reviews(spark, data_dir))
    return complaints.build_risk_report(scored_products, tagged_reviews, top_n).drop(
        "n_clean", "n_negative"
    )


def fix_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviewed products with a low predicted rating by risk, and rank each product's complaints."""
    model, rules = _load_model_and_rules(spark, data_dir)
    scored_products = model.predict(inputs.load_products(spark, data_dir))
    return complaints.rank_fix_priorities(
        scored_products, read_table(spark, data_dir, "reviews"), rules
    )


def diagnose_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw page and dump files to the risk report, keeping all valid reviews."""
    page_store, dump, (model, rules) = run_concurrently(
        spark,
        *[
            partial(loader, spark, data_dir)
            for loader in (inputs.page_store, inputs.dump, _load_model_and_rules)
        ],
    )
    plan = read_table(spark, data_dir, "search_plan")
    lexicon = read_table(spark, data_dir, "lexicon")
    raw_inputs = RawInputs(plan, page_store, dump, lexicon)
    return diagnose(
        inputs.create_scratch_project(spark), raw_inputs, rules, model, cap=None
    ).drop("category_title", "complaint_title")


def tag_review_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each review mentions a defect, size, delivery, quality or price."""
    reviews = normalize_reviews(
        repartition_if_needed(read_table(spark, data_dir, "reviews"))
    )
    return (
        inputs.load_aspect_rules(spark, data_dir)
        .tag(reviews)
        .select("review_id", *ASPECT_FLAGS)
    )


def main_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent complaint for each reviewed product."""
    return complaints.get_main_complaints(inputs.load_tagged_reviews(spark, data_dir))


def aspect_shares_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reviews that mention each aspect, grouped by ``mark``."""
    return aspects.compute_aspect_shares(
        inputs.load_tagged_reviews(spark, data_dir), "mark"
    )


def negative_aspects_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative reviews that mention each aspect, grouped by category."""
    return aspects.negative_aspects_by_category(
        inputs.load_tagged_reviews(spark, data_dir)
    )


def aspect_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select two negative reviews per aspect for spot-checking the tagging rules."""
    return aspects.select_aspect_examples(inputs.load_tagged_reviews(spark, data_dir))


def negative_review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the negative reviews for each aspect as CSV and return the report rows."""
    tagged_reviews = inputs.load_tagged_reviews(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    return extract_negative_reviews(
        inputs.create_scratch_project(spark), tagged_reviews, lexicon
    )

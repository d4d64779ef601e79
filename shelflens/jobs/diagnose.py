"""End-to-end pipeline from raw search pages and the review dump to the risk report."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelflens.domain import REVIEWS_PER_MARK, SEED
from shelflens.jobs.collect import build_catalog
from shelflens.jobs.ingest import build_reviews
from shelflens.jobs.prepare import prepare_catalog, prepare_reviews
from shelflens.jobs.project import Project
from shelflens.jobs.snapshot import take_snapshot
from shelflens.models import Model
from shelflens.operators.aspects import AspectRules
from shelflens.operators.complaints import build_risk_report
from shelflens.operators.lexicon import with_display_names
from shelflens.sources.reports import write_csv
from shelflens.workspace import run_concurrently

log = logging.getLogger(__name__)

STAGES = ("catalog", "reviews", "prepare", "report")


@dataclass(frozen=True)
class RawInputs:
    plan: DataFrame
    page_store: str
    dump: str
    lexicon: DataFrame


def write_risk_report(
    project: Project, model: Model, lexicon: DataFrame, top_n: int = 10
) -> DataFrame:
    """Write the risk report across all of the project's splits, with display names, and return the saved report."""
    report_df = build_risk_report(
        model.predict(project.catalog_splits.read()),
        project.review_splits.read(),
        top_n,
    )
    display_df = (
        with_display_names(report_df, lexicon, "category", "complaint")
        .orderBy("risk_rank")
        .limit(top_n)
    )
    return write_csv(display_df, project.report("risk_report"))


def find_first_incomplete_stage(project: Project) -> str:
    """Return the stage to resume from: the first one with an output that is missing or older than its upstream."""
    dependencies = [
        ("catalog", project.collection_summary, project.catalog),
        ("reviews", project.reviews, project.catalog),
        ("reviews", project.sampling_summary, project.reviews),
        ("prepare", project.snapshot, project.sampling_summary),
        ("prepare", project.catalog_splits, project.catalog),
        ("prepare", project.catalog_splits, project.clean_catalog),
        ("prepare", project.clean_reviews, project.reviews),
        ("prepare", project.review_splits, project.clean_reviews),
        ("prepare", project.class_weights, project.review_splits),
    ]
    return next(
        (
            stage
            for stage, output, upstream in dependencies
            if not output.is_current(upstream)
        ),
        "report",
    )


def diagnose(
    project: Project,
    raw_inputs: RawInputs,
    rules: AspectRules,
    model: Model,
    cap: int | None = REVIEWS_PER_MARK,
    top_n: int = 10,
    seed: int = SEED,
    start_at: str = STAGES[0],
) -> DataFrame:
    """Run the pipeline starting at ``start_at``. Stages exchange data only through persisted outputs."""
    pending_stages = STAGES[STAGES.index(start_at) :]
    log.info("Running the stages %s in %s", pending_stages, project.root)
    if "catalog" in pending_stages:
        build_catalog(project, raw_inputs.plan, raw_inputs.page_store)
    if "reviews" in pending_stages:
        build_reviews(project, raw_inputs.dump, project.catalog.read(), cap, seed)
    if "prepare" in pending_stages:
        run_concurrently(
            project.spark,
            lambda: take_snapshot(
                project, project.catalog.read(), project.reviews.read()
            ),
            lambda: prepare_catalog(project, project.catalog.read(), seed=seed),
            lambda: prepare_reviews(project, project.reviews.read(), rules, seed=seed),
        )
    return write_risk_report(project, model, raw_inputs.lexicon, top_n)

"""Summarize all collected data in a single snapshot document."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelflens.jobs.project import Project
from shelflens.operators.profiling import catalog_summary, review_summary


def take_snapshot(
    project: Project,
    catalog: DataFrame | None,
    reviews: DataFrame | None,
    today: date | None = None,
) -> DataFrame:
    """Write the snapshot and return the stored document. Sections for missing or empty inputs are omitted.

    The project's collection and sampling summaries are included if they exist.
    """
    sections = {}
    if project.collection_summary.is_complete():
        sections["collection"] = project.collection_summary.read()
    if catalog is not None:
        sections["catalog"] = catalog_summary(catalog)
    if reviews is not None:
        sections["reviews"] = review_summary(reviews)
    if project.sampling_summary.is_complete():
        sections["sampling"] = project.sampling_summary.read()

    section_structs = {
        name: section.select(struct("*")).scalar() for name, section in sections.items()
    }
    collected_at = (
        col("collection.collected_at")
        if "collection" in sections
        else lit(today or date.today())
    )
    document = project.spark.range(0, 1, 1, 1).withColumns(section_structs)
    return project.snapshot.write(
        document.select(
            collected_at.alias("collected_at"),
            lit("nm_id").alias("link_key"),
            *sections,
        )
    )


def extract_snapshot_metrics(snapshot: DataFrame) -> DataFrame:
    """Flatten a snapshot's catalog and review sections into one row per metric."""

    def build_metric_sql(
        field: str, item: str = "''", n: str = "NULL", amount: str = "NULL"
    ) -> str:
        section, measure = field.split(".")
        key_fields = f"'{section}' AS section, '{measure}' AS measure, {item} AS item"
        return f"if({section} IS NULL, NULL, struct({key_fields}, bigint({n}) AS n, double({amount}) AS amount))"

    totals = [
        build_metric_sql(field, n=field)
        for field in ("catalog.n_products", "reviews.n_reviews")
    ]
    amounts = [
        build_metric_sql(field, amount=field)
        for field in ("catalog.rating_mean", "catalog.price_median")
    ]
    breakdowns = [
        f"coalesce(transform(map_entries({field}), entry -> {build_metric_sql(field, 'entry.key', 'entry.value')}), array())"
        for field in ("catalog.by_category", "reviews.by_mark", "reviews.by_category")
    ]
    metrics_sql = (
        f"concat(array({', '.join(totals + amounts)}), {', '.join(breakdowns)})"
    )
    return snapshot.selectExpr(f"inline(array_compact({metrics_sql}))")

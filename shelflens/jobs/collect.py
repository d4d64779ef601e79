"""Build the product catalog from saved search pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from shelflens.domain import MAX_PAGES, PRODUCTS_PER_CATEGORY
from shelflens.functions.columns import collect_map
from shelflens.jobs.project import Project
from shelflens.operators import collection
from shelflens.operators.changes import diff_rows
from shelflens.operators.pages import find_page_repairs, parse_pages
from shelflens.sources import schemas
from shelflens.sources.page_files import (
    read_page_files,
    with_page_bodies,
    write_page_files,
)
from shelflens.workspace import materialize, materialize_as_parquet, run_concurrently


def build_catalog(
    project: Project,
    plan: DataFrame,
    page_store: str,
    target: int = PRODUCTS_PER_CATEGORY,
    max_pages: int = MAX_PAGES,
    collected_at: date | None = None,
) -> DataFrame:
    """Write the catalog, its summary and the list of corrupt pages, and return the collection status per category.

    Does not modify the page store. All pages are parsed for product ids, but only pages that contribute
    new products are parsed with the full schema.
    """
    parsed_df = materialize_as_parquet(
        parse_pages(read_page_files(project.spark, page_store), schemas.PRODUCT_ID_ONLY)
    )
    reached_searches_df, _ = run_concurrently(
        project.spark,
        lambda: materialize(
            collection.get_reached_searches(plan, parsed_df, target, max_pages)
        ),
        lambda: project.corrupt_pages.write(
            parsed_df.filter("products IS NULL").select("page_path")
        ),
    )
    new_product_pages_df = with_page_bodies(
        collection.get_pages_with_new_products(reached_searches_df), page_store
    )
    project.catalog.write(collection.catalog_rows(parse_pages(new_product_pages_df)))

    status_df = collection.summarize_collection_status(reached_searches_df)
    project.collection_summary.write(
        status_df.agg(
            lit(collected_at or date.today()).alias("collected_at"),
            lit(target).alias("target"),
            lit(max_pages).alias("max_pages"),
            collection.is_complete().alias("complete"),
            expr("zeroifnull(sum(n_products)) AS n_products"),
            collect_map(
                "category", struct("n_products", "reason", "blocked_path")
            ).alias("by_category"),
        )
    )
    return status_df


def resume_collection(
    project: Project,
    plan: DataFrame,
    page_store: str,
    responses: DataFrame,
    target: int = PRODUCTS_PER_CATEGORY,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Backfill missing and corrupt pages in the page store from ``responses``, then rebuild the catalog."""
    # Materialize before writing, because the repairs are computed from the same store they are written to.
    repairs_df = materialize(
        find_page_repairs(plan, read_page_files(project.spark, page_store), responses)
    )
    write_page_files(repairs_df, page_store)
    return build_catalog(project, plan, page_store, target, max_pages)


def catalog_changes(project: Project, versions_back: int = 1) -> DataFrame:
    """Diff the current catalog against the version ``versions_back`` builds earlier, ignoring position (``seq``)."""
    previous_df, current_df = (
        version.drop("seq")
        for version in (project.catalog.earlier(versions_back), project.catalog.read())
    )
    return diff_rows(previous_df, current_df, ["category", "nm_id"])

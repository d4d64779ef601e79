"""Queries over cached search pages and the product catalog built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs import collect
from shelflens.operators import collection, pages
from shelflens.plans import inputs
from shelflens.sizing import repartition_if_needed
from shelflens.sources import schemas
from shelflens.sources.page_files import compute_store_usage
from shelflens.sources.tables import overwrite_table, read_table
from shelflens.workspace import materialize, new_scratch_path


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "search_pages").select("page_path", "body")
    )


def _load_plan_and_page_ids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parsed = pages.parse_pages(
        _read_search_pages(spark, data_dir), schemas.PRODUCT_ID_ONLY
    )
    return read_table(spark, data_dir, "search_plan"), parsed


def _with_complete_flag(status: DataFrame) -> DataFrame:
    return status.withColumn("complete", status.agg(collection.is_complete()).scalar())


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed pages into one row per product occurrence, with its catalog columns, page and position."""
    return pages.flatten_products(
        pages.parse_pages(_read_search_pages(spark, data_dir))
    )


def page_cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cached pages that are corrupt, empty or not part of any planned search."""
    return pages.audit_pages(
        read_table(spark, data_dir, "search_plan"), _read_search_pages(spark, data_dir)
    )


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the preferred response for each search request across its retries and API versions."""
    return pages.select_preferred_responses(
        read_table(spark, data_dir, "search_responses")
    ).drop("page_body")


def page_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the cached pages backfilled from the request log, and return the action taken for each page."""
    plan = read_table(spark, data_dir, "search_plan")
    responses = read_table(spark, data_dir, "search_responses")
    merged = pages.merge_pages(plan, _read_search_pages(spark, data_dir), responses)
    return overwrite_table(merged, new_scratch_path(spark, "merged-pages")).drop("body")


def page_novelty_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned search's pagination cutoff, stop reason and number of new products."""
    replayed_searches = collection.replay_searches(
        *_load_plan_and_page_ids(spark, data_dir)
    )
    return replayed_searches.select(
        "plan_no", "category", "stop_page", "stop_reason", "n_new"
    )


def collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection progress per category, and whether any is blocked by a missing or corrupt page."""
    reached_searches = collection.get_reached_searches(
        *_load_plan_and_page_ids(spark, data_dir)
    )
    return _with_complete_flag(
        materialize(collection.summarize_collection_status(reached_searches))
    )


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job on the page files and return the stored catalog."""
    project = inputs.create_scratch_project(spark)
    collect.build_catalog(
        project,
        read_table(spark, data_dir, "search_plan"),
        inputs.page_store(spark, data_dir),
    )
    return project.catalog.read()


def resume_catalog_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job before and after repairing its page store, and compare each category's status."""
    project = inputs.create_scratch_project(spark)
    store = inputs.page_store(spark, data_dir)
    plan = read_table(spark, data_dir, "search_plan")
    status_before = collect.build_catalog(project, plan, store)
    status_after = collect.resume_collection(
        project, plan, store, read_table(spark, data_dir, "search_responses")
    )
    return status_before.selectExpr(
        "category", "n_products AS n_before", "reason AS reason_before"
    ).join(
        _with_complete_flag(status_after).selectExpr(
            "category", "n_products AS n_after", "reason AS reason_after", "complete"
        ),
        "category",
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog before and after repairing its page store, and diff the two stored versions."""
    project = inputs.create_scratch_project(spark)
    store = inputs.page_store(spark, data_dir)
    plan = read_table(spark, data_dir, "search_plan")
    collect.build_catalog(project, plan, store)
    collect.resume_collection(
        project, plan, store, read_table(spark, data_dir, "search_responses")
    )
    return collect.catalog_changes(project)


def page_store_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches, pages and bytes per category in the page store, without reading file contents."""
    return compute_store_usage(spark, inputs.page_store(spark, data_dir))

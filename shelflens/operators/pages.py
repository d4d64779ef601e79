"""Parse and audit saved search pages, and repair them from the request retry log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count_distinct,
    get_json_object,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from shelflens.functions import products
from shelflens.functions.columns import evaluate_once
from shelflens.functions.strict_json import parse_json_strict
from shelflens.sources import schemas
from shelflens.workspace import materialize

# Search API versions, in order of preference.
API_VERSIONS = ("v5", "v4")

_REQUEST_KEYS = ("query_text", "sort_order", "page_no")


def parse_pages(pages: DataFrame, product_ddl: str = schemas.PRODUCT) -> DataFrame:
    """Replace ``body`` with the parsed ``products`` array, which is null for a corrupt page."""
    return pages.withColumn(
        "products", evaluate_once(parse_json_strict("body", f"ARRAY<{product_ddl}>"))
    ).drop("body")


def flatten_products(
    parsed_pages: DataFrame, keep_pages_without: bool = False
) -> DataFrame:
    """Explode pages into one row per product, with the page columns, a 1-based ``position`` and the catalog columns."""
    page_columns = [name for name in parsed_pages.columns if name != "products"]
    explode_fn = posexplode_outer if keep_pages_without else posexplode
    return parsed_pages.select(
        *page_columns, explode_fn("products").alias("index", "product")
    ).select(
        *page_columns,
        (col("index") + 1).alias("position"),
        *products.catalog_columns(col("product"), products.page_category("page_path")),
    )


def page_state(products_col: str = "products") -> Column:
    n_products = array_size(products_col)
    return (
        when(n_products > 0, "ok").when(n_products == 0, "empty").otherwise("corrupt")
    )


def audit_pages(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each page's state and its first matching plan entry. ``plan_no`` is null if no entry matches."""
    searches = plan.groupBy(products.search_folder().alias("folder")).agg(
        F.min("plan_no").alias("plan_no")
    )
    page_states = parse_pages(pages, schemas.PRODUCT_ID_ONLY).select(
        "page_path",
        products.page_folder("page_path").alias("folder"),
        page_state().alias("state"),
        array_size("products").alias("n_products"),
    )
    return page_states.join(searches, "folder", "left").select(
        "page_path",
        products.page_category("page_path").alias("category"),
        products.page_tag("page_path").alias("query_tag"),
        products.page_number("page_path").alias("page_no"),
        "plan_no",
        "state",
        "n_products",
    )


def select_preferred_responses(responses: DataFrame) -> DataFrame:
    """Return one row per request with its preferred valid response, or null response columns if it has none.

    A valid response has status 200 and a non-empty ``data.products``. Responses are ranked by earliest attempt,
    then preferred API version, then lowest id. ``page_body`` is the selected response's product array as JSON.
    """
    parsed_body = parse_json_strict(
        "body", f"STRUCT<data: STRUCT<products: ARRAY<{schemas.PRODUCT_ID_ONLY}>>>"
    )
    product_ids = when(col("http_status") == 200, parsed_body["data"]["products"]["id"])
    version_rank = array_position(lit(list(API_VERSIONS)), col("api_version"))
    ranked = responses.withColumn("product_ids", evaluate_once(product_ids)).withColumn(
        "preference",
        when(
            array_size("product_ids") > 0,
            struct("attempt", version_rank, "response_id"),
        ),
    )
    response_columns = ("response_id", "attempt", "api_version", "product_ids", "body")
    preferred = ranked.groupBy(*_REQUEST_KEYS).agg(
        count_distinct("response_id").alias("n_responses"),
        *[min_by(name, "preference").alias(name) for name in response_columns],
    )
    return preferred.select(
        *_REQUEST_KEYS,
        "n_responses",
        "response_id",
        "attempt",
        "api_version",
        array_size("product_ids").alias("n_products"),
        "product_ids",
        get_json_object("body", "$.data.products").alias("page_body"),
    )


def _get_candidate_pages(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Build candidate pages by joining the preferred responses to planned searches on query and sort order."""
    searches = plan.select(
        "query_text", "sort_order", products.search_folder().alias("folder")
    ).distinct()
    return (
        select_preferred_responses(responses)
        .filter("response_id IS NOT NULL")
        .join(searches, ["query_text", "sort_order"])
        .select(
            products.page_path("folder", "page_no").alias("page_path"),
            struct("response_id", "n_products", col("page_body").alias("body")).alias(
                "offer"
            ),
        )
    )


def find_page_repairs(
    plan: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return ``page_path`` and ``body`` for missing or corrupt pages that can be recovered from ``responses``."""
    valid = parse_pages(pages, schemas.PRODUCT_ID_ONLY).filter("products IS NOT NULL")
    return (
        _get_candidate_pages(plan, responses)
        .join(valid, "page_path", "left_anti")
        .select("page_path", "offer.body")
    )


def merge_pages(plan: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert missing or corrupt pages from ``responses`` and return all pages with the ``action`` taken for each.

    A well-formed saved page is never overwritten, so the merge is idempotent.
    """
    candidates = materialize(_get_candidate_pages(plan, responses))
    existing = pages.select(
        "page_path",
        struct(
            lit(None).cast("bigint").alias("response_id"),
            array_size(
                parse_json_strict("body", f"ARRAY<{schemas.PRODUCT_ID_ONLY}>")
            ).alias("n_products"),
            "body",
        ).alias("saved"),
    )
    # A full outer join would always shuffle the saved bodies. A left join plus an anti join can avoid that
    # when there are few candidates.
    new_pages = candidates.join(pages, "page_path", "left_anti")
    joined = existing.join(candidates, "page_path", "left").unionByName(
        new_pages, allowMissingColumns=True
    )
    merged = joined.selectExpr(
        "page_path",
        """CASE WHEN saved.n_products IS NOT NULL THEN 'kept'
                WHEN offer IS NULL THEN 'corrupt'
                WHEN saved IS NULL THEN 'inserted'
                ELSE 'replaced' END AS action""",
        "if(saved.n_products IS NOT NULL OR offer IS NULL, saved, offer) AS page",
    )
    return merged.select("page_path", "action", "page.*")

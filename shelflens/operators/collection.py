"""Replay a catalog collection over its saved pages.

A search stops after several consecutive pages with no new products, and which products are new depends
on where the category's earlier searches stopped. To parallelize this, each category's searches are split
into bounded chunks (*legs*), each replayed by a single task. If a category has several legs, a join then
marks the products already seen by earlier legs, and the pending legs are replayed. The first leg is final
immediately. Each iteration finalizes all legs up to and including the first in which a stop page changed,
since none of their dependencies changed. The result is exact, and a finalized leg is never recomputed.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    col,
    count,
    explode,
    expr,
    inline,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.domain import MAX_PAGES, PRODUCTS_PER_CATEGORY
from shelflens.functions import products
from shelflens.operators.joins import join_lookup
from shelflens.operators.ranking import with_row_number, with_running_aggregates
from shelflens.sizing import get_shuffle_partitions
from shelflens.workspace import materialize

MAX_STALE_PAGES = 3
SEARCHES_PER_CHUNK = 128

_PAGINATION_SCHEMA = """plan_no BIGINT, category STRING, leg BIGINT, folder STRING, stop_page INT, stop_reason STRING,
    found ARRAY<STRUCT<page_no: INT, position: INT>>"""


def replay_searches(
    plan: DataFrame,
    parsed_pages: DataFrame,
    max_pages: int = MAX_PAGES,
    target: int | None = None,
    stale_pages: int = MAX_STALE_PAGES,
    searches_per_leg: int = SEARCHES_PER_CHUNK,
) -> DataFrame:
    """Return one row per plan entry with its stop page, stop reason and new product positions (``found``).

    If ``target`` is set, skip iterations for searches that a collection with that target would never reach.
    """
    numbered_plan = with_row_number(plan, "search_no", ["plan_no"], within=["category"])
    searches = numbered_plan.select(
        "plan_no",
        "category",
        expr(f"(search_no - 1) div {searches_per_leg} AS leg"),
        products.search_folder().alias("folder"),
    )
    saved_pages = parsed_pages.select(
        products.page_folder("page_path").alias("folder"),
        products.page_number("page_path").alias("page_no"),
        expr("transform(products.id, id -> coalesce(id, 0)) AS ids"),
    )
    visits = searches.join(
        saved_pages.where(col("page_no").between(1, max_pages)), "folder", "left"
    )
    schema = to_arrow_schema(StructType.fromDDL(_PAGINATION_SCHEMA))

    def replay_legs(page_visits: DataFrame) -> DataFrame:
        legs = page_visits.repartition(
            get_shuffle_partitions(plan.sparkSession), "category", "leg"
        ).groupBy("category", "leg")
        return materialize(
            legs.applyInArrow(
                lambda leg: _walk_leg(leg, max_pages, stale_pages, schema),
                _PAGINATION_SCHEMA,
            )
        )

    empty_ids = array().cast("array<bigint>")
    visits = visits.withColumns({"met_for_good": empty_ids, "met_for_now": empty_ids})
    results = replay_legs(visits)
    finalized_results = []
    progress = (
        results.where("leg > 0")
        .selectExpr("category", "0L AS last_settled", "0L AS n_found")
        .distinct()
    )
    while not progress.isEmpty():
        progress = materialize(_get_pending_categories(results, progress, target))
        if progress.isEmpty():
            break
        with_progress = join_lookup(results, progress, "category", "left")
        finalized_results.append(
            with_progress.where("last_settled IS NULL OR leg <= last_settled").select(
                results.columns
            )
        )
        stop_pages = with_progress.where("last_settled IS NOT NULL").select(
            "plan_no", "stop_page", "last_settled"
        )
        visits = materialize(_get_pending_visits(visits, stop_pages))
        results = replay_legs(visits)
        changed_searches = results.join(
            stop_pages, ["plan_no", "stop_page"], "left_anti"
        ).groupBy("category")
        progress = changed_searches.agg(F.min("leg").alias("last_settled")).join(
            progress.drop("last_settled"), "category"
        )
    return reduce(DataFrame.unionByName, finalized_results, results).withColumn(
        "n_new", size("found").cast("bigint")
    )


def _get_pending_categories(
    results: DataFrame, progress: DataFrame, target: int | None
) -> DataFrame:
    """Return ``progress`` for categories that need another iteration, with newly finalized legs counted."""
    category_stats = (
        join_lookup(results, progress, "category")
        .groupBy("category", "last_settled")
        .agg(
            expr(
                "max(n_found) + sum(if(leg <= last_settled, size(found), 0)) AS n_found"
            ),
            expr("any(leg <= last_settled AND stop_reason = 'nodata') AS blocked"),
            expr("any(leg > last_settled) AS has_more"),
        )
    )
    is_pending = (
        "has_more"
        if target is None
        else f"has_more AND n_found < {target} AND NOT blocked"
    )
    return category_stats.where(is_pending).select(
        "category", "last_settled", "n_found"
    )


def _get_pending_visits(visits: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Return the page visits of pending legs, with the ids seen by earlier legs given ``stop_pages``.

    Ids seen by finalized legs accumulate in ``met_for_good``, so later iterations can skip those legs.
    """
    visits_with_stops = visits.join(stop_pages, "plan_no")
    occurrences = visits_with_stops.withColumn(
        "nm_id", explode(array_except("ids", "met_for_good"))
    ).where("nm_id != 0")
    seen_by_product = occurrences.where("page_no <= stop_page").groupBy(
        "category", "nm_id"
    )
    pending_occurrences = occurrences.where("leg > last_settled")
    with_first_leg = join_lookup(
        pending_occurrences,
        seen_by_product.agg(F.min("leg").alias("first_leg")),
        ["nm_id", "category"],
    )
    seen_ids = (
        with_first_leg.where("first_leg < leg")
        .groupBy("plan_no", "page_no")
        .agg(
            expr(
                "collect_list(nm_id) FILTER (WHERE first_leg <= last_settled) AS for_good"
            ),
            expr(
                "collect_list(nm_id) FILTER (WHERE first_leg > last_settled) AS for_now"
            ),
        )
    )
    pending_visits = visits_with_stops.where("leg > last_settled").join(
        seen_ids, ["plan_no", "page_no"], "left"
    )
    finalized_ids = expr("coalesce(concat(met_for_good, for_good), met_for_good)")
    return pending_visits.withColumns(
        {"met_for_good": finalized_ids, "met_for_now": col("for_now")}
    ).select(visits.columns)


def _walk_leg(
    leg: pa.Table, max_pages: int, stale_pages: int, schema: pa.Schema
) -> pa.Table:
    """Replay one leg's searches in plan order, vectorizing each. Id 0 marks a missing id and never counts as new."""
    leg = leg.sort_by([("plan_no", "ascending"), ("page_no", "ascending")])
    page_nos = leg["page_no"].fill_null(0).to_numpy()
    sizes = pc.list_value_length(leg["ids"]).fill_null(-1).to_numpy()
    offsets = np.cumulative_sum(sizes.clip(0), include_initial=True)
    pages = np.repeat(page_nos, sizes.clip(0))
    positions = (
        np.arange(len(pages)) - np.repeat(offsets[:-1], sizes.clip(0)) + 1
    ).astype(np.int32)

    unique_ids, id_codes = np.unique(
        pc.list_flatten(leg["ids"]).to_numpy(), return_inverse=True
    )
    prior_ids = [
        pc.list_flatten(leg[name]).to_numpy()
        for name in ("met_for_good", "met_for_now")
    ]
    is_seen = np.isin(unique_ids, np.concatenate([[0], *prior_ids]))

    search_starts = np.unique(leg["plan_no"].to_numpy(), return_index=True)[1]
    stops = []
    found_indices = []
    for start, end in pairwise([*search_starts, len(leg)]):
        search_codes, first_indices = np.unique(
            id_codes[offsets[start] : offsets[end]], return_index=True
        )
        new_indices = np.sort(first_indices[~is_seen[search_codes]]) + offsets[start]
        page_sizes = np.full(max_pages + 1, -1)
        page_sizes[page_nos[start:end]] = sizes[start:end]
        stops.append(
            _find_stop_condition(
                page_sizes[1:],
                np.bincount(pages[new_indices] - 1, minlength=max_pages),
                stale_pages,
            )
        )
        found_indices.append(new_indices[pages[new_indices] <= stops[-1][0]])
        is_seen[id_codes[found_indices[-1]]] = True

    all_indices = np.concatenate(found_indices)
    list_offsets = np.cumsum([0, *map(len, found_indices)])
    locations = pa.StructArray.from_arrays(
        [pages[all_indices], positions[all_indices]], ["page_no", "position"]
    )
    search_columns = (
        leg.select(["plan_no", "category", "leg", "folder"]).take(search_starts).columns
    )
    return pa.table(
        [
            *search_columns,
            *map(list, zip(*stops)),
            pa.ListArray.from_arrays(list_offsets, locations),
        ],
        schema=schema,
    )


def _find_stop_condition(
    sizes: np.ndarray, n_new: np.ndarray, stale_pages: int
) -> tuple[int, str]:
    """Return the stop page and reason from per-page total and new product counts. Size -1 marks a missing page."""
    page_nos = np.arange(1, len(sizes) + 1)
    is_stale = page_nos - np.maximum.accumulate(page_nos * (n_new > 0)) == stale_pages
    stop_indices = np.flatnonzero((sizes <= 0) | is_stale)
    if not len(stop_indices):
        return len(sizes), "max_pages"
    return int(stop_indices[0]) + 1, {-1: "nodata", 0: "empty"}.get(
        sizes[stop_indices[0]], "stale"
    )


def get_reached_searches(
    plan: DataFrame,
    parsed_pages: DataFrame,
    target: int = PRODUCTS_PER_CATEGORY,
    max_pages: int = MAX_PAGES,
    searches_per_leg: int = SEARCHES_PER_CHUNK,
) -> DataFrame:
    """Return the searches that a collection reaches, with ``found`` truncated at the per-category ``target``.

    A category stops at its target or at its first missing or corrupt page. ``n_earlier`` is the number
    of products found by the category's earlier searches.
    """
    if target < 1:
        raise ValueError("The target must be at least one product per category.")
    results = replay_searches(
        plan, parsed_pages, max_pages, target, searches_per_leg=searches_per_leg
    )
    aggregates = {
        "n_earlier": ("sum", col("n_new")),
        "n_blocked": ("sum", expr("int(stop_reason = 'nodata')")),
    }
    with_totals = with_running_aggregates(
        results,
        aggregates,
        ["plan_no"],
        within=["category"],
        bucket=expr("leg div 256"),
    )
    return (
        with_totals.where(f"n_blocked = 0 AND n_earlier < {target}")
        .withColumn("n_new", expr(f"least(n_new, {target} - n_earlier)"))
        .withColumn("found", expr("slice(found, 1, int(n_new))"))
        .withColumn("fills_quota", expr(f"n_earlier + n_new = {target}"))
        .drop("n_blocked")
    )


def summarize_collection_status(reached_searches: DataFrame) -> DataFrame:
    """Summarize ``get_reached_searches`` output by category: product count, stop reason and blocking page."""
    is_blocked = expr("stop_reason = 'nodata' AND NOT fills_quota")
    categories = reached_searches.groupBy("category").agg(
        F.sum("n_new").alias("n_products"),
        bool_or("fills_quota").alias("full"),
        F.max(when(is_blocked, products.page_path("folder", "stop_page"))).alias(
            "blocked_path"
        ),
    )
    reason_sql = "CASE WHEN full THEN 'target' WHEN blocked_path IS NULL THEN 'exhausted' ELSE 'nodata' END AS reason"
    return categories.selectExpr("category", "n_products", reason_sql, "blocked_path")


def is_complete() -> Column:
    """Return an aggregate over ``summarize_collection_status``: true if no missing or corrupt page blocked a category."""
    return count("blocked_path") == 0


def get_pages_with_new_products(reached_searches: DataFrame) -> DataFrame:
    """Return each ``page_path`` where ``reached_searches`` found new products, with their (seq, position) in ``picks``.

    ``seq`` numbers the products in collection order.
    """
    categories = reached_searches.groupBy("category").agg(
        F.min("plan_no").alias("first_plan_no"), F.sum("n_new").alias("n")
    )
    offsets = with_running_aggregates(
        categories, {"n_before": ("sum", col("n"))}, ["first_plan_no"]
    )
    numbering_sql = "transform(found.position, (p, at) -> struct(n_before + n_earlier + at + 1 AS seq, p AS position))"
    searches = join_lookup(reached_searches, offsets, "category", "left").withColumn(
        "numbered", expr(numbering_sql)
    )
    return searches.withColumn(
        "page_no", explode(array_distinct("found.page_no"))
    ).select(
        products.page_path("folder", "page_no").alias("page_path"),
        expr("filter(numbered, (pick, at) -> found[at].page_no = page_no) AS picks"),
    )


def catalog_rows(pages: DataFrame) -> DataFrame:
    """Build the catalog from ``get_pages_with_new_products`` output that includes the parsed ``products``."""
    selection_sql = "transform(picks, pick -> struct(pick.seq AS seq, products[pick.position - 1] AS product))"
    selected_products = pages.select("page_path", inline(expr(selection_sql)))
    return selected_products.select(
        "seq",
        *products.catalog_columns(col("product"), products.page_category("page_path")),
    )

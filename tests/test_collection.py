import json
import random
from datetime import date

import pytest

from shelflens.jobs import collect
from shelflens.operators import collection
from shelflens.operators.pages import merge_pages, parse_pages
from shelflens.sources.page_files import write_page_files
from tests import awkward
from tests.awkward import make_timestamp, make_page_body, page_path
from tests.support import assert_same_rows, to_sorted_rows, make_table_df

MAX_PAGES = 9


@pytest.fixture(scope="module")
def overlapping():
    """Return a plan and page bodies with overlapping products, so a search's stop page depends on earlier searches."""
    rng = random.Random(4)
    plan = [
        (3 * i, rng.choice(["hot", "hot", "cold"]), f"query {i % 14}", "popular")
        for i in range(16)
    ]
    bodies = {
        page_path(category, query, page_no): rng.choices(
            [make_page_body(*rng.choices(range(45), k=2)), "[]", "[{"], [60, 1, 1]
        )[0]
        for _, category, query, _ in plan
        for page_no in range(1, MAX_PAGES + 2)
    }
    return plan, bodies


def simulate_sequential_collection(plan, bodies):
    """Replay searches in plan order, yielding (plan_no, category, stop page, stop reason, new IDs) for each."""
    seen_ids = {category: [0] for _, category, _, _ in plan}
    for plan_no, category, query, _ in plan:
        seen_counts = [len(seen_ids[category])]
        reason = None
        while not reason:
            body = bodies[page_path(category, query, len(seen_counts))]
            ids = (
                [] if body == "[{" else [product["id"] for product in json.loads(body)]
            )
            seen_ids[category] = list(dict.fromkeys(seen_ids[category] + ids))
            seen_counts.append(len(seen_ids[category]))
            stop_conditions = {
                "nodata": body == "[{",
                "empty": not ids,
                "stale": seen_counts[-4:] == seen_counts[-1:] * 4,
                "max_pages": len(seen_counts) > MAX_PAGES,
            }
            reason = next(
                (name for name, is_met in stop_conditions.items() if is_met), None
            )
        yield plan_no, category, len(seen_counts) - 1, reason, seen_ids[category][
            seen_counts[0] :
        ]


def make_plan_and_pages_dfs(spark, plan, bodies):
    return (
        make_table_df(spark, "search_plan", plan),
        parse_pages(
            make_table_df(
                spark,
                "search_pages",
                [(path, make_timestamp(0), body) for path, body in bodies.items()],
            )
        ),
    )


@pytest.mark.parametrize("searches_per_leg", [2, 100])
def test_batched_replay_matches_sequential_collection(
    spark, overlapping, searches_per_leg
):
    expected = [
        (*search, len(new_ids))
        for *search, new_ids in simulate_sequential_collection(*overlapping)
    ]
    assert {"stale", "max_pages", "nodata"} <= {row[3] for row in expected}
    replayed_df = collection.replay_searches(
        *make_plan_and_pages_dfs(spark, *overlapping),
        MAX_PAGES,
        searches_per_leg=searches_per_leg,
    )
    assert (
        to_sorted_rows(
            replayed_df.select(
                "plan_no", "category", "stop_page", "stop_reason", "n_new"
            )
        )
        == expected
    )


def test_large_category_does_not_recompute_converged_batches(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(5)
    plan = [(plan_no, "hot", f"query {plan_no}", "popular") for plan_no in range(1100)]
    bodies = {
        page_path("hot", query, page_no): make_page_body(*rng.choices(range(6000), k=2))
        for _, _, query, _ in plan
        for page_no in range(1, MAX_PAGES + 1)
    }

    def replay_and_count(batch, *args, replay_batch=collection._walk_leg):
        with open(tmp_path / str(batch["leg"][0]), "a") as call_log:
            call_log.write("x")
        return replay_batch(batch, *args)

    monkeypatch.setattr(collection, "_walk_leg", replay_and_count)
    replayed_df = collection.replay_searches(
        *make_plan_and_pages_dfs(spark, plan, bodies), MAX_PAGES
    )
    expected = [
        (*search, len(new_ids))
        for *search, new_ids in simulate_sequential_collection(plan, bodies)
    ]
    assert (
        to_sorted_rows(
            replayed_df.select(
                "plan_no", "category", "stop_page", "stop_reason", "n_new"
            )
        )
        == expected
    )
    assert all(
        len((tmp_path / str(batch_no)).read_text()) <= batch_no + 1
        for batch_no in range(9)
    )


@pytest.mark.parametrize("target", [5, 30])
def test_collection_stops_at_target_or_first_corrupt_page(
    spark, overlapping, unmerged_partitions, target
):
    ids_by_category, blocked_categories = {}, set()
    for _, category, _, reason, new_ids in simulate_sequential_collection(*overlapping):
        if category not in blocked_categories:
            ids_by_category.setdefault(category, []).extend(new_ids)
        if reason == "nodata":
            blocked_categories.add(category)
    expected = [
        (category, nm_id)
        for category, ids in ids_by_category.items()
        for nm_id in ids[:target]
    ]
    expected_reasons = {
        c: (
            "target"
            if len(ids) >= target
            else "nodata" if c in blocked_categories else "exhausted"
        )
        for c, ids in ids_by_category.items()
    }

    plan_df, pages_df = make_plan_and_pages_dfs(spark, *overlapping)
    searches_df = collection.get_reached_searches(
        plan_df, pages_df, target, MAX_PAGES, searches_per_leg=2
    )
    catalog_df = collection.catalog_rows(
        collection.get_pages_with_new_products(searches_df).join(pages_df, "page_path")
    )
    assert to_sorted_rows(catalog_df.select("seq", "category", "nm_id")) == [
        (seq, *row) for seq, row in enumerate(expected, 1)
    ]
    assert (
        dict(
            to_sorted_rows(
                collection.summarize_collection_status(searches_df).select(
                    "category", "reason"
                )
            )
        )
        == expected_reasons
    )


def test_merge_pages_is_idempotent(spark):
    plan_df, pages_df, responses_df = (
        make_table_df(spark, name, awkward.TABLES[name])
        for name in ("search_plan", "search_pages", "search_responses")
    )
    merged_df = merge_pages(plan_df, pages_df, responses_df).select("page_path", "body")
    remerged_df = merge_pages(plan_df, merged_df, responses_df)
    assert to_sorted_rows(remerged_df.select("action").distinct()) == [
        ("corrupt",),
        ("kept",),
    ]
    assert_same_rows(remerged_df.select("page_path", "body"), merged_df)


def test_jobs_report_and_repair_corrupt_pages_without_rewriting_valid_pages(
    spark, project, tmp_path
):
    def get_mtimes():
        return {
            str(path.relative_to(pages_dir)): path.stat().st_mtime_ns
            for path in pages_dir.rglob("*.json")
        }

    pages_dir = tmp_path / "pages"
    plan_df = make_table_df(spark, "search_plan", awkward.SEARCH_PLAN)
    write_page_files(
        make_table_df(spark, "search_pages", awkward.SEARCH_PAGES), str(pages_dir)
    )
    initial_mtimes = get_mtimes()

    collect.build_catalog(
        project, plan_df, str(pages_dir), target=6, collected_at=date(2025, 5, 1)
    )
    summary = project.collection_summary.read().first()
    assert get_mtimes() == initial_mtimes and project.corrupt_pages.read().count() == 5
    assert (
        summary.collected_at,
        summary.target,
        summary.complete,
        summary.n_products,
    ) == (
        date(2025, 5, 1),
        6,
        False,
        18,
    )
    assert tuple(summary.by_category["cables"]) == (
        2,
        "nodata",
        page_path("cables", "кабель", 2),
    )

    collect.resume_collection(
        project,
        plan_df,
        str(pages_dir),
        make_table_df(spark, "search_responses", awkward.SEARCH_RESPONSES),
        target=6,
    )
    modified_paths = {path for path, _ in get_mtimes().items() - initial_mtimes.items()}
    assert modified_paths == {
        page_path("cables", "кабель", 2),
        page_path("unsaved", "кружка", 1),
    }
    assert to_sorted_rows(project.catalog.read().select("seq")) == [
        (seq,) for seq in range(1, 22)
    ]

"""Tests for stream restarts and batch replays. Final results are compared with SQL in ``test_queries_against_sql``."""

import json
import shutil
from functools import partial

import pytest

from shelflens.operators import matching, sampling
from shelflens.plans import feedback_sql, inputs, streams
from shelflens.sizing import create_local_df
from shelflens.streaming import pages, reviews
from shelflens.streaming.inbox import Inbox
from shelflens.streaming.tables import UpsertTable
from tests import awkward
from tests.awkward import make_timestamp, make_page_body
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    make_table_df,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends source rows and runs a job. ``crash`` replays the batch from the prior checkpoint."""
    source = Inbox(spark, str(tmp_path / "inbox"))
    output_dirs = [tmp_path / "output"]

    def append_and_run(job, table_name, rows, crash=False):
        if rows:
            make_table_df(spark, table_name, rows).coalesce(1).write.parquet(
                source.path, mode="append"
            )
        if crash:
            recovery_dir = tmp_path / "recovered"
            shutil.copytree(output_dirs[-1] / "checkpoint", recovery_dir / "checkpoint")
            job(source, str(output_dirs[-1]))
            shutil.copytree(output_dirs[-1] / "table", recovery_dir / "table")
            output_dirs.append(recovery_dir)
        return job(source, str(output_dirs[-1]))

    return append_and_run


def get_state_file_types(folder):
    """Return the state file extensions found: ``.changelog`` for RocksDB, ``.delta`` for the on-heap state store."""
    return {path.suffix for path in folder.rglob("*")} & {".changelog", ".delta"}


def test_page_ingest_reports_corrupt_pages_and_is_idempotent(spark, deliver, tmp_path):
    page_rows = [
        ("a/x/page_001.json", make_timestamp(0), make_page_body(1, 2)),
        ("a/x/page_002.json", make_timestamp(1), "[{"),
    ]
    assert deliver(pages.ingest_pages, "search_pages", page_rows).count() == 2
    assert deliver(pages.ingest_pages, "search_pages", []).count() == 2
    assert to_sorted_rows(pages.corrupt_pages(spark, str(tmp_path / "output"))) == [
        ("a/x/page_002.json",)
    ]


def test_late_page_updates_first_occurrence_without_double_counting_on_replay(
    deliver, tmp_path
):
    deliver(
        pages.track_first_sightings,
        "search_pages",
        [("a/x/page_001.json", make_timestamp(5), make_page_body(1, 2))],
    )
    result_df = deliver(
        pages.track_first_sightings,
        "search_pages",
        [("a/y/page_001.json", make_timestamp(0), make_page_body(3, 1, 1))],
        crash=True,
    )
    expected = [
        (1, "a/y/page_001.json", 2, 3),
        (2, "a/x/page_001.json", 2, 1),
        (3, "a/y/page_001.json", 1, 1),
    ]
    assert (
        to_sorted_rows(
            result_df.select("nm_id", "page_path", "position", "n_sightings")
        )
        == expected
    )
    assert get_state_file_types(tmp_path) == {".changelog"}


def test_first_negative_review_overrides_main_complaint(
    spark, deliver, awkward_dir, tmp_path
):
    job = partial(
        reviews.track_complaints, rules=inputs.load_aspect_rules(spark, awkward_dir)
    )
    positive_review = (1, "mugs", 5, None, "курьер", None)
    negative_review = (1, "mugs", 1, None, "размер", None)
    assert to_sorted_rows(
        deliver(job, "reviews", [(1, *positive_review), (2, *positive_review)])
    ) == [(1, 1, 0, "delivery", 1)]
    assert to_sorted_rows(
        deliver(
            job, "reviews", [(3, *positive_review), (4, *negative_review)], crash=True
        )
    ) == [(1, 2, 1, "size", 1)]
    assert get_state_file_types(tmp_path) == {".changelog"}
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_streaming_sample_matches_batch_sample(spark, deliver):
    catalog_df = make_table_df(spark, "listings", awkward.LISTINGS)
    lines = [
        (
            i,
            "a/a.zst",
            json.dumps({"nmId": 1, "mark": 5 if i % 20 else 1, "text": "да"}),
        )
        for i in range(100)
    ]
    job = partial(reviews.track_sample, catalog=catalog_df, cap=10)
    assert deliver(job, "feedback_lines", lines[:40]).count() == 12
    sample_df = deliver(job, "feedback_lines", lines[40:], crash=True)

    valid_df = matching.match_lines_to_products(
        make_table_df(spark, "feedback_lines", lines),
        matching.resolve_product_categories(catalog_df),
    )
    assert_same_rows(
        sample_df.select(*valid_df.columns),
        sampling.capped_sample(valid_df, ["line_id"], "mark", 10),
    )
    expected_slots = [
        (mark, n_seen, slot)
        for mark, n_seen in [(1, 5), (5, 95)]
        for slot in range(1, min(n_seen, 10) + 1)
    ]
    assert to_sorted_rows(sample_df.select("mark", "n_seen", "slot")) == expected_slots


def test_sample_under_the_cap_contains_all_valid_reviews(spark, awkward_dir):
    columns = ["line_id", "mark", "nm_id", "text"]
    valid_reviews = run_sql(awkward_dir, feedback_sql.VALID_REVIEWS).select(columns)
    assert_same_rows(
        streams.stream_mark_reservoir(spark, awkward_dir).select(columns), valid_reviews
    )


def make_batch_df(spark, values_by_key):
    return create_local_df(spark, values_by_key.items(), "key STRING, value INT")


def test_upsert_table_is_consistent_across_compactions_and_replays(spark, tmp_path):
    batches = [
        {"shared": i, f"own {i}": i, None: -i} if i != 2 else {} for i in range(5)
    ]
    expected = {}
    table = UpsertTable(
        spark,
        str(tmp_path),
        make_batch_df(spark, {}).schema,
        ["key"],
        compact_every=2,
        n_buckets=4,
    )
    for batch_id, n_uncompacted in [
        (0, 1),
        (1, 0),
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
        (4, 1),
    ]:
        table.upsert(make_batch_df(spark, batches[batch_id]), batch_id)
        expected |= batches[batch_id]
        assert_same_rows(table.read(), make_batch_df(spark, expected))
        assert len(table.state()["changes"]) == n_uncompacted


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path):
    values_by_key = {str(i): 0 for i in range(400)}
    table = UpsertTable(
        spark,
        str(tmp_path),
        make_batch_df(spark, {}).schema,
        ["key"],
        compact_every=1,
        n_buckets=16,
    )
    table.upsert(make_batch_df(spark, values_by_key), 0)
    files_before = set(table.read().inputFiles())

    reopened_table = UpsertTable(
        spark,
        str(tmp_path),
        make_batch_df(spark, {}).schema,
        ["key"],
        compact_every=1,
        n_buckets=5,
    )
    reopened_table.upsert(make_batch_df(spark, {"7": 1}), 1)
    files_after = set(reopened_table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        16,
        16,
        15,
    )
    assert dict(reopened_table.read().collect()) == values_by_key | {
        "7": 1
    } and "Exchange" not in get_physical_plan(reopened_table.read())


def test_failed_compaction_loses_no_data_and_is_retried_on_replay(
    spark, tmp_path, monkeypatch
):
    def fail_on_compaction_commit(folders, **state):
        if not state["changes"]:
            raise OSError("connection lost")
        original_commit(folders, **state)

    table = UpsertTable(
        spark, str(tmp_path), make_batch_df(spark, {}).schema, ["key"], compact_every=1
    )
    original_commit = table.versions.commit
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.versions, "commit", fail_on_compaction_commit)
        table.upsert(make_batch_df(spark, {"a": 1}), 0)
    assert to_sorted_rows(table.read()) == [("a", 1)] and not table.state()["bases"]
    table.upsert(make_batch_df(spark, {"a": 1}), 0)
    assert to_sorted_rows(table.read()) == [("a", 1)] and not table.state()["changes"]

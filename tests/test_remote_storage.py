"""Tests for jobs on storage only Spark can access: a ``viewfs://`` mount defined only in its Hadoop configuration."""

from dataclasses import replace

import pytest

from shelflens import workspace
from shelflens.jobs import collect
from shelflens.jobs.project import Project
from shelflens.plans import catalog, datasets
from shelflens.sizing import create_local_df
from shelflens.sources.dump_files import read_dump, write_dump
from shelflens.sources.page_files import read_page_files, write_page_files
from tests import awkward
from tests.support import assert_same_rows, to_sorted_rows, make_table_df

MOUNT_URI = "viewfs://remote/data"


@pytest.fixture(scope="module")
def mounted_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("mounted")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data", folder.as_uri()
    )
    return folder


@pytest.fixture(autouse=True)
def shared_folder_on_the_mount(spark, mounted_folder, monkeypatch):
    """Point the shared folder at the mount via a test config key, since a running session cannot change the real one."""
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    spark.conf.set("test.checkpoint.dir", f"{MOUNT_URI}/shared")
    assert workspace.new_scratch_path(spark, "test").startswith(MOUNT_URI)


def test_hidden_dump_files_are_read_in_splits(spark, unmerged_partitions):
    lines_df = make_table_df(
        spark,
        "feedback_lines",
        [(line_id, "_old/.a %41.zst", str(line_id)) for line_id in range(1, 999)],
    )
    write_dump(lines_df, f"{MOUNT_URI}/dump")
    assert_same_rows(
        read_dump(spark, f"{MOUNT_URI}/dump", n_tasks=3, split_bytes=1), lines_df
    )


def test_published_datasets_pass_integrity_check(spark, awkward_dir):
    assert [
        row.intact for row in datasets.publish_datasets(spark, awkward_dir).collect()
    ] == [True] * 6


def test_empty_and_undecodable_pages_are_flagged_corrupt_and_can_be_overwritten(
    spark, mounted_folder
):
    project = Project(spark, f"{MOUNT_URI}/collection")
    paths = [f"a/b/page_00{page_number}.json" for page_number in (1, 2, 3)]
    (mounted_folder / "pages/a/b").mkdir(parents=True)
    # The second page is synthetic data truncated in the middle of a multi-byte character.
    for path, content in zip(paths, [b"", '[{"name": "я'.encode()[:-1], b"[]"]):
        (mounted_folder / "pages" / path).write_bytes(content)
    collect.build_catalog(
        project,
        make_table_df(spark, "search_plan", awkward.SEARCH_PLAN),
        f"{MOUNT_URI}/pages",
    )
    assert to_sorted_rows(project.corrupt_pages.read()) == [
        (path,) for path in paths[:2]
    ]

    write_page_files(
        create_local_df(spark, [(paths[0], "[1]")], "page_path STRING, body STRING"),
        f"{MOUNT_URI}/pages",
    )
    assert to_sorted_rows(read_page_files(spark, f"{MOUNT_URI}/pages")) == list(
        zip(paths, ["[1]", "", "[]"])
    )

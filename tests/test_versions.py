"""Tests for overwriting outputs through versioned commits, with failures injected at each step."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelflens.jobs.inventory import list_output_folders
from shelflens.operators.changes import diff_rows
from shelflens.sizing import create_local_df
from shelflens.sources import reports
from shelflens.sources.files import StoragePath
from shelflens.sources.tables import overwrite_table, read_parquet
from shelflens.sources.versions import VersionedOutput
from shelflens.workspace import run_concurrently
from tests.support import to_sorted_rows

FORMATS = [
    (overwrite_table, read_parquet),
    (reports.write_csv, reports.read_csv),
    (reports.write_json_lines, reports.read_json_lines),
]


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(1).selectExpr("coalesce(raise_error('broken input'), id) AS id")


def snapshot_files(folder):
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


@pytest.mark.parametrize(("write", "read"), FORMATS)
def test_overwrite_is_atomic_and_leaves_existing_files_unchanged(
    spark, tmp_path, monkeypatch, write, read
):
    def raise_connection_error(*_):
        raise OSError("connection lost")

    path = str(tmp_path / "output")
    first_df = write(spark.range(3), path)
    Path(path, "_remarks.txt").write_text("mine")
    files_before = snapshot_files(path)

    with pytest.raises(Exception, match="broken input"):
        write(make_failing_df(spark), path)
    assert ids(read(spark, path, "id BIGINT")) == [0, 1, 2]
    for method_name in ("create", "move_to"):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="connection lost"
        ):
            patch.setattr(StoragePath, method_name, raise_connection_error)
            write(spark.range(9), path)
        assert ids(read(spark, path, "id BIGINT")) == [0, 1, 2]

    second_df = write(first_df.selectExpr("id + 10 AS id"), path)
    assert ids(second_df) == ids(read(spark, path, "id BIGINT")) == [
        10,
        11,
        12,
    ] and ids(first_df) == [0, 1, 2]
    assert snapshot_files(path).items() >= files_before.items()


def test_reading_uncommitted_output_raises_file_not_found(spark, tmp_path):
    with pytest.raises(Exception, match="broken input"):
        overwrite_table(make_failing_df(spark), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, str(tmp_path), "id BIGINT")


def test_unversioned_table_is_read_until_first_commit(spark, tmp_path):
    path = str(tmp_path / "plain")
    spark.range(2).write.parquet(path)
    with pytest.raises(Exception, match="broken input"):
        overwrite_table(make_failing_df(spark), path)
    assert ids(read_parquet(spark, path, "id BIGINT")) == [0, 1]
    overwrite_table(spark.range(5, 6), path)
    assert ids(read_parquet(spark, path, "id BIGINT")) == [5]


def test_concurrent_writers_commit_complete_restorable_versions(spark, tmp_path):
    path, row_counts = str(tmp_path), []
    run_concurrently(
        spark, *[lambda n=n: overwrite_table(spark.range(n), path) for n in (3, 5, 7)]
    )
    output = VersionedOutput(spark, path)
    for record in output.history():
        output.commit(record["folders"])
        row_counts.append(read_parquet(spark, path, "id BIGINT").count())
    assert sorted(row_counts) == [3, 5, 7]


def test_old_versions_and_failed_writes_expire_after_min_age(spark, tmp_path):
    def get_statuses(**retention):
        return [
            (row.output, row.status)
            for row in sorted(
                list_output_folders(spark, str(tmp_path), **retention).collect()
            )
        ]

    for name in ("a/table", "a/table", "a/table", "other"):
        overwrite_table(spark.range(2), str(tmp_path / name))
    with pytest.raises(KeyError), VersionedOutput(
        spark, str(tmp_path / "other")
    ).new_version() as folder:
        spark.range(2).write.parquet(folder)
        raise KeyError
    outputs = ["a/table"] * 3 + ["other"] * 2
    assert get_statuses(min_age=timedelta()) == list(
        zip(outputs, ["expired", "kept", "current", "current", "expired"])
    )
    assert get_statuses(keep=1) == list(
        zip(outputs, ["kept", "kept", "current", "current", "kept"])
    )


def test_diff_rows_uses_null_safe_equality(spark):
    before = [(1, "same", None), (2, "old", 1), (None, "a", None), (4, None, None)]
    after = [(1, "same", None), (2, None, 2), (None, "a", 0), (5, None, None)]
    versions = [
        create_local_df(spark, rows, "id INT, name STRING, stock INT")
        for rows in (before, after)
    ]
    assert to_sorted_rows(diff_rows(*versions, ["id"])) == [
        (None, "changed", "stock"),
        (2, "changed", "name,stock"),
        (4, "removed", None),
        (5, "added", None),
    ]

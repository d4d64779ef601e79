import random
import struct
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from shelflens import workspace
from shelflens.sizing import TableTooLargeError, collect_bounded, create_local_df
from shelflens.sources import reports
from shelflens.sources.dump_files import (
    LINE_NUMBER_BITS,
    build_split_index,
    read_dump,
    write_dump,
)
from shelflens.sources.file_tasks import list_files, write_files
from shelflens.sources.files import StoragePath
from shelflens.sources.page_files import read_page_files, write_page_files
from shelflens.sources.run_store import Run
from shelflens.sources.versions import VersionedOutput
from tests import awkward
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    make_table_df,
)

TEXTS = [
    None,
    "",
    " ",
    '"',
    '""a',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "#",
    "null",
    "  ",
    "й😀",
    "a\x00b",
]


@pytest.mark.parametrize("write", [reports.write_csv, reports.write_json_lines])
def test_report_round_trip_preserves_all_values(spark, tmp_path, write):
    df = create_local_df(
        spark,
        [(2**63 - 1 - index, text, text) for index, text in enumerate(TEXTS)],
        "id BIGINT, a STRING, b STRING",
    )
    write(df.limit(1), str(tmp_path / "report"))
    assert_same_rows(write(df, str(tmp_path / "report")), df)


def test_json_lines_contain_unescaped_cyrillic_and_explicit_nulls(spark, tmp_path):
    reports.write_json_lines(
        create_local_df(spark, [("да", None)], "a STRING, b STRING"),
        str(tmp_path / "lines"),
    )
    folder = Path(VersionedOutput(spark, str(tmp_path / "lines")).current())
    assert (
        "".join(part.read_text("utf-8") for part in folder.glob("*.json"))
        == '{"a":"да","b":null}\n'
    )


def test_page_files_round_trip_at_their_page_paths(spark, tmp_path):
    pages_df = make_table_df(spark, "search_pages", awkward.SEARCH_PAGES).drop(
        "saved_at"
    )
    assert write_page_files(pages_df, str(tmp_path)) == len(awkward.SEARCH_PAGES)
    assert all(
        (tmp_path / path).read_text("utf-8") == body
        for path, _, body in awkward.SEARCH_PAGES
    )
    (tmp_path / "mugs" / "notes.txt").write_text("not a page")
    assert_same_rows(read_page_files(spark, str(tmp_path)), pages_df)


def test_dump_round_trip(spark, tmp_path, unmerged_partitions):
    large_file_rows = [
        (1000 + index, "_big/.one:file.zst", str(index)) for index in range(250_000)
    ]
    lines_df = make_table_df(
        spark, "feedback_lines", awkward.FEEDBACK_LINES + large_file_rows
    )
    folder = tmp_path / "dump с пробелом"
    assert write_dump(lines_df, str(folder)) == 4
    with zstandard.open(folder / "_big" / ".one:file.zst", "rt") as dump_file:
        assert dump_file.read().split() == [line for _, _, line in large_file_rows]
    assert_same_rows(
        read_dump(spark, str(folder)).drop("line_id"), lines_df.drop("line_id")
    )


@pytest.mark.parametrize("n_tasks", [1, 4])
def test_reads_all_lines_of_external_dump_with_original_file_names(
    spark, tmp_path, n_tasks
):
    long_line = "я" * 5_000_000
    contents = {
        ".hidden.zst": "a\n",
        "_old/two.zst": "b\r\n\nc",
        "a/_three.zst": f"{long_line}\nd\n",
        "a/empty.zst": "",
        "a/notes.txt": "not part of the dump\n",
        "a/x.piece-1.zst": "e\n",
        "a/x.piece-2.zst": "f\n",
        "b/%5F+:.zst": "g\n",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(zstandard.compress(text.encode()))
    del contents["a/notes.txt"]
    assert to_sorted_rows(read_dump(spark, str(tmp_path), n_tasks)) == [
        ((file_index << LINE_NUMBER_BITS) + line_number, name, line)
        for file_index, (name, text) in enumerate(contents.items())
        for line_number, line in enumerate(text.splitlines(), start=1)
    ]


def compress_to_random_frames(content, rng):
    """Split ``content`` at random offsets, even mid-character, into zstd frames with all header and block types."""
    offsets = sorted(
        [
            0,
            len(content),
            *rng.choices(range(len(content)), k=40),
            *range(20),
            *range(20),
        ]
    )
    for start, stop in pairwise(offsets):
        settings = {
            "write_checksum": rng.random() < 0.5,
            "write_content_size": rng.random() < 0.5,
        }
        yield zstandard.ZstdCompressor(**settings).compress(content[start:stop])
        if rng.random() < 0.2:
            yield struct.pack("<II", 0x184D2A50 + rng.randrange(16), 5) + b"skip\n"


@pytest.mark.parametrize("split_bytes", [1, 20_000, 10**9])
def test_lines_and_ids_are_independent_of_frame_and_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    lines = [
        "я\r",
        "",
        "\r",
        "ab\r",
        *[rng.randbytes(rng.randrange(60)).hex() for _ in range(3000)],
    ]
    lines[900:900] = ["x" * 3_000_000, rng.randbytes(200_000).hex()]
    contents = {"a.zst": "\n".join(lines), "b.zst": "\n".join(lines[:500]) + "\n"}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(
            b"".join(compress_to_random_frames(text.encode(), rng))
        )
    (tmp_path / "no frames.zst").touch()
    assert to_sorted_rows(read_dump(spark, str(tmp_path), 5, split_bytes)) == [
        ((file_index << LINE_NUMBER_BITS) + line_number, name, line)
        for file_index, (name, text) in enumerate(contents.items())
        for line_number, line in enumerate(text.splitlines(), start=1)
    ]


def test_multi_frame_file_is_split_evenly_across_tasks_without_python_workers(
    spark, tmp_path
):
    rng = random.Random(2)
    frames = [
        zstandard.compress(
            b"".join(b"%032x\n" % rng.getrandbits(128) for _ in range(500))
        )
        for _ in range(24)
    ]
    (tmp_path / "one.zst").write_bytes(b"".join(frames))
    splits_df = build_split_index(
        list_files(spark, str(tmp_path)), str(tmp_path), split_bytes=1
    )
    assert to_sorted_rows(splits_df.select("start", "end")) == list(
        pairwise(accumulate(map(len, frames), initial=0))
    )

    lines_df = read_dump(
        spark, str(tmp_path), n_tasks=12, split_bytes=len(frames[0]) * 3 // 2
    )
    assert to_sorted_rows(lines_df.groupBy(spark_partition_id()).count()) == list(
        enumerate([1001, *[1000] * 10, 999])
    )
    assert (
        "MapPartitions" in (plan := get_physical_plan(lines_df))
        and "Arrow" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("split_bytes", [100, 10**9])
def test_read_dump_raises_on_truncated_file(spark, tmp_path, split_bytes):
    (tmp_path / "cut.zst").write_bytes(
        (zstandard.compress(random.Random(3).randbytes(5000)) * 2)[:-9]
    )
    with pytest.raises(Exception, match="Truncated"):
        read_dump(spark, str(tmp_path), 2, split_bytes).count()


@pytest.mark.parametrize("subfolders_per_step", [0, 3, 1000])
def test_file_listing_is_complete_for_any_fan_out(spark, tmp_path, subfolders_per_step):
    file_sizes = {
        f"{a}/{b}/_deep/.{c}": c for a in "ab" for b in range(5) for c in range(3)
    } | {"top *[1]": 4}
    for name, size in file_sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "empty").mkdir()
    assert to_sorted_rows(
        list_files(spark, str(tmp_path), subfolders_per_step)
    ) == sorted(file_sizes.items())


def test_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        StoragePath.of(spark, str(tmp_path)) / "a/../../b.zst"
    with pytest.raises(Exception, match="points outside"):
        write_files(
            create_local_df(spark, [("a/../../b", "")], "path STRING, content STRING"),
            str(tmp_path / "store"),
        )
    assert not list(tmp_path.iterdir())


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TableTooLargeError):
        collect_bounded(spark.range(4), 3, "rows")


def test_run_store_retains_earlier_runs_and_returns_latest(project):
    with pytest.raises(LookupError):
        project.store.newest("study", "model")
    first_run = Run("study", "rating", "model", {"lr": 0.1})
    second_run = Run("study", "rating", "model")
    first_run.log({"val_rmse": 0.5, "val_mae": None}, step=1)
    project.store.record(second_run)
    project.store.record(first_run)
    assert project.store.newest("study", "model") == second_run.run_id
    assert to_sorted_rows(project.store.metrics().drop("logged_at")) == [
        (first_run.run_id, "val_rmse", 1, 0.5)
    ]


def test_run_exposes_epochs_immediately_but_becomes_latest_only_when_finished(project):
    store = project.store
    previous_run = Run("study", "rating", "model")
    run = Run("study", "rating", "model")
    store.record(previous_run)
    store.begin(run)
    for value in (0.5, 0.9):
        store.log_epoch(run, 1, {"val_rmse": value})
    assert to_sorted_rows(store.metrics().filter("step > 0").drop("logged_at")) == [
        (run.run_id, "val_rmse", 1, 0.5)
    ]
    assert (
        store.runs().count() == 2
        and store.newest("study", "model") == previous_run.run_id
    )
    store.finish(run, {"best_epoch": 1})
    assert store.newest("study", "model") == run.run_id


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)

"""Versioned outputs, where each overwrite adds a new version and a small commit record.

    <output>/_versions/<name>/    data from one write; never renamed, modified or deleted
    <output>/_commits/<n>.json    the highest-numbered record identifies the current data

Spark's overwrite mode deletes existing data first, and renaming a directory copies it on object stores. With a commit
log, a failure at any step leaves the last committed version readable, and readers keep their snapshot during writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from shelflens.sources.files import StoragePath

Record = dict[str, Any]

TIME_FORMAT = "%Y%m%dT%H%M%S%f"


class VersionedOutput:
    """An output with a commit log. Concurrent writers each commit a complete version, one of which becomes current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._root = StoragePath.of(spark, path)

    def history(self, limit: int | None = None) -> list[Record]:
        """Return the commit records, newest first. Each lists the ``folders`` it references."""
        commits_dir = self._root / "_commits"
        return [
            (commits_dir / name).read_json()
            for name in commits_dir.names()[::-1][:limit]
        ]

    def latest(self) -> Record:
        """Return the latest commit record, or an empty dict if there are no commits."""
        return next(iter(self.history(1)), {})

    def open(self, commits_back: int = 0) -> tuple[str, Record]:
        """Return the directory and commit record of the current version, or the one ``commits_back`` before it."""
        records = self.history(commits_back + 1)
        if len(records) <= commits_back:
            raise FileNotFoundError(
                f"{len(records)} writes to {self.path} have been completed."
            )
        (version_name,) = records[commits_back]["folders"]
        return self.folder(version_name), records[commits_back]

    def current(self) -> str:
        """Return the current data path. For unversioned data, such as an external table, this is ``path`` itself."""
        is_unversioned = not (self._root / "_versions").exists() or (
            self._root.names() and not self.latest()
        )
        return self.path if is_unversioned else self.open()[0]

    def folder(self, version_name: str) -> str:
        return f"{self.path}/_versions/{version_name}"

    @staticmethod
    def new_name() -> str:
        return f"{datetime.now(UTC):{TIME_FORMAT}}-{uuid.uuid4().hex[:8]}"

    def commit(self, folders: Sequence[str], **details: Any) -> None:
        """Commit fully written ``folders`` as the current version. To roll back, commit those of an earlier record."""
        commits_dir = self._root / "_commits"
        commit_number = (
            max((int(name.split("-")[0]) for name in commits_dir.names()), default=0)
            + 1
        )
        record = {
            **details,
            "folders": list(folders),
            "committed_at": f"{datetime.now(UTC):{TIME_FORMAT}}",
        }
        (commits_dir / f"{commit_number:010d}-{self.new_name()}.json").create_json(
            record
        )

    @contextmanager
    def new_version(self, **details: Any) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an exception."""
        version_name = self.new_name()
        yield self.folder(version_name)
        self.commit([version_name], **details)

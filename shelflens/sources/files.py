"""Driver-side I/O for small files, such as commit records and settings, on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers and writers, including mounts and credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute URI as Spark does, using the default file system if it has no scheme."""
    return StoragePath.of(spark, path).uri


def _to_hadoop_path(spark: SparkSession, uri: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)


@dataclass(frozen=True)
class StoragePath:
    """A file or directory accessed from the driver. For many or large files, use ``file_tasks``."""

    spark: SparkSession
    filesystem: JavaObject
    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> StoragePath:
        hadoop_path = _to_hadoop_path(spark, path)
        filesystem = hadoop_path.getFileSystem(get_hadoop_conf(spark))
        return cls(spark, filesystem, filesystem.makeQualified(hadoop_path).toString())

    def __truediv__(self, relative_path: str) -> StoragePath:
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} points outside {self.uri}")
        return StoragePath(self.spark, self.filesystem, f"{self.uri}/{relative_path}")

    @property
    def _path(self) -> JavaObject:
        return _to_hadoop_path(self.spark, self.uri)

    def exists(self) -> bool:
        return self.filesystem.exists(self._path)

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those starting with "_" or ".". Empty if the directory is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.filesystem.listStatus(self._path)
        )
        listing = (
            getattr(jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rsplit("/", 1)[-1] for path in listing.split("\0"))
        return sorted(name for name in names if name and name[0] not in "_.")

    def move_to(self, destination: StoragePath) -> None:
        if not self.filesystem.rename(self._path, destination._path):
            raise OSError(f"Could not move {self.uri} to {destination.uri}.")

    def read_bytes(self) -> bytes:
        with closing(self.filesystem.open(self._path)) as stream:
            return stream.readAllBytes()

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing a hidden temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_path = StoragePath(
            self.spark,
            self.filesystem,
            f"{self.uri.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}",
        )
        with closing(self.filesystem.create(temp_path._path)) as stream:
            stream.write(content)
        temp_path.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, ensure_ascii=False, indent=2).encode())

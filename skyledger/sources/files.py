"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessible to every executor. Its methods never overwrite a file."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = location.rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    @cached_property
    def _paths_of(self) -> Callable[[object], list[str]]:
        """A function that fetches a listing's paths from the JVM as one string, avoiding five Py4J calls per file."""
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_scala_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        return (
            lambda statuses: to_scala_seq(to_paths(statuses)).mkString("\0").split("\0")
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._path(name))

    def create(self, name: str = "") -> None:
        if not self.is_folder(name) and not self._fs.mkdirs(self._path(name)):
            raise OSError(f"Could not create {self / name}")

    def create_empty_file(self, name: str) -> None:
        self._fs.create(self._path(name), False).close()

    def remove(self, name: str = "") -> None:
        """Recursively delete a file or folder. Use only on paths that the current run named and created."""
        self._fs.delete(self._path(name), True)

    def size_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._path(name)).getLength()

    def list(self, name: str = "") -> list[str]:
        """Return a folder's sorted entry names, excluding those Spark treats as hidden. Empty if it is missing."""
        folder = self._path(name)
        paths = (
            self._paths_of(self._fs.listStatus(folder))
            if self._fs.exists(folder)
            else ()
        )
        basenames = (path.rpartition("/")[2] for path in paths if path)
        return sorted(
            basename for basename in basenames if not basename.startswith(("_", "."))
        )

    def touch_in_order(self, names: list[str]) -> None:
        """Set strictly increasing modification times on the files."""
        for name in names:
            self._fs.setTimes(self._path(name), time.time_ns() // 1_000_000, -1)
            time.sleep(0.001)

    def publish(self, staging_path: str, name: str) -> None:
        """Atomically rename a staged file or folder to `name`. Raises `FileExistsError` if the target exists."""
        if self.exists(name) or not self._fs.rename(
            self._path(staging_path), self._path(name)
        ):
            raise (
                FileExistsError(self / name)
                if self.exists(name)
                else OSError(f"Could not create {self / name}")
            )

    def move(self, source: str, target: str) -> None:
        """Rename `source` to an unused path. A missing source is ignored, which makes the move idempotent."""
        try:
            moved = self._fs.rename(self._path(source), self._path(target))
        except Py4JJavaError:
            if self.exists(source):
                raise
        else:
            if not moved and self.exists(source):
                raise OSError(f"Could not move {self / source} to {self / target}")

    def claim(self, name: str, content: str) -> bool:
        """Atomically write `content` to `name` if absent and return True on success. Content must be unique per claim.

        The content is staged in a folder: a file rename may overwrite, but a non-empty folder is never replaced.
        """
        parent = name.rpartition("/")[0]
        staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(f"{staging_path}/text"), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        try:
            self.publish(staging_path, name)
        except FileExistsError:
            self.remove(staging_path)
        return self.claimed(name) == content

    def claimed(self, name: str) -> str:
        stream = self._fs.open(self._path(f"{name}/text"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

"""File operations missing from the DataFrame API, built on Hadoop's FileSystem API to support shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """The number of data files under a path and their total size in bytes."""

    files: int
    size: int


class StoragePath:
    """A file or folder on the file system identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolved
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        escaped_uri = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.uri)
        file_system, path = StoragePath(
            self.spark, f"{escaped_uri}/{pattern}"
        )._resolved
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def data_files(self) -> Iterator[StoragePath]:
        """Yield this file, or this folder's files recursively. Like Spark, skip names starting with '_' or '.'."""
        file_system, path = self._resolved
        if file_system.getFileStatus(path).isFile():
            yield self
            return
        for status in file_system.listStatus(path):
            child = self / status.getPath().getName()
            if not child.name.startswith(("_", ".")):
                yield from [child] if status.isFile() else child.data_files()

    def extent(self) -> PathStats:
        """Return the file count and size, excluding top-level marker and checksum files, which copies often lack."""
        file_system, path = self._resolved
        summary = file_system.getContentSummary(path)
        file_count = summary.getFileCount()
        total_bytes = summary.getLength()
        for name in self.glob("[_.]*"):
            hidden_summary = file_system.getContentSummary((self / name)._resolved[1])
            file_count = file_count - hidden_summary.getFileCount()
            total_bytes = total_bytes - hidden_summary.getLength()
        return PathStats(file_count, total_bytes)

    def touch(self) -> None:
        """Create an empty file, failing if it exists. This is atomic because there is no content to write."""
        self.write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it exists."""
        file_system, path = self._resolved
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def read_bytes(self, max_bytes: int = 2**31 - 9) -> bytes:
        """Read up to `max_bytes` from the start of the file."""
        file_system, path = self._resolved
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def relative_to(self, folder: StoragePath) -> str:
        """Return this path relative to `folder`, from which it must have been derived with `/`."""
        if not self.uri.startswith(f"{folder}/"):
            raise ValueError(f"{self} does not lie in {folder}.")
        return self.uri.removeprefix(f"{folder}/")

    def way_to(self, uri: str) -> str:
        """Convert Spark's percent-encoded URI for a file in this folder to a relative path."""
        return unquote(urlparse(uri).path).removeprefix(f"{self._absolute}/")

    def is_same(self, other: StoragePath) -> bool:
        """Return whether both paths resolve to the same absolute path, ignoring URI scheme and authority."""
        return self._absolute == other._absolute

    @cached_property
    def _absolute(self) -> str:
        file_system, path = self._resolved
        return file_system.makeQualified(path).toUri().getPath()

    @cached_property
    def _resolved(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(StoragePath):
    """An application-created folder with a unique random name. Only managed folders can be deleted or renamed."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        file_system, path = self._resolved
        file_system.mkdirs(path)

    def rename(self, target: StoragePath) -> bool:
        """Atomically rename this folder to `target`. If `target` is non-empty, delete this folder and return False.

        Among concurrent writers to one target, exactly one succeeds: Hadoop nests the others' folders inside the first.
        """
        file_system, path = self._resolved
        renamed = file_system.rename(path, target._resolved[1])
        cleanup_path = (target / self.name)._resolved[1] if renamed else path
        if not file_system.exists(cleanup_path):
            return renamed
        file_system.delete(cleanup_path, True)
        return False

    def hand_over(self, name: str, target: StoragePath) -> None:
        """Atomically move a completed file from this folder to `target`."""
        file_system, path = (self / name)._resolved
        if target.exists() or not file_system.rename(path, target._resolved[1]):
            raise FileExistsError(f"{target} cannot be created.")

    def remove(self) -> None:
        file_system, path = self._resolved
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = self._resolved
        file_system.deleteOnExit(path)

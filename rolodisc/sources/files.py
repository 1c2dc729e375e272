"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``folder`` that matches a glob, or None."""
        escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
        matches = self._files.globStatus(self._path(f"{escaped_folder}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def modified(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a file or folder is overwritten or appended to."""
        summary = self._files.getContentSummary(self._path(path))
        size = f"{summary.getFileCount()} {summary.getLength()}"
        return f"{self.absolute(path)} {size} {self.modified(path)}"

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder with a single rename, failing if the target already exists."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), destination
        ):
            raise FileExistsError(f"{target} has been written by another run")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the Spark application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._files.mkdirs(self._path(path))
        self._files.deleteOnExit(self._path(path))

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)

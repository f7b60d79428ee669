"""Folder listing and small marker file I/O using the session's configured file systems."""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *(part.strip("/") for part in parts)])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.uri`` to a file system and path for Python tasks, which cannot access the session."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a folder."""
        status = self._files.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths in sorted order."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create the file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())

"""Utilities for folders and small text files on any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartlake.session import get_checkpoint_dir

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_value(folder: str) -> str | None:
    """Parse the partition value from a path ending in `<column>=<value>`."""
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def file_stream(
    spark: SparkSession, schema: str, options: Mapping[str, str]
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, also picks up new files with old timestamps."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .options(**options)
    )


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a temporary folder that is shared by all executors and deleted when the application exits."""
        folder = cls(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/cartlake-{uuid.uuid4().hex}",
        )
        folder.create()
        folder._fs.deleteOnExit(folder._at())
        return folder

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of `path`, including its scheme."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, excluding the hidden ones that Spark also ignores."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def summary(self, name: str) -> str:
        """Return the file count and total size at or under `name`, a fingerprint that changes when a file is added."""
        content_summary = self._fs.getContentSummary(self._at(name))
        return f"{content_summary.getFileCount()} files of {content_summary.getLength()} bytes"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._at(name)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Callers must only pass folders that they created."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

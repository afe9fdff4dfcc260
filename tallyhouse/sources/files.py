"""File system helpers for tables and scratch storage.

All operations use the session's Hadoop FileSystem, so they work on any storage that Spark can access.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet to a new directory. ``_SUCCESS`` is omitted because the path is published only once complete."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")


class Folder:
    """A directory in cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists as a file or subdirectory."""
        return self._fs.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists as a regular file."""
        return self._fs.isFile(self._entry(name))

    def subfolders(self, subpath: str = "") -> list[str]:
        """Return the sorted subdirectory names of this directory or its ``subpath``; empty if it does not exist."""
        if not self.has(subpath):
            return []
        statuses = self._fs.listStatus(self._entry(subpath))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def create_subfolder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

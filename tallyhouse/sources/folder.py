"""Directory listings and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed via Hadoop's FileSystem API. Never overwrites or deletes prior files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system that Spark resolves the path to."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def names_in(self, subdir: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(subdir):
            return []
        entries = self._fs.listStatus(self._hadoop_path(self / subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        target = self._hadoop_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self.has(new_name) or not self._fs.rename(
            self._hadoop_path(self / name), target
        ):
            raise FileExistsError(
                f"{self / new_name} was written by someone else in the meantime"
            )

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a temporary subdirectory path and delete it on exit."""
        path = self / f"scratch-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

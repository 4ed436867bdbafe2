"""File and directory operations used by the stores, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Never overwrites existing paths."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a pattern. The listing is held on the driver, as for Spark inputs."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over matching paths in reverse order, fetching each one lazily from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories. Fails if the file already exists."""
        self._fs.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a scratch directory. Only use on one the caller named and wrote in this run."""
        self._fs.delete(self._path(path), True)

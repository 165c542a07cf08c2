"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape the glob characters in a path, for readers that expand patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class FileSystem:
    """Wrapper for the file system of ``location``, using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match ``pattern``."""
        matches = (
            self._hadoop.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
        return sorted(status.getPath().toString() for status in matches)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if the path already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")


class ScratchFolder(FileSystem):
    """A temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(self.path))
        self._hadoop.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._hadoop.delete(self._path(self.path), True)
        self._hadoop.cancelDeleteOnExit(self._path(self.path))

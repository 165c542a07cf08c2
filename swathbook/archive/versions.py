"""Versioned outputs that are updated by adding a version, never by overwriting.

Each run writes to a new folder and adds a commit marker on completion. Readers see only committed folders, so an
interrupted run leaves the previous state intact on any file system.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from swathbook.sources.filesystem import FileSystem, literal_path

_COMMIT_MARKER = "_COMMITTED"


def version_number(version: str) -> int:
    """Return the numeric prefix of a version name."""
    return int(version.partition("-")[0])


class VersionStore:
    """Manages the versions under a root folder. Version names sort in the order they were started."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.files = FileSystem(spark, root)

    def committed(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return [
            marker.split("/")[-2]
            for marker in self.files.glob(self.root, f"*/{_COMMIT_MARKER}")
        ]

    def begin(self, number: int | None = None) -> str:
        """Generate a new version name, numbered after all committed versions by default.

        A random suffix prevents collisions with concurrent or abandoned runs.
        """
        if number is None:
            number = max(map(version_number, self.committed()), default=0) + 1
        return f"{number:09d}-{uuid.uuid4().hex[:12]}"

    def folder(self, version: str) -> str:
        """Return the path of a version's folder."""
        return f"{self.root}/{version}"

    def commit(self, version: str) -> None:
        """Write the commit marker that makes a version visible to readers."""
        self.files.create(f"{self.folder(version)}/{_COMMIT_MARKER}")


class SnapshotStore(VersionStore):
    """A versioned output in which the latest version supersedes all earlier ones."""

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new version folder and commit it as the latest if the block exits without an error."""
        version = self.begin()
        yield self.folder(version)
        self.commit(version)

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return self.folder(versions[-1])

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the latest version."""
        with self.replacing() as folder:
            df.write.parquet(folder, compression="zstd")

    def read(self) -> DataFrame:
        """Read the latest snapshot written by :meth:`replace`."""
        return self.spark.read.parquet(literal_path(self.latest()))

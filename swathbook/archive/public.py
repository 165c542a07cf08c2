"""The public download folder and its releases.

::

    <root>/public/<dataset>.parquet/<YYYY-MM>.parquet    current files only
    <root>/releases/<version>/manifest/                  one row per current file
    <root>/releases/<version>/incoming/                  files staged for the public folder
    <root>/releases/<version>/retired/                   files this release removed from the public folder
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from swathbook.archive.slices import ConcurrentModificationError
from swathbook.archive.stores import MonthlyFiles
from swathbook.archive.versions import SnapshotStore
from swathbook.functions.names import uri_to_path
from swathbook.operators.columns import empty_table
from swathbook.schemas import FILE_KEYS
from swathbook.sources.filesystem import literal_path

_MANIFEST_SCHEMA = """
    dataset string, file_month string, object_key string, items bigint, size_bytes bigint, etag string,
    last_modified timestamp, version string"""
_MOVES_SCHEMA = "object_key string, was_public boolean"
_DATA_FILE_GLOB = "*.parquet/*.parquet"


class PublicFolder:
    """Released files under their public object keys. The manifest's ``version`` is the published month's version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/public"
        self._releases = SnapshotStore(spark, f"{root}/releases")

    def manifest(self) -> DataFrame:
        """Return the latest release's manifest, with one row per file."""
        return self._latest("manifest", _MANIFEST_SCHEMA)

    def read(self, with_files: bool = False) -> DataFrame:
        """Read the public files with schema merging; columns missing from a mission's files are null.

        ``with_files`` adds the ``object_key`` and ``file_bytes`` of each row's source file.
        """
        if self._releases.files.glob(self.folder, _DATA_FILE_GLOB):
            df = self.spark.read.option("mergeSchema", True).parquet(
                f"{literal_path(self.folder)}/{_DATA_FILE_GLOB}"
            )
            object_key = uri_to_path(substring_index("_metadata.file_path", "/", -2))
            df = df.withColumns(
                {"object_key": object_key, "file_bytes": col("_metadata.file_size")}
            )
        else:
            df = empty_table(
                self.spark,
                f"{MonthlyFiles.row_schema}, object_key string, file_bytes bigint",
            )
        return df if with_files else df.drop("object_key", "file_bytes")

    def replace(
        self, months: DataFrame, write_files: Callable[[str], DataFrame]
    ) -> None:
        """Replace all files of the materialized ``months``.

        ``write_files`` writes the new files to the given folder and returns their manifest rows.
        The release is committed before any file is moved, and each file is published with a single rename.
        """
        read_versions = self._releases.committed()
        manifest = self.manifest()
        with self._releases.replacing() as release:
            incoming = write_files(f"{release}/incoming").select(*manifest.columns)
            outgoing = manifest.join(months, list(FILE_KEYS), "left_semi")
            moves = outgoing.select("object_key", lit(True).alias("was_public"))
            moves.join(
                incoming.select("object_key"), "object_key", "full"
            ).write.parquet(f"{release}/moves")
            manifest.join(months, list(FILE_KEYS), "left_anti").unionByName(
                incoming
            ).write.parquet(f"{release}/manifest")
            if self._releases.committed() != read_versions:
                raise ConcurrentModificationError(
                    f"another run has released to {self.folder}"
                )
        self.finish()

    def finish(self) -> None:
        """Apply the latest release's pending file moves, including any left by an interrupted run."""
        if not self._releases.committed():
            return
        fs = self._releases.files
        release = self._releases.latest()
        for key, was_public in self._latest("moves", _MOVES_SCHEMA).toLocalIterator():
            if was_public and not fs.exists(f"{release}/retired/{key}"):
                fs.rename(f"{self.folder}/{key}", f"{release}/retired/{key}")
            if fs.exists(f"{release}/incoming/{key}"):
                fs.rename(f"{release}/incoming/{key}", f"{self.folder}/{key}")

    def superseded_folders(self) -> DataFrame:
        """Return the ``version`` and ``path`` of every release except the latest."""
        old_releases = [
            (version, self._releases.folder(version))
            for version in self._releases.committed()[:-1]
        ]
        return self.spark.createDataFrame(old_releases, "version string, path string")

    def _latest(self, table: str, schema: str) -> DataFrame:
        if not self._releases.committed():
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            literal_path(f"{self._releases.latest()}/{table}")
        )

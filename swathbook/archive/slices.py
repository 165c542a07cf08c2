"""Partitioned Parquet tables whose slices (logical partitions such as days or months) are each replaced atomically.

::

    <root>/data/archive_version=<version>/<partition folders>/part-*.parquet
    <root>/commits/<version>/    one manifest row per slice written or removed by this version
    <root>/compacted/<version>/  the latest manifest rows across many commits, to avoid rereading those commits

A slice's latest manifest row points to its data. Data is never overwritten, so a job can read the slices
it is replacing, and writes do not affect concurrent readers.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from swathbook.archive.versions import SnapshotStore, VersionStore, version_number
from swathbook.functions.names import uri_to_path
from swathbook.operators.columns import (
    conform_to_schema,
    empty_table,
    union_with_type_widening,
)
from swathbook.operators.ordering import first_per_group, partition_by_range
from swathbook.operators.staging import (
    collect_bounded,
    materialize_summary,
    filter_by_keys,
)
from swathbook.sources.filesystem import literal_path

VERSION_COLUMN = "archive_version"
MAX_SLICES = 1_000_000
MAX_UNSPLIT_SLICE_ROWS = 50_000
ROWS_PER_TASK = 500_000
COMMITS_PER_COMPACTION = 24

_MANIFEST_METADATA_SCHEMA = """
    row_count bigint, removed boolean, version string, version_folders int, folder string, schema_id string,
    unused_columns array<string>"""


class ConcurrentModificationError(RuntimeError):
    """Another run replaced a slice after this run read the table. Nothing was committed; retry the job."""


class IncompleteWriteError(RuntimeError):
    """Some slices failed row count validation after the write. Those slices are left unchanged."""

    def __init__(self, slices: DataFrame):
        super().__init__(
            f"{slices.count()} slice(s) were not written completely, such as {slices.first().asDict()}"
        )
        self.slices = slices


def _collect_slices(slices: DataFrame) -> list[Row]:
    """Collect slice metadata to the driver to plan a scan or write, as Spark does with partition metadata."""
    return collect_bounded(slices, MAX_SLICES, "slices at once")


class SliceTable:
    """Base class for versioned tables. Subclasses define a slice's string key columns, sort order and manifest fields.

    ``row_schema`` is the schema returned when the table is empty. ``adopted`` rows are existing external data.
    They are treated as part of the table until their slice is replaced, so an existing archive can be migrated
    without copying it.
    """

    keys: ClassVar[tuple[str, ...]]
    row_schema: ClassVar[str]
    manifest_notes: ClassVar[str] = ""

    def __init__(
        self, spark: SparkSession, root: str, adopted: DataFrame | None = None
    ):
        self.spark = spark
        self.root = root
        self._adopted = adopted
        self._commits = VersionStore(spark, f"{root}/commits")
        self._compacted = SnapshotStore(spark, f"{root}/compacted")
        self._manifest_schema = ", ".join(
            filter(
                None,
                [
                    *(f"{key} string" for key in self.keys),
                    _MANIFEST_METADATA_SCHEMA,
                    self.manifest_notes,
                ],
            )
        )
        self._entries_as_of: tuple[list[str], DataFrame] | None = None

    def folders(self) -> dict[str, Column]:
        """Return the partition columns, outermost first. Each is a key or is derived from the keys."""
        return {key: col(key) for key in self.keys}

    def order(self) -> list[Column]:
        """Return the sort order of rows within a slice."""
        raise NotImplementedError

    def summary(self, df: DataFrame) -> dict[str, Column]:
        """Return the aggregates to compute over each written slice and store in its manifest row."""
        return {}

    def empty_summary(self) -> dict[str, Column]:
        """Return the required summary fields and their default values for an empty slice."""
        return {}

    def adopted(self) -> DataFrame | None:
        """Return the adopted external rows, including the key columns."""
        return self._adopted

    def state(self) -> list[str]:
        """Return the committed versions.

        Jobs capture these before reading and pass them to :meth:`replace` as ``read_versions``.
        """
        return self._commits.committed()

    def entries(self) -> DataFrame:
        """Return the latest manifest row for every slice, including those marked ``removed``."""
        versions = self._commits.committed()
        if not versions:
            return empty_table(self.spark, self._manifest_schema)
        if self._entries_as_of is None or self._entries_as_of[0] != versions:
            self._entries_as_of = versions, materialize_summary(
                self._newest_entries(versions)
            )
        return self._entries_as_of[1]

    def manifest(self) -> DataFrame:
        """Return one manifest row per active slice, excluding adopted slices."""
        return self.entries().where(~col("removed"))

    def superseded_folders(self) -> DataFrame:
        """Return ``version`` and ``path`` of replaced folders and of uncommitted ones older than the latest commit."""
        versions = self._commits.committed()
        if not versions:
            return empty_table(self.spark, "version string, path string")
        replaced = (
            self._log(versions)
            .where(isnotnull("folder"))
            .join(self.manifest(), "folder", "left_anti")
        )
        written_versions = {
            path.rpartition("=")[2]
            for path in self._commits.files.glob(f"{self.root}/data", "*=*")
        }
        orphaned = [
            name
            for name in written_versions - set(versions)
            if version_number(name) < version_number(versions[-1])
        ]
        return replaced.select(
            "version", concat(lit(f"{self.root}/data/"), "folder").alias("path")
        ).union(
            self.spark.createDataFrame(
                [(name, self._data_folder(name)) for name in orphaned],
                "a string, b string",
            )
        )

    def read(self, slices: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of all slices, or only the materialized ``slices``, matching columns by name."""
        adopted_df = self.adopted()
        if adopted_df is None:
            return self.read_own(slices)
        adopted_df = self._only(adopted_df, slices)
        if not self._commits.committed():
            return adopted_df
        unreplaced_df = adopted_df.join(self.entries(), list(self.keys), "left_anti")
        return union_with_type_widening([*self.scans(slices), unreplaced_df])

    def read_own(self, slices: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but without adopted rows."""
        return union_with_type_widening(
            self.scans(slices) or [empty_table(self.spark, self.row_schema)]
        )

    def scans(self, slices: DataFrame | None = None) -> list[DataFrame]:
        """Return one scan per distinct schema, pruned to the slices' current folders and the columns they use."""
        entries = self._only(self.manifest(), slices).where(isnotnull("folder"))
        folders_by_version = defaultdict(list)
        unused_by_schema = {}
        for row in _collect_slices(
            entries.select(
                "schema_id", "version", "version_folders", "folder", "unused_columns"
            )
        ):
            folders_by_version[row.schema_id, row.version, row.version_folders].append(
                f"{self.root}/data/{row.folder}"
            )
            unused_columns = set(row.unused_columns or ())
            unused_by_schema[row.schema_id] = (
                unused_by_schema.get(row.schema_id, unused_columns) & unused_columns
            )

        paths_by_schema = defaultdict(list)
        version_by_schema = {}
        for (schema_id, version, folder_count), folders in sorted(
            folders_by_version.items()
        ):
            paths_by_schema[schema_id] += (
                [self._data_folder(version)]
                if len(folders) == folder_count
                else folders
            )
            version_by_schema[schema_id] = version
        return [
            self._scan(paths_by_schema[schema_id], self._schema(version)).drop(
                *unused_by_schema[schema_id]
            )
            for schema_id, version in version_by_schema.items()
        ]

    def replace(
        self, df: DataFrame, slices: DataFrame, read_versions: list[str] | None = None
    ) -> DataFrame:
        """Replace the materialized ``slices`` with the rows of ``df`` and return their manifest rows.

        ``slices`` holds the keys, the expected ``row_count`` and any extra manifest fields. A slice without rows
        becomes empty, or is deleted from the table if it is marked ``removed``. ``unused_columns`` may list
        columns that a slice has only because it is written with other slices; they are dropped when it is read.

        If another run has replaced any of the slices since ``read_versions`` (by default, the current state),
        no slice is replaced.
        """
        read_versions = self.state() if read_versions is None else read_versions
        row_counts = [
            row.row_count for row in _collect_slices(slices.select("row_count"))
        ]
        if not row_counts:
            return empty_table(self.spark, self._manifest_schema)
        return self.commit(self.write(df, row_counts), df.schema, slices, read_versions)

    def write(self, df: DataFrame, row_counts: Sequence[int]) -> str:
        """Write slices with the estimated ``row_counts`` as a new uncommitted version, and return its name.

        Small slices are written as one file each. If any slice is too large for that, the data is range-partitioned,
        which costs a sampling pass but spreads the slice over as many tasks as needed and keeps its files sorted.
        """
        version = self._commits.begin()
        partition_columns = self.folders()
        sort_columns = [*partition_columns, *self.order()]
        df = df.withColumns(partition_columns)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(
                parallelism, len(row_counts) + sum(row_counts) // MAX_UNSPLIT_SLICE_ROWS
            ),
            sum(row_counts) // ROWS_PER_TASK,
        )
        if max(row_counts) > MAX_UNSPLIT_SLICE_ROWS:
            df = partition_by_range(df, sort_columns, num_partitions, sum(row_counts))
        else:
            df = df.repartition(num_partitions, *self.keys)
        writer = df.sortWithinPartitions(*sort_columns).write.partitionBy(
            *partition_columns
        )
        writer.parquet(self._data_folder(version), compression="zstd")
        return version

    def commit(
        self,
        version: str,
        schema: StructType,
        slices: DataFrame,
        read_versions: list[str],
    ) -> DataFrame:
        """Validate a written version and commit the slices with the expected row count and required summary fields."""
        entries = materialize_summary(self._read_back(version, schema, slices))
        is_complete = col("row_count") == col("rows_read")
        for name in self.empty_summary():
            is_complete &= isnotnull(name)
        folders = _collect_slices(entries.select("folder").dropna())
        commit_metadata = {
            "removed": col("removed") if "removed" in slices.columns else lit(False),
            "version": lit(version),
            "version_folders": lit(len(folders)),
            "schema_id": lit(hashlib.sha256(schema.json().encode()).hexdigest()[:16]),
        }
        complete_entries = conform_to_schema(
            entries.where(is_complete).drop("rows_read").withColumns(commit_metadata),
            self._manifest_schema,
        )
        complete_entries.coalesce(1).write.parquet(self._commits.folder(version))
        self._commits.files.create(self._schema_file(version), schema.json())
        self._refuse_if_changed(entries, read_versions)
        self._commits.commit(version)
        self._compact_if_due()

        incomplete_entries = entries.where(~is_complete).select(
            *self.keys, "row_count", "rows_read"
        )
        if not incomplete_entries.isEmpty():
            raise IncompleteWriteError(incomplete_entries)
        return complete_entries

    def _refuse_if_changed(self, slices: DataFrame, read_versions: list[str]) -> None:
        """Raise if a commit made since ``read_versions`` modified any of ``slices``.

        Commits that arrive during the check are also checked, so a race is only possible after the final listing.
        """
        checked_versions = set(read_versions)
        while new_versions := set(self.state()) - checked_versions:
            conflict = (
                self._log(sorted(new_versions))
                .join(slices, list(self.keys), "left_semi")
                .select(*self.keys)
                .first()
            )
            if conflict:
                raise ConcurrentModificationError(
                    f"another run has replaced {conflict.asDict()} in {self.root}"
                )
            checked_versions |= new_versions

    def _compact_if_due(self) -> None:
        versions = self.state()
        if len(self._manifest_folders(versions)) > COMMITS_PER_COMPACTION:
            with self._compacted.replacing() as folder:
                self._newest_entries(versions).write.parquet(folder)
                self._compacted.files.create(
                    f"{folder}/_commits.txt", "\n".join(versions)
                )

    def _manifest_folders(self, versions: list[str]) -> list[str]:
        """Return the folders of the latest compaction, if any, and of the commits it does not cover."""
        if not self._compacted.committed():
            return list(map(self._commits.folder, versions))
        compacted_folder = self._compacted.latest()
        compacted_versions = set(
            self._compacted.files.read_text(f"{compacted_folder}/_commits.txt").split()
        )
        return [
            compacted_folder,
            *(
                self._commits.folder(version)
                for version in versions
                if version not in compacted_versions
            ),
        ]

    def _newest_entries(self, versions: list[str]) -> DataFrame:
        return first_per_group(
            self._read_manifests(self._manifest_folders(versions)),
            self.keys,
            [desc("version")],
        )

    def _read_back(
        self, version: str, schema: StructType, slices: DataFrame
    ) -> DataFrame:
        """Return the expected slices and any others written, with ``rows_read``, ``folder`` and summary fields."""
        written_df = self._scan([self._data_folder(version)], schema)
        relative_path = substring_index(
            "_metadata.file_path", "/", -len(self.folders()) - 2
        )
        aggregates = {
            "rows_read": count("*"),
            "folder": uri_to_path(
                regexp_replace(F.min(relative_path), r"/[^/]*\z", "")
            ),
            **self.summary(written_df),
        }
        stats = written_df.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        is_empty = col("rows_read") == 0
        summary = {
            name: when(is_empty, value).otherwise(col(name))
            for name, value in self.empty_summary().items()
        }
        return (
            slices.join(stats, list(self.keys), "full")
            .fillna(0, ["row_count", "rows_read"])
            .withColumns(summary)
        )

    def _data_folder(self, version: str) -> str:
        return f"{self.root}/data/{VERSION_COLUMN}={version}"

    def _log(self, versions: list[str]) -> DataFrame:
        return self._read_manifests(map(self._commits.folder, versions))

    def _read_manifests(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._manifest_schema).parquet(
            *map(literal_path, folders)
        )

    def _only(self, df: DataFrame, slices: DataFrame | None) -> DataFrame:
        return df if slices is None else filter_by_keys(df, slices, self.keys)

    def _schema(self, version: str) -> StructType:
        return StructType.fromJson(
            json.loads(self._commits.files.read_text(self._schema_file(version)))
        )

    def _schema_file(self, version: str) -> str:
        return f"{self._commits.folder(version)}/_schema.json"

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/data")
            .parquet(*map(literal_path, paths))
        )
        # Partition paths do not distinguish empty strings from null. Keys are never null, so restore empty strings.
        return df.drop(*set(df.columns).difference(schema.names)).fillna(
            "", list(self.keys)
        )

"""A plain directory tree of daily artifacts, for consumers that do not read the archive's manifests."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from swathbook.operators.columns import create_literal_table
from swathbook.operators.products import day_sort_order
from swathbook.schemas import DAY_KEYS
from swathbook.sources.filesystem import FileSystem, ScratchFolder

_VERSION_MARKER_PREFIX = "_from-"


class DayTree:
    """One Parquet folder per day, at ``<platform>/<YYYY>/<MM>/<catalogue name>.parquet``.

    A marker file in each folder records its source version. A day's previous export is moved to ``_superseded``,
    which readers of the tree skip.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)

    def held(self) -> DataFrame:
        """Return the ``relative_path`` and ``version`` of each exported day."""
        markers = (
            path.split("/")[-5:]
            for path in self._files.glob(
                self.root, f"*/*/*/*.parquet/{_VERSION_MARKER_PREFIX}*"
            )
        )
        exports = [
            ("/".join(folders), marker.removeprefix(_VERSION_MARKER_PREFIX))
            for *folders, marker in markers
        ]
        return create_literal_table(
            self.spark, "relative_path string, version string", exports
        )

    def add(self, scans: list[DataFrame], days: DataFrame) -> None:
        """Write each day atomically. ``days`` must be materialized and include ``relative_path`` and ``version``."""
        scratch = ScratchFolder(self.spark, f"{self.root}/_incoming")
        superseded_dir = f"_superseded/{uuid.uuid4().hex}"
        for df in scans:
            keyed_df = df.withColumns({f"_{key}": df[key] for key in DAY_KEYS})
            sort_columns = [*(f"_{key}" for key in DAY_KEYS), *day_sort_order()]
            writer = (
                keyed_df.repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
                .write.mode("append")
            )
            writer.partitionBy(*sort_columns[: len(DAY_KEYS)]).parquet(
                scratch.path, compression="zstd"
            )

        for platform, day, path, version in days.select(
            *DAY_KEYS, "relative_path", "version"
        ).toLocalIterator():
            staged_path = f"{scratch.path}/_platform={platform}/_sensing_day={day}"
            self._files.create(f"{staged_path}/{_VERSION_MARKER_PREFIX}{version}")
            for old_path in self._files.glob(
                f"{self.root}/{path.rpartition('/')[0]}", f"{platform}_{day}_*.parquet"
            ):
                self._files.rename(
                    old_path,
                    f"{self.root}/{superseded_dir}/{old_path.rpartition('/')[2]}",
                )
            self._files.rename(staged_path, f"{self.root}/{path}")
        scratch.remove()

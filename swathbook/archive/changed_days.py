"""Change tracking: jobs list the days they modify so that publishing knows which months to rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, substring_index

from swathbook.functions.names import uri_to_path
from swathbook.functions.text import regexp_extract_or_null
from swathbook.operators.columns import empty_table
from swathbook.sources.filesystem import FileSystem, literal_path

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def read_day_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a day list, or a folder of lists, into rows of ``sensing_day``, ``mission`` and ``list_name``.

    A missing path yields no rows. ``mission`` is null, meaning all missions, unless the list is in a mission partition.
    """
    if not FileSystem(spark, path).exists(path):
        return empty_table(
            spark, "sensing_day string, mission string, list_name string"
        )
    lines = spark.read.text(literal_path(path), recursiveFileLookup=True)
    return lines.select(
        regexp_replace("value", r"\D", "").alias("sensing_day"),
        regexp_extract_or_null(
            uri_to_path("_metadata.file_path"), r"/mission=([^/]+)/[^/]+\z"
        ).alias("mission"),
        substring_index("_metadata.file_path", "/", -2).alias("list_name"),
    ).where("sensing_day != ''")


class ChangedDays:
    """Text lists with one ``YYYYMMDD`` per line, partitioned by mission. A list is pending until marked published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lists = f"{root}/lists"
        self._published = f"{root}/published"

    def append(self, days: DataFrame) -> None:
        """Append a list of the distinct ``sensing_day`` values for each ``mission``."""
        mission_days = days.select(
            coalesce("mission", lit("unknown")).alias("mission"), "sensing_day"
        )
        sorted_days = (
            mission_days.repartition("mission")
            .distinct()
            .sortWithinPartitions("mission", "sensing_day")
        )
        sorted_days.write.mode("append").options(**_NO_SUCCESS_FILE).partitionBy(
            "mission"
        ).text(self.lists)

    def pending(self) -> DataFrame:
        """Return the rows of the unpublished lists that exist at call time; see :func:`read_day_list`."""
        days = read_day_list(self.spark, self.lists)
        if not FileSystem(self.spark, self._published).exists(self._published):
            return days
        return days.join(
            self.spark.read.text(literal_path(self._published)).toDF("list_name"),
            "list_name",
            "left_anti",
        )

    def mark_published(self, days: DataFrame) -> None:
        """Mark the source lists of the given pending ``days`` as published."""
        days.select("list_name").distinct().write.mode("append").options(
            **_NO_SUCCESS_FILE
        ).text(self._published)

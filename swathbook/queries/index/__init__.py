"""Queries for indexing and copying the published files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathbook.analytics.datasets import OPTICAL_LEVEL_2
from swathbook.operators import listings
from swathbook.operators.staging import materialize_summary
from swathbook.plans import downloads
from swathbook.queries import create_archive
from swathbook.sources.tables import Tables


def month_navigation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous, next and latest month for each published file."""
    return listings.build_month_navigation(
        listings.get_data_files(Tables(spark, folder).listing())
    )


def etag_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published files added, changed or removed since the previous listing."""
    tables = Tables(spark, folder)
    previous, current = (
        listings.get_data_files(tables.listing(name))
        for name in ("previous", "current")
    )
    return listings.compare_files(previous, current).where("status != 'unchanged'")


def light_copy(
    spark: SparkSession, folder: str, dataset: str = OPTICAL_LEVEL_2
) -> DataFrame:
    """Write a copy of a dataset with only the columns needed for tile and cloud statistics, and read it back."""
    archive = create_archive(spark, folder)
    slim_copy = downloads.write_slim_copy(
        archive.tables.items(), dataset, archive.snapshots("light_copy")
    )
    return slim_copy.select("*", "bbox.*").drop("bbox")

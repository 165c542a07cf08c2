"""Predefined queries. Each takes a Spark session and a folder of tables and returns a DataFrame.

Queries that run a job use a temporary archive in the shared folder, so they never modify existing state and are
safe to rerun. Most queries have a simple DuckDB reference statement that computes the same rows; see
:mod:`swathbook.queries.statements`.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from swathbook.archive import Archive
from swathbook.operators.staging import new_temp_path
from swathbook.sources.rules import Source
from swathbook.sources.tables import Tables

# Default run date for queries.
TODAY = date(2025, 2, 10)


def create_archive(
    spark: SparkSession,
    folder: str,
    source: Source = Source(),
    ignored: Collection[str] = (),
) -> Archive:
    """Create an archive with no outputs that reads the tables in ``folder``, excluding those in ``ignored``."""
    return Archive(
        Tables(spark, folder, source, ignored), new_temp_path(spark, "archive")
    )

"""Queries for populating the day store and keeping it in sync with the catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from swathbook.archive.day_tree import DayTree
from swathbook.operators import catalogue, changes
from swathbook.operators.staging import materialize_summary
from swathbook.plans import sync
from swathbook.plans.runs import RECENT_DAYS, RunScope
from swathbook.queries import TODAY, create_archive
from swathbook.schemas import DAY_KEYS, YEAR_KEYS

_ID_COLUMNS = (*YEAR_KEYS, "sensing_day", "name", "modification_date")


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the product names added, removed and modified in the dump per day, and write the list of changed days."""
    return sync.list_changed_days(create_archive(spark, folder))


def row_change_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned update action per product name for each stored day that has a file in the dump."""
    archive = create_archive(spark, folder)
    dump = archive.tables.read("catalogue_rows")
    platforms = archive.tables.platforms
    files = materialize_summary(
        catalogue.get_current_files(dump, platforms).join(
            archive.days.days(), list(DAY_KEYS), "left_semi"
        )
    )
    plan = changes.plan_row_changes(
        archive.days.read(files), catalogue.get_listed_rows(dump, files, platforms)
    )
    return plan.where(isnotnull("name")).select(
        *DAY_KEYS, "name", "action", "old_stamp", "new_stamp", "needs_lookup"
    )


def gone_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days in the ID table that no longer have a file in the dump."""
    archive = create_archive(spark, folder)
    files = materialize_summary(
        catalogue.get_current_files(
            archive.tables.read("catalogue_rows"), archive.tables.platforms
        )
    )
    return changes.find_deleted_days(archive.ids.read(), files, archive.days.days())


def sync_dry_run(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Report how much data a sync would scan, per platform and year."""
    return sync.dry_run(create_archive(spark, folder), RunScope(today))


def sync_full(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Sync all days with the dump, and read the whole store back."""
    archive = create_archive(spark, folder)
    sync.sync(archive, RunScope(today))
    return archive.days.read().select(
        *DAY_KEYS,
        "generation",
        "id",
        "name",
        isnotnull("source_key").alias("rebuilt"),
        "odata_found",
        "content_start",
        "content_length",
        "modification_date",
        "s3_path",
        "checksum_md5",
    )


def sync_run_report(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Sync all days with the dump, and report the outcome for each changed day."""
    return sync.sync(create_archive(spark, folder), RunScope(today)).report


def sync_recent_days(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Sync the days in the past month, and read the ID tables back."""
    archive = create_archive(spark, folder)
    sync.sync(archive, RunScope(today, recent_days=RECENT_DAYS))
    return archive.ids.read().select(
        *DAY_KEYS,
        "name",
        "modification_date",
        isnotnull("generation").alias("refreshed"),
    )


def sync_rerun(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Sync twice and summarise both runs. The second run only processes years that the first could not commit."""
    archive = create_archive(spark, folder)
    scope = RunScope(today)

    def run_sync(run_number: int) -> DataFrame:
        report = sync.build_year_report(
            archive, scope, sync.sync(archive, scope).report
        )
        return report.select(lit(run_number).alias("run_no"), "*")

    return run_sync(1).union(run_sync(2))

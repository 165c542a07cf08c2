"""Incrementally sync the stored days with a new catalogue dump, minimizing reads and writes.

The job runs in three steps. First, it finds changed days by comparing only names and modification timestamps with
the ID tables. Next, it diffs the stored rows of those days by name. Finally, it reads the remaining dump columns and
the product records for the changed products only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    when,
)

from swathbook.archive import Archive
from swathbook.archive.records import RecordStore
from swathbook.operators import catalogue, changes, products
from swathbook.operators.staging import materialize_summary, run_concurrently, stage
from swathbook.plans.runs import RunResult, RunScope
from swathbook.schemas import DAY_KEYS, YEAR_KEYS
from swathbook.sources import record_pages

JOB_NAME = "sync"
STATUSES = ("gone", "no_artifact", "unchanged", "failed", "updated")

_DAY, _YEAR = list(DAY_KEYS), list(YEAR_KEYS)
_LINE_KEYS = ["file_key", "id"]
_CHECKED_CONDITION = "NOT no_id_column AND stored_rows IS NOT NULL"


def sync(archive: Archive, scope: RunScope, *, lookups: bool = True) -> RunResult:
    """Update the changed days, save the ID tables, and report each changed day's ``status``.

    A platform-year's ID table is saved last, and only if none of its days failed, so a rerun picks up exactly the
    unfinished work. A day fails and keeps its existing rows if its file has no Id column or a timestamp to be
    stored cannot be parsed. If ``lookups`` is false, products are built from the dump alone.
    """
    base_state = archive.days.state()
    # Parsing new record pages is independent of change detection, so run the two concurrently.
    (dump, files, listed_names, days, row_changes), record_store = run_concurrently(
        archive.tables.spark,
        [
            lambda: _detect_changes(archive, scope),
            lambda: archive.records() if lookups else None,
        ],
    )
    built_products = stage(
        _build_products(
            archive,
            dump,
            days.where(_CHECKED_CONDITION),
            _join_edits(listed_names, row_changes, "inner"),
            record_store,
        )
    )

    day_results = materialize_summary(
        _compute_day_results(days, row_changes, built_products)
    )
    updated_days, failed_days = (
        day_results.where(col("status") == status) for status in ("updated", "failed")
    )
    manifest = archive.days.save_built(
        built_products,
        updated_days.withColumn("continues", lit(True)),
        JOB_NAME,
        scope.today,
        base_state,
        kept=lambda stored_rows: _join_edits(stored_rows, row_changes, "left_anti"),
    )
    _save_ids(
        archive,
        files.join(changes.with_year(failed_days), _YEAR, "left_anti"),
        listed_names,
        scope.has_whole_years,
    )
    return RunResult(
        _build_report(day_results, manifest),
        [failed_days],
        [built_products.join(updated_days, _DAY, "left_semi")],
    )


def dry_run(archive: Archive, scope: RunScope) -> DataFrame:
    """Count the days a sync would process and the names that differ, per platform and year. Nothing is written."""
    dump, files = _read_dump_and_files(archive, scope)
    changed_days = _find_changed_days(
        archive, files, _get_listed_names(archive, dump, files), scope.has_whole_years
    )
    return changes.summarize_changes_by_year(changed_days, files)


def list_changed_days(archive: Archive) -> DataFrame:
    """Diff the full dump against all ID tables, queue the changed days for publishing, and return their counts."""
    platforms = archive.tables.platforms
    listing = catalogue.get_current_listing(
        archive.tables.dump(platforms.is_known()), platforms
    )
    changed_days = materialize_summary(
        changes.changed_days(archive.ids.read(), changes.get_listed_ids(listing))
    )
    archive.changed_days.append(changed_days.withColumn("mission", platforms.mission()))
    return changed_days


def build_year_report(
    archive: Archive, scope: RunScope, report: DataFrame
) -> DataFrame:
    """Aggregate the report of a just-completed sync into day counts by status and ID row counts per platform-year."""
    _, files = _read_dump_and_files(archive, scope)
    tagged_rows = (
        changes.with_year(report)
        .select(*YEAR_KEYS, col("status").alias("kind"))
        .union(files.select(*YEAR_KEYS, lit("file")))
        .union(archive.ids.read(files).select(*YEAR_KEYS, lit("id_rows")))
    )
    count_exprs = (
        count_if(col("kind") == kind).alias(kind) for kind in (*STATUSES, "id_rows")
    )
    yearly_counts = tagged_rows.groupBy(*YEAR_KEYS).agg(*count_exprs)
    return yearly_counts.select(
        *YEAR_KEYS, *STATUSES, (col("failed") == 0).alias("ids_saved"), "id_rows"
    )


def _detect_changes(archive: Archive, scope: RunScope) -> tuple[DataFrame, ...]:
    """Return the dump, its in-scope files, their listed names, the changed days and the row changes for stored days."""
    dump, files = _read_dump_and_files(archive, scope)
    listed_names = stage(_get_listed_names(archive, dump, files))
    changed_days = _find_changed_days(
        archive, files, listed_names, scope.has_whole_years
    ).select(*DAY_KEYS)
    malformed_days = files.where("no_id_column").select(*DAY_KEYS)
    days = materialize_summary(
        _with_files_and_artifacts(
            archive,
            changed_days.join(malformed_days, _DAY, "left_anti").union(malformed_days),
            files,
        )
    )
    archive.changed_days.append(days)

    days_to_diff = days.where(_CHECKED_CONDITION)
    change_plan = changes.plan_row_changes(
        archive.days.read(days_to_diff),
        listed_names.join(days_to_diff, _DAY, "left_semi"),
    )
    return dump, files, listed_names, days, stage(change_plan.where("action != 'kept'"))


def _read_dump_and_files(
    archive: Archive, scope: RunScope
) -> tuple[DataFrame, DataFrame]:
    """Return the dump and its current in-scope files. Files are listed once to give all steps a consistent view."""
    platforms = archive.tables.platforms
    in_scope = scope.covers(platforms)
    dump = archive.tables.dump(in_scope)
    return dump, materialize_summary(
        changes.with_year(catalogue.get_current_files(dump, platforms).where(in_scope))
    )


def _get_listed_names(archive: Archive, dump: DataFrame, files: DataFrame) -> DataFrame:
    listed_rows = catalogue.get_listed_rows(dump, files, archive.tables.platforms)
    return listed_rows.select(
        *_LINE_KEYS, *DAY_KEYS, "generation", "name", "modification_date"
    )


def _find_changed_days(
    archive: Archive, files: DataFrame, listed_names: DataFrame, has_whole_years: bool
) -> DataFrame:
    """Return the days that differ from the ID tables. A day without a file counts only if whole years were read."""
    old_ids = archive.ids.read(files)
    if not has_whole_years:
        old_ids = old_ids.join(files, _DAY, "left_semi")
    return changes.changed_days(old_ids, changes.get_listed_ids(listed_names))


def _with_files_and_artifacts(
    archive: Archive, days: DataFrame, files: DataFrame
) -> DataFrame:
    """Add each day's source file (``source_key``) and stored row count (``stored_rows``), or null where missing."""
    source_files = files.select(
        *DAY_KEYS, "generation", "no_id_column", col("file_key").alias("source_key")
    )
    return (
        days.select(*DAY_KEYS, archive.tables.platforms.mission().alias("mission"))
        .join(source_files, _DAY, "left")
        .join(
            archive.days.days().select(
                *DAY_KEYS, col("row_count").alias("stored_rows")
            ),
            _DAY,
            "left",
        )
    )


def _join_edits(df: DataFrame, row_changes: DataFrame, how: str) -> DataFrame:
    """Null-safe join rows to their changes on day and name, so a null name matches all of that day's unnamed rows."""
    join_keys = [*DAY_KEYS, "name"]
    change_keys = [f"_edited_{key}" for key in join_keys]
    join_conditions = [
        equal_null(key, change_key) for key, change_key in zip(join_keys, change_keys)
    ]
    return df.join(
        row_changes.select(*join_keys, "needs_lookup").toDF(
            *change_keys, "needs_lookup"
        ),
        join_conditions,
        how,
    ).drop(*change_keys)


def _build_products(
    archive: Archive,
    dump: DataFrame,
    days: DataFrame,
    upsert_rows: DataFrame,
    record_store: RecordStore | None,
) -> DataFrame:
    """Build the changed products. Few dump rows and records are needed, so filter on read to avoid shuffling the rest."""
    tables = archive.tables
    upsert_rows = stage(upsert_rows.select(*_LINE_KEYS, "needs_lookup"))
    files = days.withColumnRenamed("source_key", "file_key")
    listed_rows = catalogue.get_listed_rows(
        dump.join(upsert_rows, _LINE_KEYS), files, tables.platforms
    )
    if record_store:
        matched_records = record_store.lookup(upsert_rows.where("needs_lookup"))
    else:
        matched_records = record_pages.parse_page_records(tables.empty("product_pages"))
    return products.build_products(
        products.with_records(listed_rows, matched_records, col("needs_lookup"))
    )


def _compute_day_results(
    days: DataFrame, row_changes: DataFrame, built_products: DataFrame
) -> DataFrame:
    """Compute each changed day's ``status`` and its expected ``row_count`` after the changes are applied."""
    row_deltas = row_changes.select(
        *DAY_KEYS, (col("new_rows") - col("old_rows")).alias("growth")
    )
    day_stats = (
        row_deltas.unionByName(
            built_products.select(*DAY_KEYS, "has_bad_time"), allowMissingColumns=True
        )
        .groupBy(*DAY_KEYS)
        .agg(
            F.sum("growth").alias("growth"),
            bool_or("has_bad_time").alias("has_bad_time"),
        )
    )
    status = (
        when(isnull("source_key"), "gone")
        .when(col("no_id_column"), "failed")
        .when(isnull("stored_rows"), "no_artifact")
        .when(isnull("growth"), "unchanged")
        .when(col("has_bad_time"), "failed")
        .otherwise("updated")
    )
    row_count = col("stored_rows") + col("growth")
    return days.join(day_stats, _DAY, "left").withColumns(
        {"status": status, "row_count": row_count}
    )


def _save_ids(
    archive: Archive, files: DataFrame, listed_names: DataFrame, has_whole_years: bool
) -> None:
    """Overwrite the ID tables for the years in ``files``. For partial years, preserve the IDs of days not read."""
    ids = changes.get_listed_ids(listed_names.join(files, "file_key", "left_semi"))
    if not has_whole_years:
        ids = ids.unionByName(archive.ids.read(files).join(files, _DAY, "left_anti"))
    archive.ids.save(ids, files)


def _build_report(day_results: DataFrame, manifest: DataFrame) -> DataFrame:
    write_stats = manifest.select(
        *DAY_KEYS, col("row_count").alias("product_rows"), "odata_missing"
    )
    return changes.with_year(
        day_results.select(*DAY_KEYS, "status").join(write_stats, _DAY, "left")
    ).select(
        *DAY_KEYS,
        "status",
        "product_rows",
        "odata_missing",
        count("*").over(Window.partitionBy(*YEAR_KEYS, "status")).alias("status_days"),
        bool_and(col("status") != "failed")
        .over(Window.partitionBy(*YEAR_KEYS))
        .alias("ids_saved"),
    )

"""Change detection between two catalogue snapshots.

Products are matched by platform, day and name. The two sides are unioned and aggregated rather than joined: this
takes a single shuffle, and duplicate names are partially aggregated before it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    lit,
    when,
)

from swathbook.functions.times import (
    parse_time,
    format_timestamp_millis,
    normalise_timestamp_text,
    year_of_day,
)
from swathbook.schemas import DAY_KEYS, YEAR_KEYS

CHANGE_TYPES = ("added", "removed", "modified")


def with_year(df: DataFrame) -> DataFrame:
    """Add ``sensing_year``, by which ID tables are partitioned."""
    return df.withColumn("sensing_year", year_of_day("sensing_day"))


def _to_id_rows(df: DataFrame, modification_date: Column) -> DataFrame:
    return with_year(df).select(
        *YEAR_KEYS,
        "sensing_day",
        "name",
        modification_date.alias("modification_date"),
        "generation",
    )


def get_listed_ids(listed: DataFrame) -> DataFrame:
    """Return ID rows for listed catalogue rows, with only the columns needed for change detection."""
    return _to_id_rows(listed, normalise_timestamp_text("modification_date"))


def get_stored_ids(products: DataFrame) -> DataFrame:
    """Return ID rows for stored products."""
    return _to_id_rows(products, format_timestamp_millis("modification_date"))


def _diff_by_name(
    old: DataFrame, old_ts: Column, new: DataFrame, new_ts: Column, csv_only: Column
) -> DataFrame:
    """Return one row per day and name, with each side's row count and latest timestamp, and the ``action``.

    A day's rows with a null name form one group that is never ``kept``, because they cannot be matched.
    """
    columns = (*DAY_KEYS, "name", "is_old", "stamp", "csv_only")
    old_side = old.select(*DAY_KEYS, "name", lit(True), old_ts, csv_only).toDF(*columns)
    new_side = new.select(*DAY_KEYS, "name", lit(False), new_ts, lit(False)).toDF(
        *columns
    )
    is_old, is_new = col("is_old"), ~col("is_old")
    action = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(isnotnull("name") & equal_null("old_stamp", "new_stamp"), "kept")
        .otherwise("modified")
    )
    return (
        old_side.union(new_side)
        .groupBy(*DAY_KEYS, "name")
        .agg(
            count_if(is_old).alias("old_rows"),
            count_if(is_new).alias("new_rows"),
            F.max(when(is_old, col("stamp"))).alias("old_stamp"),
            F.max(when(is_new, col("stamp"))).alias("new_stamp"),
            bool_or("csv_only").alias("csv_only"),
        )
        .withColumn("action", action)
    )


def changed_days(old_ids: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Count the ``added``, ``removed`` and ``modified`` names for each day on which two ID tables differ."""
    old, new = (ids.where(isnotnull("name")) for ids in (old_ids, new_ids))
    modification_date = col("modification_date")
    return (
        _diff_by_name(
            old, modification_date, new, modification_date, csv_only=lit(False)
        )
        .where("action != 'kept'")
        .groupBy(*DAY_KEYS)
        .agg(
            *(
                count_if(col("action") == change).alias(change)
                for change in CHANGE_TYPES
            )
        )
    )


def plan_row_changes(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """Determine the action needed for each name to sync stored days with their listed rows.

    ``needs_lookup`` is false for products built from the CSV alone, as the record service has no record of them.
    """
    csv_only = isnotnull("name") & ~col("odata_found")
    plan = _diff_by_name(
        stored,
        format_timestamp_millis("modification_date"),
        listed,
        format_timestamp_millis(parse_time("modification_date")),
        csv_only,
    )
    needs_lookup = col("action").isin("added", "modified") & ~col("csv_only")
    return plan.withColumn("needs_lookup", needs_lookup).drop("csv_only")


def summarize_changes_by_year(daily_changes: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate changed days per platform and year that has files. ``gone_days`` counts those without a file."""
    has_file = isnotnull("file_key")
    has_change = isnotnull("added")
    return (
        with_year(
            files.select(*DAY_KEYS, "file_key").join(
                daily_changes, list(DAY_KEYS), "full"
            )
        )
        .groupBy(*YEAR_KEYS)
        .agg(
            count_if(has_file).alias("files"),
            count_if(has_change & has_file).alias("days_to_check"),
            count_if(has_change & ~has_file).alias("gone_days"),
            *(coalesce(F.sum(change), lit(0)).alias(change) for change in CHANGE_TYPES),
        )
        .where("files > 0")
    )


def find_deleted_days(
    ids: DataFrame, files: DataFrame, stored_days: DataFrame
) -> DataFrame:
    """Return the days in the ID table that no longer have a file, limited to years for which the dump has files."""
    unmatched_ids = ids.where(isnotnull("name")).join(
        files, list(DAY_KEYS), "left_anti"
    )
    days = unmatched_ids.groupBy(*DAY_KEYS).agg(
        count_distinct("name").alias("snapshot_names")
    )
    return (
        with_year(days)
        .join(with_year(files), list(YEAR_KEYS), "left_semi")
        .join(stored_days, list(DAY_KEYS), "left")
        .select(
            *DAY_KEYS,
            "snapshot_names",
            coalesce("row_count", lit(0)).alias("stored_rows"),
        )
    )

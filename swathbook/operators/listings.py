"""Listings of the public bucket: ``object_key``, ``size_bytes``, ``etag`` and ``last_modified``.

A listing has one row per dataset and month, so per-dataset window partitions are bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    when,
)

from swathbook.functions import names
from swathbook.functions.text import format_size
from swathbook.functions.times import format_iso_timestamp, month_number
from swathbook.operators.ordering import with_row_number
from swathbook.schemas import FILE_KEYS

BASE_URL = "https://data.example"
TSV_HEADER = "url\tsize\tetag\tlast_modified"


def get_data_files(listing: DataFrame) -> DataFrame:
    """Return the monthly files in a listing, with ``dataset``, ``file_month`` and the unquoted ETag."""
    columns = {
        **names.parse_data_file_key("object_key"),
        "etag": btrim("etag", lit('"')),
    }
    return listing.withColumns(columns).where(isnotnull("dataset"))


def build_url(base_url: str, *key_parts: Column | str) -> Column:
    """Build an object's URL from the base URL and the parts of its key."""
    return concat(lit(base_url.rstrip("/") + "/"), *key_parts)


def build_dataset_table(files: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return one row per dataset, with its month range, total size and folder URL."""
    totals = files.groupBy("dataset").agg(
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
        count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return totals.select(
        "dataset",
        names.view_name("dataset").alias("name"),
        names.dataset_mission("dataset").alias("mission"),
        names.dataset_bucket("dataset").alias("bucket_name"),
        "first_month",
        "last_month",
        "files",
        "total_bytes",
        build_url(base_url, "dataset", lit(".parquet/")).alias("folder_url"),
        format_size(col("total_bytes")).alias("size_text"),
    )


def build_file_table(files: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Build the manifest for download tools: one row per file, with its ``position`` and its TSV line."""
    modified = regexp_replace(
        format_iso_timestamp("last_modified"), r"(?:\.000000)?Z\z", "+00:00"
    )
    return (
        with_row_number(files, [], [*FILE_KEYS, "object_key"], col("dataset"))
        .select(
            build_url(base_url, "object_key").alias("url"),
            names.view_name("dataset").alias("view_name"),
            "file_month",
            "size_bytes",
            coalesce("etag", lit("")).alias("etag"),
            "last_modified",
            "position",
        )
        .withColumn(
            "tsv_line",
            concat_ws("\t", "url", col("size_bytes").cast("string"), "etag", modified),
        )
    )


def build_month_navigation(files: DataFrame) -> DataFrame:
    """Return each file's previous, next and newest month for a viewer, clamped to the dataset's month range."""
    dataset_window = Window.partitionBy("dataset")
    month_window = dataset_window.orderBy("file_month")
    navigation = files.select(
        *FILE_KEYS,
        coalesce(lag("file_month").over(month_window), "file_month").alias(
            "previous_month"
        ),
        coalesce(lead("file_month").over(month_window), "file_month").alias(
            "next_month"
        ),
        F.max("file_month").over(dataset_window).alias("newest_month"),
    )
    month_gap = month_number("file_month") - month_number("previous_month")
    return navigation.withColumn("months_skipped", greatest(month_gap - 1, lit(0)))


def aggregate_by_month(files: DataFrame) -> DataFrame:
    """Return one row per dataset and month, with a combined ETag that changes when any of its files changes."""
    combined_etag = nullif(array_join(sort_array(collect_list("etag")), "+"), lit(""))
    etag = when(count("*") == 1, F.max("etag")).otherwise(combined_etag)
    return files.groupBy(*FILE_KEYS).agg(
        etag.alias("etag"), F.sum("size_bytes").alias("size_bytes")
    )


def compare_files(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Compare two listings by ETag only, setting each file's ``status`` to added, removed, changed or unchanged."""
    old = old_files.select(
        *FILE_KEYS, col("etag").alias("old_etag"), lit(True).alias("in_old")
    )
    new = new_files.select(
        *FILE_KEYS,
        col("etag").alias("new_etag"),
        lit(True).alias("in_new"),
        "size_bytes",
    )
    status = (
        when(isnull("in_old"), "added")
        .when(isnull("in_new"), "removed")
        .when(equal_null("old_etag", "new_etag"), "unchanged")
        .otherwise("changed")
    )
    return old.join(new, list(FILE_KEYS), "full").select(
        names.data_file_key(*FILE_KEYS).alias("object_key"),
        *FILE_KEYS,
        status.alias("status"),
        "old_etag",
        "new_etag",
        coalesce("size_bytes", lit(0)).alias("fetch_bytes"),
    )

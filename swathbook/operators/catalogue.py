"""Select the current catalogue files, then filter and deduplicate their lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    sort_array,
    when,
)

from swathbook.functions import names
from swathbook.functions.times import month_of_day
from swathbook.operators.ordering import first_per_group, with_row_number
from swathbook.operators.staging import materialize_summary, filter_by_keys
from swathbook.schemas import DAY_KEYS
from swathbook.sources.rules import Platforms

DAY_ORDER = ("sensing_day", "platform")


def parse_file_keys(keys: DataFrame, platforms: Platforms) -> DataFrame:
    """Parse each distinct ``file_key`` into its metadata, including day, generation, day tag and artifact path."""
    is_valid = isnotnull("platform")
    return _parse_distinct_keys(keys, platforms).select(
        "file_key",
        names.stem("file_key").alias("stem"),
        is_valid.alias("valid"),
        *DAY_KEYS,
        "generation",
        names.day_tag(*DAY_KEYS).alias("day_tag"),
        names.day_dir(*DAY_KEYS).alias("day_dir"),
        when(is_valid, names.artifact_path("file_key")).alias("artifact_path"),
        platforms.mission().alias("mission"),
        when(is_valid, platforms.is_before_launch()).alias("before_launch"),
    )


def _parse_distinct_keys(df: DataFrame, platforms: Platforms) -> DataFrame:
    no_id_column = (
        bool_or("no_id_column") if "no_id_column" in df.columns else lit(False)
    )
    files = df.groupBy("file_key").agg(
        count("*").alias("file_rows"), no_id_column.alias("no_id_column")
    )
    return files.withColumns(names.parse_catalogue_key("file_key", platforms.label))


def classify_files(df: DataFrame, platforms: Platforms) -> DataFrame:
    """Return one row per ``file_key`` with its day, ``generation``, row count and ``skip_reason``.

    The reason is null for a *current file*: the highest generation for a known platform and a day not before launch.
    ``no_id_column`` flags files with lines that were read under a header without an Id column.
    """
    day_window = Window.partitionBy(coalesce(names.day_tag(*DAY_KEYS), "file_key"))
    rank = row_number().over(day_window.orderBy(desc("generation"), desc("file_key")))
    skip_reason = (
        when(isnull("platform"), "bad_name")
        .when(~platforms.is_known(), "unknown_platform")
        .when(platforms.is_before_launch(), "before_launch")
        .when(rank > 1, "superseded")
    )
    return _parse_distinct_keys(df, platforms).withColumn("skip_reason", skip_reason)


def get_current_files(df: DataFrame, platforms: Platforms) -> DataFrame:
    """Return the current file for each platform and day; see :func:`classify_files`."""
    return (
        classify_files(df, platforms).where(isnull("skip_reason")).drop("skip_reason")
    )


def drop_missing_ids(lines: DataFrame) -> DataFrame:
    """Drop lines whose id is null or empty."""
    return lines.where(col("id") != "")


def get_listed_rows(
    lines: DataFrame, files: DataFrame, platforms: Platforms
) -> DataFrame:
    """Return the products listed in the pinned ``files``, with their file's day and generation.

    Lines are deduplicated by file and id, keeping the first, before excluded names are dropped.
    """
    file_days = files.select("file_key", *DAY_KEYS, "generation")
    selected_lines = drop_missing_ids(filter_by_keys(lines, files, ["file_key"])).join(
        file_days, "file_key"
    )
    return (
        first_per_group(selected_lines, ["file_key", "id"], ["line_id"])
        .where(~platforms.is_excluded())
        .drop("line_id")
    )


def get_current_listing(lines: DataFrame, platforms: Platforms) -> DataFrame:
    """Return the listed rows of all current files."""
    return get_listed_rows(
        lines, materialize_summary(get_current_files(lines, platforms)), platforms
    )


def with_day_position(days: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` ordered by day, then platform: the order in which an archive is populated."""
    return with_row_number(days, [], DAY_ORDER, month_of_day("sensing_day"))


def build_drop_report(lines: DataFrame, platforms: Platforms) -> DataFrame:
    """Account for every line: per platform, count how many are listed and how many each rule drops.

    Lines are counted per file and id rather than ranked, so a heavily skewed id is aggregated before the shuffle.
    """
    files = materialize_summary(
        classify_files(lines, platforms).select("file_key", "platform", "skip_reason")
    )
    early_outcome = coalesce(
        "skip_reason", when(coalesce("id", lit("")) == "", "no_id")
    )
    groups = (
        lines.join(files, "file_key")
        .withColumn("early_outcome", early_outcome)
        .groupBy(
            "file_key",
            "platform",
            "early_outcome",
            when(isnull("early_outcome"), col("id")).alias("id"),
        )
        .agg(
            count("*").alias("lines"),
            min_by(platforms.is_excluded(), "line_id").alias("excluded"),
        )
    )
    first_outcome = when(col("excluded"), "excluded").otherwise("listed")
    dedup_outcomes = create_map(
        first_outcome, lit(1), lit("repeated_id"), col("lines") - 1
    )
    outcomes = when(isnull("early_outcome"), dedup_outcomes).otherwise(
        create_map("early_outcome", "lines")
    )
    return (
        groups.select(
            "file_key", "platform", explode(outcomes).alias("outcome", "lines")
        )
        .where("lines > 0")
        .groupBy("platform", "outcome")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("file_key").alias("files"),
        )
    )


def find_misfiled_products(lines: DataFrame, platforms: Platforms) -> DataFrame:
    """Find product names that the latest generations list under multiple platform-days, ignoring the drop rules."""
    files = _parse_distinct_keys(lines, platforms).where(isnotnull("platform"))
    latest_generation = F.max("generation").over(Window.partitionBy(*DAY_KEYS))
    latest_files = files.withColumn("newest", latest_generation).where(
        "generation = newest"
    )
    product_days = (
        drop_missing_ids(lines)
        .where(isnotnull("name"))
        .join(
            materialize_summary(latest_files.select("file_key", *DAY_KEYS)), "file_key"
        )
        .select("name", *DAY_KEYS)
        .distinct()
    )
    return (
        product_days.groupBy("name")
        .agg(
            count("*").alias("places"),
            sort_array(collect_set("platform")).alias("platforms"),
            F.min("sensing_day").alias("first_day"),
            F.max("sensing_day").alias("last_day"),
            count_if(platforms.is_before_launch()).alias("before_launch_places"),
            bool_or(platforms.is_excluded()).alias("excluded"),
        )
        .where("places > 1")
    )

"""Compare each acquisition's products across processing baselines and levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    size,
    sort_array,
    struct,
)

from swathbook.analytics.datasets import OPTICAL_LEVEL_1, OPTICAL_LEVEL_2

_REQUIRED_COLUMNS = ["platform", "product_type", "datetime"]
ACQUISITION_KEY = [*_REQUIRED_COLUMNS, "grid_code"]


def find_baseline_changes(items: DataFrame) -> DataFrame:
    """Return the acquisitions published with more than one processing version."""
    versions = sort_array(collect_set("processing_version"))
    return (
        items.dropna(subset=[*_REQUIRED_COLUMNS, "processing_version"])
        .groupBy(*ACQUISITION_KEY)
        .agg(
            versions.alias("versions"),
            array_min(versions).alias("oldest_version"),
            array_max(versions).alias("newest_version"),
            count_distinct("id").alias("products"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
        .where(size("versions") > 1)
    )


def get_latest_baseline_items(items: DataFrame) -> DataFrame:
    """Return each acquisition's latest product by version, then publication time, with a ``superseded`` count."""
    acquisitions = (
        items.dropna(subset=_REQUIRED_COLUMNS)
        .groupBy(*ACQUISITION_KEY)
        .agg(
            F.max(struct("processing_version", "published", "id")).alias("best"),
            count_distinct("id").alias("products"),
        )
    )
    superseded_count = col("products") - isnotnull("best.id").cast("int")
    return acquisitions.select(
        *ACQUISITION_KEY,
        "best.id",
        "best.processing_version",
        "best.published",
        superseded_count.alias("superseded")
    )


def find_missing_level2_scenes(items: DataFrame) -> DataFrame:
    """Return the optical acquisitions with a level-1 product but no level-2 product in any month or version."""
    scene_key = ["platform", "grid_code", "datetime"]
    return (
        items.where(col("dataset").isin(OPTICAL_LEVEL_1, OPTICAL_LEVEL_2))
        .dropna(subset=scene_key)
        .groupBy(*scene_key)
        .agg(
            count_distinct("id").alias("level1_products"),
            F.max("id").alias("level1_id"),
            F.min("eo_cloud_cover").alias("least_cloud_cover"),
            bool_and(col("dataset") == OPTICAL_LEVEL_1).alias("only_level1"),
        )
        .where("only_level1")
        .drop("only_level1")
    )

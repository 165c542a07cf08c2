"""Dataset names and scene filters shared by the analytics modules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from swathbook.functions import boxes

RADAR_GROUND_RANGE = "sentinel-1-grd"
RADAR_AUXILIARY = "sentinel-1-aux"
RADAR_SINGLE_LOOK = "sentinel-1-slc"
OPTICAL_LEVEL_1 = "sentinel-2-l1c"
OPTICAL_LEVEL_2 = "sentinel-2-l2a"

CLEAR_THRESHOLD_PERCENT = 10


def filter_scenes(items: DataFrame, dataset: str, *required_columns: str) -> DataFrame:
    """Return the rows of ``dataset`` with no nulls in ``required_columns``. A required ``bbox`` must also be valid."""
    scenes = items.where(col("dataset") == dataset)
    for name in required_columns:
        scenes = scenes.where(
            boxes.is_box(col(name)) if name == "bbox" else isnotnull(name)
        )
    return scenes


def is_clear() -> Column:
    """Return whether a scene counts as cloud-free, or null if its cloud cover is unknown."""
    return col("eo_cloud_cover") < CLEAR_THRESHOLD_PERCENT

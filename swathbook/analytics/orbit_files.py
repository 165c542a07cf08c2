"""Match radar scenes to the orbit files needed to process them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from swathbook.analytics.datasets import (
    RADAR_AUXILIARY,
    RADAR_GROUND_RANGE,
    RADAR_SINGLE_LOOK,
)
from swathbook.operators.joins import PERIOD, SpatioTemporalGrid, balanced_join
from swathbook.operators.staging import stage

# Orbit file product types, ordered from least to most precise.
ORBIT_TYPES = ("AUX_PREORB", "AUX_RESORB", "AUX_MOEORB", "AUX_POEORB")

_INTERVAL_COLUMNS = ["platform", "id", "datetime", "end_datetime"]


def match_orbit_files(items: DataFrame) -> DataFrame:
    """Return the best orbit file and the number of ``candidates`` for each radar id.

    Candidates are orbit files from the same satellite that span the scene's time range. They are ranked by highest
    precision, then latest publication time, then highest id. Unmatched scenes are kept.
    """
    valid_items = items.dropna(subset=_INTERVAL_COLUMNS)
    scenes = valid_items.where(
        col("dataset").isin(RADAR_SINGLE_LOOK, RADAR_GROUND_RANGE)
    ).select(*_INTERVAL_COLUMNS)
    scenes = stage(
        scenes.distinct().toDF("platform", "scene_id", "scene_start", "scene_end")
    )
    precision = array_position(lit(list(ORBIT_TYPES)), col("product_type"))
    sort_key = struct(
        precision.alias("precision"), "published", "id", "product_type"
    ).alias("merit")
    orbits = valid_items.where((col("dataset") == RADAR_AUXILIARY) & (precision > 0))
    orbits = stage(orbits.select(*_INTERVAL_COLUMNS, sort_key).distinct())

    join_sides = _explode_by_day(scenes, "scene_start", "scene_end"), _explode_by_day(
        orbits, "datetime", "end_datetime"
    )
    return (
        balanced_join(*join_sides, ["platform", PERIOD])
        .where("datetime <= scene_start AND end_datetime >= scene_end")
        .select("scene_id", "id", "merit")
        .unionByName(scenes.select("scene_id"), allowMissingColumns=True)
        .groupBy("scene_id")
        .agg(F.max("merit").alias("best"), count_distinct("id").alias("candidates"))
        .selectExpr(
            "scene_id",
            "best.id AS orbit_id",
            "best.product_type AS orbit_type",
            "candidates",
        )
    )


def _explode_by_day(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    """Explode each row into one row per day its interval overlaps, even if start and end are reversed."""
    time_bounds = {
        "time_from": least(start_column, end_column),
        "time_to": greatest(start_column, end_column),
    }
    return (
        SpatioTemporalGrid()
        .with_periods(df.withColumns(time_bounds))
        .drop(*time_bounds)
    )

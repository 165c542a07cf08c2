"""Spatiotemporal joins between radar and optical scenes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from swathbook.analytics.datasets import (
    OPTICAL_LEVEL_2,
    RADAR_GROUND_RANGE,
    filter_scenes,
)
from swathbook.functions import shapes
from swathbook.functions.times import (
    DAY,
    HOUR,
    elapsed,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from swathbook.operators.joins import SpatioTemporalGrid
from swathbook.operators.staging import stage

CLOUDY_THRESHOLD_PERCENT = 80
NEAREST_SCENE_TOLERANCE = timedelta(hours=72)

_SCENE_COLUMNS = ("id", "datetime", "bbox")
_TIME_BUCKET_SIZE = timedelta(hours=12)


def _stage_distinct_scenes(
    items: DataFrame, dataset: str, *extra_columns: str
) -> DataFrame:
    return stage(
        filter_scenes(items, dataset, *_SCENE_COLUMNS, *extra_columns)
        .select(*_SCENE_COLUMNS, *extra_columns)
        .distinct()
    )


def build_radar_windows(radar: DataFrame, tolerance: timedelta) -> DataFrame:
    """Build a join window of +/- ``tolerance`` around each radar scene, with ``radar_id`` and ``radar_datetime``."""
    time_bounds = {
        "time_from": shift_timestamp("datetime", -tolerance),
        "time_to": shift_timestamp("datetime", tolerance),
    }
    renames = {"id": "radar_id", "datetime": "radar_datetime", "bbox": "area"}
    return radar.withColumns(time_bounds).withColumnsRenamed(renames)


def _min_time_gap_per_pair(pairs: DataFrame) -> DataFrame:
    hours_apart = F.min(F.abs(elapsed("radar_datetime", "datetime", HOUR)))
    return pairs.groupBy("radar_id", col("id").alias("optical_id")).agg(
        hours_apart.alias("hours_apart")
    )


def coincident_pairs(items: DataFrame, tolerance: timedelta = DAY) -> DataFrame:
    """Return radar and optical id pairs with overlapping bounding boxes and timestamps at most ``tolerance`` apart."""
    radar = build_radar_windows(
        _stage_distinct_scenes(items, RADAR_GROUND_RANGE), tolerance
    )
    return _min_time_gap_per_pair(
        SpatioTemporalGrid(period=tolerance).window_join(
            _stage_distinct_scenes(items, OPTICAL_LEVEL_2), radar
        )
    )


def coincident_footprints(items: DataFrame, tolerance: timedelta = DAY) -> DataFrame:
    """Return the coincident pairs whose footprint geometries intersect.

    Scenes are first matched by bounding box; geometries are joined back only for the resulting candidate pairs.
    """
    radar, optical = (
        _stage_distinct_scenes(items, dataset, "geometry").withColumn(
            "shape", xxhash64("geometry", "bbox")
        )
        for dataset in (RADAR_GROUND_RANGE, OPTICAL_LEVEL_2)
    )
    radar = build_radar_windows(radar, tolerance).withColumnsRenamed(
        {"geometry": "radar_geometry", "shape": "radar_shape"}
    )
    radar_key = ["radar_id", "radar_datetime", "radar_shape"]
    optical_key = ["id", "datetime", "shape"]
    pairs = (
        SpatioTemporalGrid(period=tolerance)
        .window_join(optical.drop("geometry"), radar.drop("radar_geometry"))
        .join(optical.select(*optical_key, "geometry"), optical_key)
        .join(radar.select(*radar_key, "radar_geometry"), radar_key)
    )
    return _min_time_gap_per_pair(
        pairs.where(shapes.intersect("radar_geometry", "geometry"))
    )


def nearest_radar_scene(
    items: DataFrame, tolerance: timedelta = NEAREST_SCENE_TOLERANCE
) -> DataFrame:
    """Find the overlapping radar scene nearest in time to each cloudy optical id, preferring the earlier on ties.

    This is an as-of join. Radar scenes are joined to each distinct optical bounding box and 12-hour bucket rather than
    to every optical scene, so a tile with n optical and m radar scenes costs O(n + m) rows instead of O(n * m).
    """
    cloudy_scenes = _stage_distinct_scenes(
        items.where(col("eo_cloud_cover") >= CLOUDY_THRESHOLD_PERCENT), OPTICAL_LEVEL_2
    )
    optical = cloudy_scenes.withColumn(
        "slot",
        timestamp_micros(
            time_bucket("datetime", _TIME_BUCKET_SIZE) * to_micros(_TIME_BUCKET_SIZE)
        ),
    )
    timeline = optical.unionByName(
        _get_radar_candidates_by_bucket(items, optical, tolerance),
        allowMissingColumns=True,
    )

    # On equal timestamps, radar rows sort first in both directions because their optical id is null.
    bucket_window = Window.partitionBy("bbox", "slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = {
        "before": last("radar", ignorenulls=True).over(
            bucket_window.orderBy("datetime", "id")
        ),
        "after": last("radar", ignorenulls=True).over(
            bucket_window.orderBy(desc("datetime"), "id")
        ),
    }
    offset = micros_between("datetime", "radar.datetime")
    candidate = struct(F.abs(offset), offset.alias("offset"), "radar.id")
    nearest = F.min(when(F.abs(offset) <= to_micros(tolerance), candidate))
    return (
        timeline.withColumns(neighbours)
        .where(isnotnull("id"))
        .withColumn("radar", explode(array(*neighbours)))
        .groupBy(col("id").alias("optical_id"))
        .agg(
            nearest["id"].alias("radar_id"),
            (nearest["offset"] / to_micros(HOUR)).alias("offset_hours"),
        )
    )


def _get_radar_candidates_by_bucket(
    items: DataFrame, optical: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return radar candidates per optical bounding box and time bucket: all inside it and the nearest on each side."""
    windows = optical.select(
        col("bbox").alias("area"),
        "slot",
        shift_timestamp("slot", -tolerance).alias("time_from"),
        shift_timestamp("slot", _TIME_BUCKET_SIZE + tolerance).alias("time_to"),
    ).distinct()
    bucket_offset = micros_between("slot", "datetime")
    clamped_offset = least(
        greatest(bucket_offset, lit(-1)), lit(to_micros(_TIME_BUCKET_SIZE))
    )
    return (
        SpatioTemporalGrid(period=tolerance)
        .window_join(_stage_distinct_scenes(items, RADAR_GROUND_RANGE), windows)
        .groupBy("area", "slot", clamped_offset)
        .agg(
            F.min(
                struct(F.abs(bucket_offset).alias("distance"), "id", "datetime")
            ).alias("radar")
        )
        .select(col("area").alias("bbox"), "slot", "radar.datetime", "radar")
    )

"""Find interferometric stacks, pairs and networks of overlapping radar scenes with the same relative orbit and mode."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from swathbook.analytics.datasets import RADAR_SINGLE_LOOK, filter_scenes
from swathbook.functions import boxes
from swathbook.functions.times import DAY, MONTH, elapsed, shift_timestamp, time_bucket
from swathbook.operators.components import spanning_forest, with_components
from swathbook.operators.joins import SpatioTemporalGrid
from swathbook.operators.ordering import with_running_aggregates
from swathbook.operators.staging import stage

MIN_BASELINE = timedelta(days=1)
MAX_BASELINE = timedelta(days=25)
MIN_OVERLAP_FRACTION = 0.5

_TRACK_KEY = ("sat_relative_orbit", "sar_instrument_mode")
_SCENE_COLUMNS = (*_TRACK_KEY, "id", "datetime", "bbox")
_HALF_BASELINE_RANGE = (MAX_BASELINE - MIN_BASELINE) / 2


def build_orbit_stacks(items: DataFrame) -> DataFrame:
    """Rank scenes by time per orbit, mode and one-degree cell, adding the temporal baseline to the previous scene."""
    stack_key = [*_TRACK_KEY, "cell_x", "cell_y"]
    x, y = (floor(value).try_cast("int") for value in boxes.centre(col("bbox")))
    acquisitions = (
        filter_scenes(items, RADAR_SINGLE_LOOK, *_SCENE_COLUMNS)
        .withColumns({"cell_x": x, "cell_y": y})
        .groupBy(*stack_key, "datetime")
        .agg(F.min("id").alias("id"))
    )
    ranked = with_running_aggregates(
        acquisitions,
        stack_key,
        ["datetime"],
        time_bucket("datetime", MONTH),
        sums={"position": lit(1)},
        maxima={"previous": struct("datetime", "id")},
        totals={"stack_size": lit(1)},
    )
    return ranked.select(
        *stack_key,
        "position",
        "id",
        "datetime",
        "stack_size",
        col("previous.id").alias("previous_id"),
        elapsed("previous.datetime", "datetime", DAY).alias("baseline_days"),
    )


def _stage_slc_scenes(items: DataFrame) -> DataFrame:
    return stage(
        filter_scenes(items, RADAR_SINGLE_LOOK, *_SCENE_COLUMNS)
        .where(boxes.is_compact_box(col("bbox")))
        .select(*_SCENE_COLUMNS)
        .distinct()
    )


def _smaller_area() -> Column:
    return least(boxes.area(col("bbox")), boxes.area(col("area")))


def _join_secondary_scenes(scenes: DataFrame, reference_scenes: DataFrame) -> DataFrame:
    """Join each reference scene to later, sufficiently overlapping scenes on its track within the baseline range."""
    windows = reference_scenes.select(
        *_TRACK_KEY,
        col("id").alias("first_id"),
        col("datetime").alias("first_datetime"),
        col("bbox").alias("area"),
        shift_timestamp("datetime", MIN_BASELINE).alias("time_from"),
        shift_timestamp("datetime", MAX_BASELINE).alias("time_to"),
    )
    overlap_area = boxes.intersection_area(col("bbox"), col("area"))
    smaller_area = _smaller_area()
    return (
        SpatioTemporalGrid(period=_HALF_BASELINE_RANGE)
        .window_join(scenes, windows, _TRACK_KEY)
        .where(
            (col("id") != col("first_id"))
            & (smaller_area > 0)
            & (overlap_area >= smaller_area * MIN_OVERLAP_FRACTION)
        )
        .withColumn("overlap_share", try_divide(overlap_area, smaller_area))
    )


def interferogram_pairs(items: DataFrame) -> DataFrame:
    """Return all id pairs with a short temporal baseline that overlap by at least half of the smaller bounding box."""
    scenes = _stage_slc_scenes(items)
    return (
        _join_secondary_scenes(scenes, scenes)
        .groupBy("first_id", col("id").alias("second_id"))
        .agg(
            F.min(elapsed("first_datetime", "datetime", DAY)).alias("baseline_days"),
            F.max("overlap_share").alias("overlap_share"),
        )
    )


def build_spanning_edges(scenes: DataFrame) -> DataFrame:
    """Build a reduced edge set with the same connected components as the full set of interferogram pairs.

    Scenes are grouped by track, bounding box and a time bucket of half the baseline range. A scene that pairs with
    any group member also pairs with one of its endpoints (the first or last scene), and such endpoints of two buckets
    pair with each other. Joining scenes only to endpoints therefore preserves connectivity, and a frame acquired
    n times yields about n edges instead of n^2. Scenes with distinct bounding boxes are all endpoints; their pairs
    are generated once each and reduced to spanning trees before any shuffle.
    """
    scene = struct("datetime", "id")
    endpoints = stage(
        scenes.groupBy(
            *_TRACK_KEY, "bbox", time_bucket("datetime", _HALF_BASELINE_RANGE)
        )
        .agg(array_distinct(array(F.min(scene), F.max(scene))).alias("ends"))
        .select(*_TRACK_KEY, "bbox", inline("ends"))
    )
    interior_scenes = stage(scenes.join(endpoints, list(_SCENE_COLUMNS), "left_anti"))
    from_endpoints, to_endpoints = (
        _join_secondary_scenes(*join_sides).select("first_id", "id")
        for join_sides in ((scenes, endpoints), (endpoints, interior_scenes))
    )
    return spanning_forest(from_endpoints.union(to_endpoints).toDF("a", "b"))


def find_interferogram_networks(items: DataFrame) -> DataFrame:
    """Assign each id to its network: a connected component of the pair graph, identified by its lowest id."""
    scenes = _stage_slc_scenes(items)
    nodes = scenes.groupBy(col("id").alias("node")).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last")
    )
    members = stage(with_components(nodes, build_spanning_edges(scenes)))
    networks = members.groupBy("component").agg(
        F.min("node").alias("network_id"),
        count("*").alias("network_size"),
        F.min("first").alias("first_datetime"),
        F.max("last").alias("last_datetime"),
    )
    return (
        members.select(col("node").alias("id"), "component")
        .join(stage(networks), "component")
        .drop("component")
    )

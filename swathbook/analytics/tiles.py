"""Revisit and cloud-free coverage metrics for optical tiles. A *view* is one observation of a tile at a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, desc, lit, struct, when

from swathbook.analytics.datasets import OPTICAL_LEVEL_2, is_clear, filter_scenes
from swathbook.functions import boxes
from swathbook.functions.times import (
    DAY,
    MONTH,
    elapsed,
    to_micros,
    micros_between,
    time_bucket,
    to_utc_ntz,
)
from swathbook.operators.components import with_components
from swathbook.operators.joins import SpatioTemporalGrid
from swathbook.operators.ordering import (
    order_statistics,
    with_running_aggregates,
    top_n_per_group,
)
from swathbook.operators.staging import stage

SCENES_PER_COMPOSITE = 3


def count_clear_scenes_per_tile_year(items: DataFrame) -> DataFrame:
    """Count cloud-free scene rows per tile and year."""
    clear_scenes = filter_scenes(items, OPTICAL_LEVEL_2).where(is_clear())
    year = F.year(to_utc_ntz("datetime")).alias("sensing_year")
    return clear_scenes.groupBy("grid_code", year).agg(F.count("*").alias("scenes"))


def _get_tile_views(items: DataFrame) -> DataFrame:
    scenes = filter_scenes(items, OPTICAL_LEVEL_2, "grid_code", "datetime")
    return scenes.groupBy("grid_code", "datetime").agg(
        bool_or(is_clear()).alias("clear")
    )


def _number_clear_views(views: DataFrame) -> DataFrame:
    return with_running_aggregates(
        views.where("clear").drop("clear"),
        ["grid_code"],
        ["datetime"],
        time_bucket("datetime", MONTH),
        sums={"view_no": lit(1)},
        maxima={"previous_datetime": col("datetime")},
    )


def compute_revisit_intervals(items: DataFrame) -> DataFrame:
    """Number each tile's cloud-free views chronologically and compute the days since the previous one."""
    numbered_views = _number_clear_views(_get_tile_views(items.where(is_clear())))
    return numbered_views.withColumn(
        "interval_days", elapsed("previous_datetime", "datetime", DAY)
    )


def summarise_tile_revisits(items: DataFrame) -> DataFrame:
    """Return each tile's total and clear view counts, and the exact median and maximum interval between clear views."""
    views = stage(_get_tile_views(items))
    clear_time = when(col("clear"), col("datetime"))
    tile_stats = views.groupBy("grid_code").agg(
        F.count("*").alias("views"),
        F.count(clear_time).alias("clear_views"),
        F.min(clear_time).alias("first_clear"),
        F.max(clear_time).alias("last_clear"),
    )
    interval_micros = micros_between("previous_datetime", "datetime").alias("wait")
    intervals = stage(_number_clear_views(views).select("grid_code", interval_micros))
    ranks = {
        "lower": lambda n: n / 2,
        "upper": lambda n: (n + 1) / 2,
        "longest": lambda n: n,
    }
    interval_stats = order_statistics(intervals, ["grid_code"], "wait", ranks).select(
        "grid_code",
        ((col("lower") + col("upper")) / (2 * to_micros(DAY))).alias(
            "median_wait_days"
        ),
        (col("longest") / to_micros(DAY)).alias("longest_wait_days"),
    )
    return tile_stats.join(interval_stats, "grid_code", "left")


def get_least_cloudy_scenes(
    items: DataFrame, count: int = SCENES_PER_COMPOSITE
) -> DataFrame:
    """Return the ``count`` least cloudy views per tile and month.

    Duplicate and reprocessed scenes of a view are deduplicated first, keeping the one with the lowest cloud cover.
    """
    group_keys = ["grid_code", "file_month"]
    views = (
        filter_scenes(
            items, OPTICAL_LEVEL_2, "id", "grid_code", "datetime", "eo_cloud_cover"
        )
        .groupBy(*group_keys, "datetime")
        .agg(F.min(struct("eo_cloud_cover", "id")).alias("best"))
        .select(*group_keys, "datetime", "best.*")
    )
    top_views = top_n_per_group(
        views, group_keys, ["eo_cloud_cover", desc("datetime")], count
    )
    return top_views.select(*group_keys, "position", "id", "datetime", "eo_cloud_cover")


def find_clear_mosaic_regions(items: DataFrame) -> DataFrame:
    """Group each month's tiles with a cloud-free scene into regions (connected components of overlapping tiles)."""
    tiles = stage(
        filter_scenes(items, OPTICAL_LEVEL_2, "grid_code")
        .where(is_clear() & boxes.is_compact_box(col("bbox")))
        .groupBy("file_month", "grid_code")
        .agg(boxes.extent(col("bbox")).alias("extent"))
        .withColumn("node", concat_ws("/", "file_month", "grid_code"))
    )
    a, b = (
        tiles.select("file_month", "node", "extent").toDF(
            "file_month", side, f"{side}_extent"
        )
        for side in "ab"
    )
    are_neighbours = (col("a") < col("b")) & boxes.overlaps(
        col("a_extent"), col("b_extent")
    )
    edges = (
        SpatioTemporalGrid()
        .box_join(a, "a_extent", b, "b_extent", ["file_month"])
        .where(are_neighbours)
    )

    tile_components = stage(
        with_components(tiles, edges).select("file_month", "grid_code", "component")
    )
    regions = tile_components.groupBy("component").agg(
        F.min("grid_code").alias("region_id"), F.count("*").alias("region_tiles")
    )
    return tile_components.join(stage(regions), "component").drop("component")

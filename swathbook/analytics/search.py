"""Batch catalogue searches by area and time, by point, and by id."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from swathbook.functions import boxes, shapes
from swathbook.functions.names import extract_month_from_id
from swathbook.operators.columns import evaluate_once
from swathbook.operators.joins import SpatioTemporalGrid
from swathbook.operators.ordering import top_n_per_group
from swathbook.operators.staging import materialize_summary, filter_by_keys, stage
from swathbook.schemas import FILE_KEYS

# Searches are sparse, so large cells add few false positives and greatly reduce row replication for long swaths.
SEARCH_GRID = SpatioTemporalGrid(cell_degrees=10, period=timedelta(days=14))
MIN_COVERED_FRACTION = 1e-6
MAX_FEATURES_SHOWN = 8


def build_search_windows(searches: DataFrame) -> DataFrame:
    """Convert area searches to windows for :meth:`~swathbook.operators.joins.SpatioTemporalGrid.window_join`."""
    return searches.select(
        "search_id",
        "dataset",
        "time_from",
        "time_to",
        "max_cloud",
        struct(*boxes.EDGES).alias("area"),
    )


def matches_search_filters() -> Column:
    """Return the post-join predicate for a search's exclusive end time and optional cloud cover limit."""
    return expr(
        "datetime < time_to AND (max_cloud IS NULL OR eo_cloud_cover < max_cloud)"
    )


def join_area_searches(
    items: DataFrame, searches: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per area search and matching item row, including any ``extra_columns`` of the item."""
    scenes = items.select(
        "dataset", "id", "datetime", "bbox", "eo_cloud_cover", *extra_columns
    )
    pairs = SEARCH_GRID.corner_join(
        scenes.where(_build_pushdown_filter(searches)),
        build_search_windows(searches),
        ["dataset"],
    )
    return pairs.where(matches_search_filters())


def _build_pushdown_filter(searches: DataFrame) -> Column:
    """Build a pushdown predicate from the overall dataset, time and spatial bounds of the searches."""
    search_bounds = searches.selectExpr(
        "min(dataset)",
        "max(dataset)",
        "unix_micros(min(time_from))",
        "unix_micros(max(time_to))",
        *(f"{edge[1:]}({edge})" for edge in boxes.EDGES),
    )
    min_dataset, max_dataset, min_time, max_time, *envelope = map(
        lit, search_bounds.first()
    )
    in_time_range = col("datetime").between(
        timestamp_micros(min_time), timestamp_micros(max_time)
    )
    overlaps_envelope = boxes.overlaps(col("bbox"), boxes.make_box(*envelope))
    return (
        col("dataset").between(min_dataset, max_dataset)
        & in_time_range
        & overlaps_envelope
    )


def area_time_search(items: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the items matching each search's dataset, time range and cloud limit whose bbox overlaps its area."""
    matches = join_area_searches(
        items, searches, "grid_code", "sat_orbit_state", "assets.product.href"
    )
    return matches.select(
        "search_id",
        "id",
        "datetime",
        "grid_code",
        "sat_orbit_state",
        "eo_cloud_cover",
        "href",
    )


def search_by_footprint(items: DataFrame, searches: DataFrame) -> DataFrame:
    """Return area search matches with ``covered_share``, the fraction of the area covered by the item's geometry."""
    area = col("area")
    matches = join_area_searches(
        items.where(isnotnull("geometry")),
        searches.where("xmin < xmax AND ymin < ymax"),
        "geometry",
    )
    covered_fraction = evaluate_once(
        try_divide(shapes.area_within("geometry", area), boxes.area(area))
    ).alias("covered_share")
    return matches.select("search_id", "id", "datetime", covered_fraction).where(
        col("covered_share") >= MIN_COVERED_FRACTION
    )


def find_features_at_point(
    items: DataFrame, point_searches: DataFrame, limit: int = MAX_FEATURES_SHOWN
) -> DataFrame:
    """Return the earliest ``limit`` items at each ``lon``/``lat`` point in a monthly file; ``more`` counts the rest.

    Items with the same footprint, such as all views of a tile, share one point-in-polygon test, and only the earliest
    ``limit`` of them are kept as candidates.
    """
    searched_files = materialize_summary(point_searches.select(*FILE_KEYS).distinct())
    footprints = stage(
        _group_by_footprint(filter_by_keys(items, searched_files, FILE_KEYS), limit)
    )
    bounds = struct(*boxes.EDGES)

    x, y = col("lon"), col("lat")
    points = point_searches.select(
        "search_id", *FILE_KEYS, x, y, boxes.make_box(x, y, x, y).alias("point")
    )
    matches = stage(
        SEARCH_GRID.box_join(
            footprints.withColumn("bounds", bounds),
            "bounds",
            points,
            "point",
            FILE_KEYS,
        )
        .where(boxes.covers_point(bounds, x, y))
        .where(shapes.contains_point("geometry", x, y))
        .select("search_id", "count", "earliest")
    )

    remaining_counts = matches.groupBy("search_id").agg(
        greatest(F.sum("count") - limit, lit(0)).alias("more")
    )
    earliest_items = top_n_per_group(
        matches.select("search_id", inline("earliest")),
        ["search_id"],
        _earliest_first(),
        limit,
    )
    return earliest_items.join(remaining_counts, "search_id").select(
        "search_id", "position", "id", "datetime", "more"
    )


def _earliest_first() -> list[Column]:
    return [asc_nulls_last("datetime"), asc_nulls_last("id")]


def _group_by_footprint(items: DataFrame, limit: int) -> DataFrame:
    """Group items by file and geometry, returning each group's bounds, ``count`` and ``earliest`` items."""
    footprint_key = [*FILE_KEYS, "geometry"]
    features = items.where(isnotnull("geometry"))
    earliest_items = (
        top_n_per_group(features, footprint_key, _earliest_first(), limit)
        .groupBy(*footprint_key)
        .agg(collect_list(struct("id", "datetime")).alias("earliest"))
    )
    footprints = (
        features.groupBy(*footprint_key).count().join(earliest_items, footprint_key)
    )
    # The stored bounding box may be missing, so compute the bounds from the geometry.
    with_bounds = footprints.withColumn("size", shapes.measure("geometry"))
    return with_bounds.select(*footprint_key, "count", "earliest", "size.*")


def look_up_item_ids(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up each ``item_id`` in the month parsed from the id, and separately count matches in other months."""
    requested_ids = lookups.select(
        "search_id",
        "dataset",
        col("item_id").alias("id"),
        extract_month_from_id("item_id").alias("id_month"),
    )
    matches = (
        items.join(requested_ids, ["dataset", "id"], "left_semi")
        .groupBy(*FILE_KEYS, "id")
        .agg(
            count("*").alias("rows"),
            F.min("datetime").alias("datetime"),
            F.min("assets.product.href").alias("href"),
        )
    )
    in_month = equal_null("file_month", "id_month")
    return (
        requested_ids.join(matches, ["dataset", "id"], "left")
        .groupBy("search_id", "id_month")
        .agg(
            coalesce(F.sum(when(in_month, col("rows"))), lit(0)).alias("matches"),
            coalesce(F.sum(when(~in_month, col("rows"))), lit(0)).alias(
                "matches_elsewhere"
            ),
            F.min(when(in_month, col("datetime"))).alias("datetime"),
            F.min(when(in_month, col("href"))).alias("href"),
        )
    )

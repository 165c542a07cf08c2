"""Bounding boxes: ``struct<xmin, ymin, xmax, ymax>`` in planar degrees, without antimeridian wrapping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, least, lit, struct, when

EDGES = ("xmin", "ymin", "xmax", "ymax")
BOX_TYPE = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"


def make_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Build a bounding box struct from its four edges."""
    return struct(
        *(edge.alias(name) for name, edge in zip(EDGES, (xmin, ymin, xmax, ymax)))
    )


def is_box(bbox: Column) -> Column:
    """Check whether all four edges are non-null. A box with a null edge is treated as missing."""
    has_xmin, has_ymin, has_xmax, has_ymax = (isnotnull(bbox[edge]) for edge in EDGES)
    return has_xmin & has_ymin & has_xmax & has_ymax


def width(bbox: Column) -> Column:
    """Return the extent from west to east."""
    return bbox["xmax"] - bbox["xmin"]


def height(bbox: Column) -> Column:
    """Return the extent from south to north."""
    return bbox["ymax"] - bbox["ymin"]


def area(bbox: Column) -> Column:
    """Return the area in square degrees."""
    return width(bbox) * height(bbox)


def centre(bbox: Column) -> tuple[Column, Column]:
    """Return the longitude and latitude of the box's centre."""
    return (bbox["xmin"] + bbox["xmax"]) / 2, (bbox["ymin"] + bbox["ymax"]) / 2


def is_compact_box(bbox: Column) -> Column:
    """Check whether a box has no null edges and is at most 180 degrees wide.

    A footprint that crosses the antimeridian has a box spanning the globe, which does not indicate its location.
    """
    return is_box(bbox) & (width(bbox) <= 180)


def overlaps(a: Column, b: Column) -> Column:
    """Check whether two boxes overlap, excluding boxes that only touch."""
    return (
        (a["xmin"] < b["xmax"])
        & (b["xmin"] < a["xmax"])
        & (a["ymin"] < b["ymax"])
        & (b["ymin"] < a["ymax"])
    )


def covers_point(bbox: Column, x: Column, y: Column) -> Column:
    """Check whether a point lies inside a box or on its boundary."""
    return x.between(bbox["xmin"], bbox["xmax"]) & y.between(bbox["ymin"], bbox["ymax"])


def intersection_area(a: Column, b: Column) -> Column:
    """Return the intersection area of two boxes, assuming they overlap."""
    overlap_width = least(a["xmax"], b["xmax"]) - greatest(a["xmin"], b["xmin"])
    overlap_height = least(a["ymax"], b["ymax"]) - greatest(a["ymin"], b["ymin"])
    return overlap_width * overlap_height


def extent(bbox: Column) -> Column:
    """Aggregate a group's boxes into their envelope. Its edges are null if the group has no valid boxes."""
    valid_bbox = when(is_box(bbox), bbox)
    return make_box(
        F.min(valid_bbox["xmin"]),
        F.min(valid_bbox["ymin"]),
        F.max(valid_bbox["xmax"]),
        F.max(valid_bbox["ymax"]),
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))

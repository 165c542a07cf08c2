"""Estimate the area of the union of the footprints in each monthly file.

Footprints are intersected with a fixed global set of parallel scanlines. The covered length of each scanline is exact,
and the total length times the spacing estimates the area. The scanlines are slanted so that they also cross strips
narrower than the spacing, and intersect the rows and columns of a tile grid at varying offsets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, xxhash64

from swathbook.functions import shapes
from swathbook.operators.staging import repartition_if_small
from swathbook.schemas import FILE_KEYS

WORLD_AREA = 360.0 * 180


def estimate_covered_area(items: DataFrame) -> DataFrame:
    """Return the number of ``footprints`` and the estimated ``covered_area`` in square degrees per dataset and month.

    Each task merges its intervals before the shuffle, so frequently revisited locations add little cost.
    """
    footprints = items.select(
        *FILE_KEYS, xxhash64(*FILE_KEYS).alias("layer"), "geometry"
    )
    intervals = repartition_if_small(
        footprints.select("layer", "geometry").dropna()
    ).mapInArrow(shapes.stretches, shapes.INTERVAL_SCHEMA)

    scanline_window = (
        Window.partitionBy("layer", "line")
        .orderBy("west")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_length = greatest(
        col("east") - greatest("west", F.max("east").over(scanline_window)), lit(0)
    )
    lengths = (
        intervals.withColumn("added", added_length)
        .groupBy("layer")
        .agg(F.sum("added").alias("length"))
    )
    area = least(
        coalesce("length", lit(0)) * shapes.INTERVAL_UNIT * shapes.SCANLINE_SPACING,
        lit(WORLD_AREA),
    )
    footprint_counts = footprints.groupBy(*FILE_KEYS, "layer").agg(
        count("geometry").alias("footprints")
    )
    return footprint_counts.join(lengths, "layer", "left").select(
        *FILE_KEYS, "footprints", F.round(area, 2).alias("covered_area")
    )

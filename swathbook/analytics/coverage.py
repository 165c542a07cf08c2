"""Temporal and spatial coverage of satellite acquisitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from swathbook.functions import boxes
from swathbook.functions.times import (
    DAY,
    HOUR,
    elapsed,
    to_micros,
    micros_between,
    time_bucket,
)
from swathbook.schemas import FILE_KEYS

DENSITY_CELL_DEGREES = 5

# 2^15 registers give a standard error of 0.6 %.
_HLL_LG_CONFIG_K = 15


def find_coverage_gaps(items: DataFrame, gap_threshold: timedelta = DAY) -> DataFrame:
    """Find each satellite's acquisition gaps longer than ``gap_threshold``, ignoring auxiliary files.

    Rows that start in the same time bucket of size ``gap_threshold`` cannot have such a gap between them. Each bucket
    is therefore pre-aggregated to one interval, and the window function runs over buckets instead of individual rows.
    """
    intervals = (
        items.where(~col("dataset").endswith("-aux"))
        .dropna(subset=["platform", "datetime"])
        .groupBy("platform", time_bucket("datetime", gap_threshold))
        .agg(
            F.min("datetime").alias("start"),
            F.max(greatest("datetime", "end_datetime")).alias("end"),
        )
    )
    preceding_window = (
        Window.partitionBy("platform")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.select(
            "platform",
            F.max("end").over(preceding_window).alias("gap_start"),
            col("start").alias("gap_end"),
        )
        .where(micros_between("gap_start", "gap_end") > to_micros(gap_threshold))
        .withColumn("gap_hours", elapsed("gap_start", "gap_end", HOUR))
    )


def compute_footprint_density(
    items: DataFrame, cell_degrees: int = DENSITY_CELL_DEGREES
) -> DataFrame:
    """Count each dataset's bounding boxes overlapping each global grid cell, identified by its south-west corner.

    Boxes that span the same cell range are aggregated before the range is exploded into cells.
    """

    def get_cell_range(axis: str, limit: int) -> tuple[Column, Column]:
        low, high = (
            boxes.clamp(col(f"bbox.{axis}{bound}"), -limit, limit) / cell_degrees
            for bound in ("min", "max")
        )
        first = floor(low).cast("int") * cell_degrees
        last = (ceil(high).cast("int") - 1) * cell_degrees
        return first.alias(f"first_{axis}"), last.alias(f"last_{axis}")

    ranges = (
        items.where(boxes.is_box(col("bbox")))
        .groupBy(*FILE_KEYS, *get_cell_range("x", 180), *get_cell_range("y", 90))
        .agg(count("*").alias("items"), F.max("datetime").alias("last_datetime"))
        .where("first_x <= last_x AND first_y <= last_y")
    )
    for axis in "xy":
        ranges = ranges.withColumn(
            f"cell_{axis}",
            explode(sequence(f"first_{axis}", f"last_{axis}", lit(cell_degrees))),
        )
    return ranges.groupBy("dataset", "cell_x", "cell_y").agg(
        F.sum("items").alias("items"),
        count_distinct("file_month").alias("months"),
        F.max("last_datetime").alias("last_datetime"),
    )


def estimate_distinct_coverage(items: DataFrame) -> DataFrame:
    """Estimate distinct product and tile counts per dataset for each month, each year and ``all``.

    A single scan builds monthly HyperLogLog sketches, which are merged for the longer periods.
    """
    metric_columns = {"distinct_products": "id", "distinct_tiles": "grid_code"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because sketches ignore empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    def estimate_cardinality(column: str) -> Column:
        # Force a union, because an unmerged sketch uses an estimator that depends on row order.
        merged = hll_union_agg(column)
        return hll_sketch_estimate(hll_union(merged, merged))

    return (
        items.groupBy(*FILE_KEYS)
        .agg(
            count("*").alias("items"),
            *(
                build_sketch(column).alias(name)
                for name, column in metric_columns.items()
            ),
        )
        .withColumn(
            "period",
            explode(array("file_month", substring("file_month", 1, 4), lit("all"))),
        )
        .groupBy("dataset", "period")
        .agg(
            F.sum("items").alias("items"),
            *(estimate_cardinality(name).alias(name) for name in metric_columns),
        )
    )

"""Spatiotemporal joins, implemented as equi-joins on grid cells with salting for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from swathbook.functions import boxes
from swathbook.functions.times import DAY, time_bucket
from swathbook.operators.staging import materialize_summary

BROADCAST_ROWS = 300_000
BROADCAST_TEXT_BYTES = 64 * 1024**2
ROWS_PER_SHARD = 2_000

CELL = ("_cell_x", "_cell_y")
PERIOD = "_period"

# Period numbers wrap modulo this value, so a window of any length is replicated at most this many times.
_PERIOD_RING = 512
# Coordinates are quantised into steps offset by a power of two, so IDs of differently sized cells never collide.
_STEPS_PER_CELL, _FIRST_STEP = 16, 2**32


def row_salt(*columns: str) -> Column:
    """Return a salt that is stable across task retries and spreads even duplicate rows from different partitions."""
    return xxhash64(spark_partition_id(), *columns)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Perform a skew-resistant many-to-many inner join. Only the join keys may share column names.

    ``right`` is broadcast if it has at most ``broadcast_rows`` rows and ``BROADCAST_TEXT_BYTES`` of string and binary
    data. Otherwise rows are counted per key, because a key's cost is the product of its row counts on both sides,
    which Spark's size-based skew handling misses. Hot keys are salted into shards on each side, and every pair of
    shards gets its own join key. Both inputs are read more than once, so expensive ones should be staged.
    """
    keys = list(keys)
    if broadcast_rows and _is_broadcastable(right, broadcast_rows):
        return left.join(broadcast(right), keys)

    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = materialize_summary(
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("_left") / rows_per_shard).alias("_left_shards"),
            ceil(count_if(~col("_left")) / rows_per_shard).alias("_right_shards"),
        )
        .where("_left_shards * _right_shards > 1")
    )

    def salt_hot_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_shards = col(f"_{side}_shards")
        num_other_shards = coalesce(f"_{other_side}_shards", lit(1))
        shard_id = when(
            num_shards > 1, pmod(row_salt(*df.columns), num_shards)
        ).otherwise(0)
        return (
            df.join(hot_keys, keys, "left")
            .withColumn(f"_{side}_shard", shard_id)
            .withColumn(
                f"_{other_side}_shard", explode(sequence(lit(0), num_other_shards - 1))
            )
            .drop("_left_shards", "_right_shards")
        )

    shard_keys = ["_left_shard", "_right_shard"]
    return (
        salt_hot_keys(left, "left", "right")
        .join(salt_hot_keys(right, "right", "left"), keys + shard_keys)
        .drop(*shard_keys)
    )


def _is_broadcastable(df: DataFrame, max_rows: int) -> bool:
    lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_sizes = df.select(sum(lengths, lit(0)).alias("bytes")).limit(max_rows + 1)
    row_count, total_bytes = row_sizes.agg(count("*"), F.sum("bytes")).first()
    return row_count <= max_rows and (total_bytes or 0) <= BROADCAST_TEXT_BYTES


def in_search_window() -> Column:
    """Check that ``bbox`` overlaps ``area`` and ``datetime`` is between ``time_from`` and ``time_to``, inclusive."""
    return expr("datetime BETWEEN time_from AND time_to") & boxes.overlaps(
        col("bbox"), col("area")
    )


@dataclass(frozen=True)
class SpatioTemporalGrid:
    """Spatial cells and time periods used as join keys. Their size affects performance but never the result.

    Cells should be slightly larger than a typical bounding box, and periods about as long as a typical window.
    """

    cell_degrees: float = 4.0
    period: timedelta = DAY
    broadcast_rows: int = BROADCAST_ROWS

    def box_join(
        self,
        left: DataFrame,
        left_box: str,
        right: DataFrame,
        right_box: str,
        keys: Sequence[str],
    ) -> DataFrame:
        """Join rows with equal ``keys`` whose boxes share a cell, once per pair. Includes all boxes that touch."""
        left = self.with_cells(left, left_box)
        right = self.with_cells(right, right_box)
        pairs = balanced_join(left, right, [*keys, *CELL], self.broadcast_rows)
        return pairs.where(self.is_first_shared_cell(left_box, right_box))

    def window_join(
        self, scenes: DataFrame, windows: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join scenes (``bbox``, ``datetime``) to matching search windows (``area``, ``time_from``, ``time_to``)."""
        scenes = self.with_period(scenes)
        windows = self.with_periods(windows)
        return self.box_join(scenes, "bbox", windows, "area", [*keys, PERIOD]).where(
            in_search_window()
        )

    def corner_join(
        self, scenes: DataFrame, windows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the pairs of :meth:`window_join` without replicating scenes, for when they far outnumber windows.

        Each scene is assigned only to the cell containing its south-west corner, with the cell size quadrupled along
        each axis until it is as long as the box. For each cell size in use for its ``keys``, a window is replicated to
        every cell that could contain an overlapping scene's corner. Finding those sizes rescans the scenes' boxes.
        """
        scenes = self.with_period(scenes).where(boxes.is_box(col("bbox")))
        corner_cells, levels, max_extents = {}, [], []
        for name, axis in zip(CELL, "xy"):
            first, last = self._steps("bbox", axis)
            level = 2 * ceil(
                log2(greatest(last - first, lit(_STEPS_PER_CELL))) / 2
            ).cast("int")
            corner_cells[name] = call_function("shiftright", first, level)
            levels.append(level.alias(f"_level_{axis}"))
            max_extents.append(F.max(last - first).alias(f"_reach_{axis}"))
        cell_sizes = materialize_summary(
            scenes.groupBy(*keys, *levels).agg(*max_extents)
        )

        windows = windows.where(boxes.is_box(col("area"))).join(
            cell_sizes, list(keys) or None
        )
        for name, axis in zip(CELL, "xy"):
            first, last = self._steps("area", axis)
            bounds = greatest(first - col(f"_reach_{axis}"), lit(_FIRST_STEP)), last
            cells = sequence(
                *(
                    call_function("shiftright", bound, col(f"_level_{axis}"))
                    for bound in bounds
                )
            )
            windows = windows.withColumn(name, explode(cells)).drop(
                f"_level_{axis}", f"_reach_{axis}"
            )
        sides = scenes.withColumns(corner_cells), self.with_periods(windows)
        return balanced_join(*sides, [*keys, PERIOD, *CELL], self.broadcast_rows).where(
            in_search_window()
        )

    def _steps(self, box: str, axis: str) -> tuple[Column, Column]:
        """Return the first and last step indexes that the ``box`` column covers along an axis."""
        limit = {"x": 180, "y": 90}[axis]
        step = self.cell_degrees / _STEPS_PER_CELL
        edges = (
            boxes.clamp(col(f"{box}.{axis}{bound}"), -limit, limit)
            for bound in ("min", "max")
        )
        bounds = [floor((edge + limit) / step) + _FIRST_STEP for edge in edges]
        return least(*bounds), greatest(*bounds)

    def with_cells(self, df: DataFrame, box: str) -> DataFrame:
        """Explode each row into one row per cell covered by its ``box`` column. Rows without a box are dropped."""
        ranges = {}
        for axis, limit in (("x", 180), ("y", 90)):
            bounds = [
                floor(
                    boxes.clamp(col(f"{box}.{axis}{bound}"), -limit, limit)
                    / self.cell_degrees
                )
                for bound in ("min", "max")
            ]
            ranges |= {
                f"_{box}_first_{axis}": least(*bounds),
                f"_last_{axis}": greatest(*bounds),
            }
        df = df.where(boxes.is_box(col(box))).withColumns(ranges)
        for name, axis in zip(CELL, "xy"):
            df = df.withColumn(
                name, explode(sequence(f"_{box}_first_{axis}", f"_last_{axis}"))
            )
        return df.drop("_last_x", "_last_y")

    @staticmethod
    def is_first_shared_cell(left_box: str, right_box: str) -> Column:
        """Return true only in the first cell that two boxes share, which avoids deduplicating pairs afterwards."""
        first_x, first_y = (
            greatest(f"_{left_box}_first_{axis}", f"_{right_box}_first_{axis}")
            for axis in "xy"
        )
        return (col("_cell_x") == first_x) & (col("_cell_y") == first_y)

    def with_period(self, scenes: DataFrame) -> DataFrame:
        """Add the period of each row's ``datetime``."""
        period = pmod(time_bucket("datetime", self.period), _PERIOD_RING)
        return scenes.where(isnotnull("datetime")).withColumn(PERIOD, period)

    def with_periods(self, windows: DataFrame) -> DataFrame:
        """Explode each row into one row per period from its ``time_from`` to its ``time_to``."""
        first = time_bucket("time_from", self.period)
        last = time_bucket("time_to", self.period)
        return (
            windows.where("time_from <= time_to")
            .withColumn(
                PERIOD,
                explode(sequence(first, least(last, first + (_PERIOD_RING - 1)))),
            )
            .withColumn(PERIOD, pmod(PERIOD, _PERIOD_RING))
        )

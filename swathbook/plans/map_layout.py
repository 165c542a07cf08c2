"""Copy the monthly files in level-of-detail order, so that a map can render progressively from the first few rows.

Level 0 holds the largest footprint in each 45-degree cell. Each subsequent level halves the cell size and adds the
largest footprint of each cell not yet represented, so the rows up to any level evenly sample the area with data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from swathbook import schemas
from swathbook.archive.slices import SliceTable
from swathbook.functions import boxes
from swathbook.operators.staging import materialize_summary, stage

COARSEST_CELL_DEGREES = 45
FINEST_LEVEL = 7
OVERFLOW_LEVEL = FINEST_LEVEL + 1
NO_BBOX_LEVEL = FINEST_LEVEL + 2

SORT_COLUMNS = ("level", "map_cell", "id")

_FILE_KEYS = list(schemas.FILE_KEYS)
_AXIS_BITS = FINEST_LEVEL + 3


class MapLayers(SliceTable):
    """Monthly files sorted by ``level``. Readers locate level boundaries from the manifest's ``level_rows`` counts."""

    keys = schemas.FILE_KEYS
    row_schema = schemas.TABLE_SCHEMAS["published_items"] + ", map_cell int, level int"
    manifest_notes = "level_rows array<bigint>"

    def order(self) -> list[Column]:
        return [col(name) for name in SORT_COLUMNS]

    def summary(self, df: DataFrame) -> dict[str, Column]:
        return {
            "level_rows": array(
                *(count_if(col("level") == level) for level in range(NO_BBOX_LEVEL + 1))
            )
        }


def _with_map_cells(items: DataFrame) -> DataFrame:
    """Add the Z-order index of the finest cell containing each bbox centre. Right-shift two bits for the parent."""
    bbox = col("bbox")
    cell_size = COARSEST_CELL_DEGREES / 2**FINEST_LEVEL
    x, y = boxes.centre(bbox)
    x = when(boxes.is_compact_box(bbox), x).otherwise(180)
    axes = {
        "_column": boxes.clamp(
            floor((x + 180) / cell_size), 0, int(360 / cell_size) - 1
        ),
        "_row": boxes.clamp(floor((y + 90) / cell_size), 0, int(180 / cell_size) - 1),
    }
    z_order_index = sum(
        shiftleft(bit_get(axis, lit(bit)), 2 * bit + offset)
        for bit in range(_AXIS_BITS)
        for offset, axis in enumerate(axes)
    )
    return (
        items.withColumns(axes)
        .withColumn("map_cell", when(boxes.is_box(bbox), z_order_index))
        .drop(*axes)
    )


def with_levels(items: DataFrame) -> DataFrame:
    """Add each item's ``map_cell`` and ``level``. Duplicates share a level, and items without a bbox sort last."""
    bbox = col("bbox")
    footprint_size = greatest(
        boxes.height(bbox), when(boxes.is_compact_box(bbox), boxes.width(bbox))
    )
    items_with_cells = _with_map_cells(items).withColumn(
        "_mark", xxhash64("id", "datetime", "bbox")
    )
    levels = (
        items_with_cells.where(boxes.is_box(bbox))
        .groupBy(*_FILE_KEYS, "map_cell")
        .agg(F.max(struct(footprint_size, "_mark")).alias("largest"))
        .withColumn("level", explode(sequence(lit(0), lit(FINEST_LEVEL))))
        .groupBy(
            *_FILE_KEYS,
            "level",
            expr(f"shiftright(map_cell, 2 * ({FINEST_LEVEL} - level))"),
        )
        .agg(F.max("largest")["_mark"].alias("_mark"))
        .groupBy(*_FILE_KEYS, "_mark")
        .agg(F.min("level").alias("level"))
    )
    fallback_level = when(isnull("map_cell"), NO_BBOX_LEVEL).otherwise(OVERFLOW_LEVEL)
    return (
        items_with_cells.join(stage(levels), [*_FILE_KEYS, "_mark"], "left")
        .withColumn("level", coalesce("level", fallback_level))
        .drop("_mark")
    )


def write_map_layers(items: DataFrame, target: MapLayers) -> DataFrame:
    """Write every monthly file sorted by level, and return the row range for each file and level."""
    manifest = target.replace(
        with_levels(items),
        materialize_summary(
            items.groupBy(*_FILE_KEYS).agg(count("*").alias("row_count"))
        ),
    )
    level = col("level")
    row_offset = aggregate(
        F.slice("level_rows", 1, level),
        lit(0).cast("bigint"),
        lambda acc, row_count: acc + row_count,
    )
    return (
        manifest.select(
            *_FILE_KEYS, "level_rows", posexplode("level_rows").alias("level", "items")
        )
        .where("items > 0")
        .select(
            *_FILE_KEYS,
            "level",
            when(level <= FINEST_LEVEL, COARSEST_CELL_DEGREES / F.pow(2, level)).alias(
                "cell_degrees"
            ),
            "items",
            (row_offset + 1).alias("first_row"),
            (row_offset + col("items")).alias("last_row"),
        )
    )

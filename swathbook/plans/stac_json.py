"""Export published items as newline-delimited STAC Item JSON, for catalogues and clients that cannot read Parquet."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get_json_object,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from swathbook.archive.versions import SnapshotStore
from swathbook.functions import boxes, wkb
from swathbook.functions.times import format_iso_timestamp
from swathbook.operators import stac
from swathbook.operators.columns import empty_table
from swathbook.schemas import FILE_KEYS
from swathbook.sources.filesystem import literal_path

log = logging.getLogger(__name__)

_TIMESTAMP_COLUMNS = ("datetime", "end_datetime", "published", "updated")
_JSON_LINES_SCHEMA = "item_json string, dataset string, file_month string"
_ARRAY_COLUMNS = ("instruments", "sar_polarizations")


def export_items(items: DataFrame, target: SnapshotStore) -> DataFrame:
    """Export rows with the ``published_items`` schema to a new snapshot, and return the JSON lines read back from it.

    The output is written to ``items/``, partitioned by dataset and month, without a shuffle. Rows with a null ``id``
    or ``datetime`` are not valid STAC items and are skipped; their counts per file are written to ``left_out/``.
    """
    is_valid = isnotnull("id") & isnotnull("datetime")
    with target.replacing() as folder:
        json_lines = items.where(is_valid).select(
            *FILE_KEYS, _build_item_json(items.columns)
        )
        json_lines.write.partitionBy(*FILE_KEYS).text(f"{folder}/items")
        items.where(~is_valid).groupBy(*FILE_KEYS).count().write.parquet(
            f"{folder}/left_out"
        )

    if (
        skipped_count := target.spark.read.parquet(literal_path(f"{folder}/left_out"))
        .agg(F.sum("count"))
        .first()[0]
    ):
        log.warning(
            "left out %d row(s) without an id or a time; see %s/left_out",
            skipped_count,
            folder,
        )
    if target.files.glob(f"{folder}/items", "*=*"):
        exported_lines = (
            target.spark.read.schema(_JSON_LINES_SCHEMA)
            .text(literal_path(f"{folder}/items"))
            .fillna("", list(FILE_KEYS))
        )
    else:
        exported_lines = empty_table(target.spark, _JSON_LINES_SCHEMA)
    return exported_lines.select(
        *FILE_KEYS, get_json_object("item_json", "$.id").alias("id"), "item_json"
    )


def _build_item_json(columns: list[str]) -> Column:
    extension_columns = {
        name: column
        for column in columns
        if _get_extension_schema(name := stac.published_name(column))
    }
    property_columns = {
        "platform": "platform",
        "instruments": "instruments",
    } | extension_columns
    properties = struct(
        *(format_iso_timestamp(name).alias(name) for name in _TIMESTAMP_COLUMNS),
        format_iso_timestamp("datetime").alias("start_datetime"),
        *(
            (array_compact if column in _ARRAY_COLUMNS else col)(column).alias(name)
            for name, column in property_columns.items()
        ),
    )
    product = struct(
        "assets.product.href", col("assets.product.file_size").alias("file:size")
    )
    schema_urls = {
        *map(_get_extension_schema, extension_columns),
        stac.EXTENSION_SCHEMAS["file"],
        stac.EXTENSION_SCHEMAS["timestamps"],
    }
    geometry = wkb.to_geojson("geometry")
    item_struct = struct(
        lit("Feature").alias("type"),
        lit(stac.STAC_VERSION).alias("stac_version"),
        lit(sorted(schema_urls)).alias("stac_extensions"),
        "id",
        "collection",
        when(geometry.isNotNull() & boxes.is_box(col("bbox")), array("bbox.*")).alias(
            "bbox"
        ),
        properties.alias("properties"),
        struct(when(isnotnull("assets.product.href"), product).alias("product")).alias(
            "assets"
        ),
        array().alias("links"),
    )
    # Append the geometry separately: it is already serialized and, unlike other fields, must be present when null.
    json_prefix = regexp_replace(
        to_json(item_struct, {"ignoreNullFields": "true"}), r"\}\z", ',"geometry":'
    )
    return concat(json_prefix, coalesce(geometry, lit("null")), lit("}"))


def _get_extension_schema(name: str) -> str | None:
    """Return the schema URL of the STAC extension that defines a property, if any."""
    prefix, separator, _ = name.partition(":")
    return stac.EXTENSION_SCHEMAS.get(prefix) if separator else None

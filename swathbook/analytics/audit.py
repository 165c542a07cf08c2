"""Data quality checks for the published items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from swathbook.functions import boxes, shapes
from swathbook.functions.times import to_utc_ntz
from swathbook.operators.staging import materialize_summary, stage
from swathbook.schemas import FILE_KEYS


def find_item_violations(
    items: DataFrame, upstream_collections: DataFrame
) -> DataFrame:
    """Count invalid rows as ``item_rows`` per file, id and ``problem``. Valid items produce no rows.

    A valid item has a unique id, a collection that is known upstream or equals its dataset, a datetime within its
    file's month and not after its end time, a bounding box that exactly matches its geometry, and an ``s3://`` href.
    """
    known_collections = materialize_summary(
        upstream_collections.select("collection", lit(True).alias("known")).distinct()
    )
    stored_bbox = col("bbox")
    computed_bbox = col("measured").dropFields("area")
    checks = {
        "no_id": expr("coalesce(id, '') = ''"),
        "bad_collection": expr("known IS NULL AND collection IS DISTINCT FROM dataset"),
        "no_datetime": isnull("datetime"),
        "wrong_month": date_format(to_utc_ntz("datetime"), "yyyy-MM")
        != col("file_month"),
        "ends_before_start": expr("end_datetime < datetime"),
        "wrong_bbox": ~equal_null(
            when(boxes.is_box(stored_bbox), stored_bbox),
            when(boxes.is_box(computed_bbox), computed_bbox),
        ),
        "bad_href": expr("startswith(assets.product.href, 's3://') IS NOT TRUE"),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    row_violations = (
        items.join(known_collections, "collection", "left")
        .withColumn("measured", shapes.measure("geometry"))
        .select(*FILE_KEYS, "id", explode(failed_checks).alias("problem"))
        .groupBy(*FILE_KEYS, "id", "problem")
        .agg(count("*").alias("item_rows"))
    )
    return row_violations.unionByName(
        _find_duplicate_ids(items).withColumn("problem", lit("repeated_id"))
    )


def _find_duplicate_ids(items: DataFrame) -> DataFrame:
    """Find duplicate ids, pre-aggregating so that even a heavily duplicated id has at most one row per file."""
    counts_per_file = stage(
        items.where("id != ''")
        .groupBy(*FILE_KEYS, "id")
        .agg(count("*").alias("item_rows"))
    )
    duplicate_ids = (
        counts_per_file.groupBy("id")
        .agg(F.sum("item_rows").alias("copies"))
        .where("copies > 1")
    )
    return counts_per_file.join(duplicate_ids, "id", "left_semi")

"""Local copies of the published files, for users who query them repeatedly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from swathbook import schemas
from swathbook.archive.slices import SliceTable
from swathbook.archive.versions import SnapshotStore
from swathbook.functions.text import lookup_value
from swathbook.operators.listings import aggregate_by_month, compare_files
from swathbook.operators.staging import materialize_summary

SLIM_COLUMNS = ("id", "datetime", "grid_code", "eo_cloud_cover", "bbox")

_ACTION_BY_STATUS = {
    "added": "fetched",
    "changed": "fetched",
    "unchanged": "kept",
    "removed": "deleted",
}
_FILE_KEYS = list(schemas.FILE_KEYS)


class Mirror(SliceTable):
    """A copy of the published files that tracks each file's ETag in its manifest."""

    keys = schemas.FILE_KEYS
    row_schema = schemas.TABLE_SCHEMAS["published_items"]
    manifest_notes = "etag string"

    def order(self) -> list[Column]:
        return [col("datetime"), col("id")]


def update_mirror(mirror: Mirror, files: DataFrame, items: DataFrame) -> DataFrame:
    """Incrementally sync a mirror with the ``files`` listing, copying ``items`` only for files whose ETag differs.

    Returns each file's ``action`` and its current row count in the mirror (``items``).
    """
    file_diff = compare_files(mirror.manifest(), aggregate_by_month(files))
    sync_plan = materialize_summary(
        file_diff.withColumn("action", lookup_value(col("status"), _ACTION_BY_STATUS))
    )
    fetched_items = items.join(
        sync_plan.where("action = 'fetched'"), _FILE_KEYS, "left_semi"
    )
    changed_slices = (
        sync_plan.where("action != 'kept'")
        .join(fetched_items.groupBy(*_FILE_KEYS).count(), _FILE_KEYS, "left")
        .select(
            *_FILE_KEYS,
            col("new_etag").alias("etag"),
            coalesce("count", lit(0)).alias("row_count"),
            (col("action") == "deleted").alias("removed"),
        )
    )
    mirror.replace(fetched_items, materialize_summary(changed_slices))
    return sync_plan.join(mirror.entries(), _FILE_KEYS).select(
        *_FILE_KEYS, "action", col("row_count").alias("items")
    )


def write_slim_copy(
    items: DataFrame,
    dataset: str,
    target: SnapshotStore,
    columns: Sequence[str] = SLIM_COLUMNS,
) -> DataFrame:
    """Overwrite ``target`` with the given columns of one dataset and return the copy. Other columns are not read."""
    target.replace(items.where(col("dataset") == dataset).select(*columns))
    return target.read()

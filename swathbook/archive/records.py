"""Storage for product records, which are parsed once and then looked up by ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    lit,
    split,
    timestamp_micros,
)

from swathbook.archive.versions import VersionStore
from swathbook.operators.staging import repartition_if_small
from swathbook.sources import record_pages
from swathbook.sources.filesystem import literal_path

_RECORDS_SCHEMA = f"""
    page_id bigint, lookup_kind string, platform string, element int, record struct<{record_pages.RECORD_FIELDS_DDL}>,
    id string"""
_PAGES_SCHEMA = "page_id bigint, fetched_at timestamp"


class RecordStore:
    """Incremental store of parsed records. Each version holds a list of newly ingested pages and their records.

    A product's record can be on any page, so without this store every run would have to parse all pages ever fetched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionStore(spark, root)

    def add(self, pages: DataFrame) -> int:
        """Parse and store pages whose ``page_id`` has not been ingested yet, and return the number of new pages."""
        ingested_pages = self._read("pages", _PAGES_SCHEMA, self._versions.committed())
        new_pages = pages.select("page_id", "fetched_at").join(
            ingested_pages, "page_id", "left_anti"
        )
        page_count, min_page_id, min_fetched_micros = new_pages.selectExpr(
            "count(*)", "min(page_id)", "unix_micros(min(fetched_at))"
        ).first()
        if not page_count:
            return 0
        version = self._versions.begin()
        new_pages.write.parquet(f"{self._versions.folder(version)}/pages")
        # Predicate pushdown on these bounds lets the scan skip old row groups and files.
        is_recent = (col("page_id") >= min_page_id) & (
            col("fetched_at") >= timestamp_micros(lit(min_fetched_micros))
        )
        unparsed_pages = repartition_if_small(pages.where(is_recent)).join(
            self._read("pages", _PAGES_SCHEMA, [version]), "page_id", "left_semi"
        )
        record_pages.parse_page_records(unparsed_pages).write.parquet(
            f"{self._versions.folder(version)}/records"
        )
        self._versions.commit(version)
        return page_count

    def lookup(self, product_ids: DataFrame) -> DataFrame:
        """Return the deduplicated record for each ``id`` in the staged ``product_ids`` table.

        An initial scan of the IDs finds the relevant versions and page range. Only those are read in full, and other
        products' records are filtered out before deduplication.
        """
        locations = (
            self._read("records", _RECORDS_SCHEMA, self._versions.committed())
            .select(
                "id",
                "page_id",
                element_at(split("_metadata.file_path", "/"), -3).alias("version"),
            )
            .join(product_ids, "id", "left_semi")
        )
        versions, min_page_id, max_page_id = locations.agg(
            collect_set("version"), F.min("page_id"), F.max("page_id")
        ).first()
        records = self._read("records", _RECORDS_SCHEMA, versions).where(
            col("page_id").between(min_page_id, max_page_id)
        )
        return record_pages.deduplicate_records(
            records.join(product_ids, "id", "left_semi")
        )

    def _read(self, table: str, schema: str, versions: list[str]) -> DataFrame:
        paths = (
            literal_path(f"{self._versions.folder(version)}/{table}")
            for version in versions
        )
        return self._spark.read.schema(schema).parquet(*paths)

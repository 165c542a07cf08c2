"""Read access to a directory of input tables."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from swathbook import schemas
from swathbook.operators.columns import empty_table
from swathbook.operators.staging import repartition_if_small, stage
from swathbook.sources import landing
from swathbook.sources.filesystem import FileSystem, literal_path
from swathbook.sources.rules import BucketRules, Platforms, Source

_RAW_READERS = {
    "landed_csv": landing.read_pieces,
    "product_pages": landing.read_pages,
    "catalogue_rows": landing.read_dump,
}
# Tables holding state from previous runs, which a new catalogue does not have.
PREVIOUS_STORE_TABLES = ("day_products", "id_snapshot", "registry_tags")
PREVIOUS_PUBLICATION_TABLES = ("published_items", "bucket_objects")
_OPTIONAL_TABLES = (
    *PREVIOUS_STORE_TABLES,
    *PREVIOUS_PUBLICATION_TABLES,
    "upstream_collections",
)


class Tables:
    """Reader for the tables in :data:`swathbook.schemas.TABLE_SCHEMAS`, each stored at ``<folder>/<name>.parquet``.

    Catalogue CSVs and record pages may instead be stored as raw files under ``<folder>/<name>/``; see
    :mod:`swathbook.sources.landing`. Tables listed in ``ignored`` are read as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source = Source(),
        ignored: Collection[str] = (),
    ):
        self.spark = spark
        self.source = source
        self._ignored = ignored
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)
        if not self._files.exists(self.folder):
            raise FileNotFoundError(f"no folder of tables at {self.folder}")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = f"{self.folder}/{name}"
        if self._is_plain_files(name):
            return _RAW_READERS[name](self.spark, path)
        if name in self._ignored or (
            name in _OPTIONAL_TABLES and not self._files.exists(f"{path}.parquet")
        ):
            return self.empty(name)
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            literal_path(f"{path}.parquet")
        )

    def _is_plain_files(self, name: str) -> bool:
        return name in _RAW_READERS and not self._files.exists(
            f"{self.folder}/{name}.parquet"
        )

    def dump(self, days: Column) -> DataFrame:
        """Return at least the dump rows whose ``platform`` and ``sensing_day`` match the ``days`` predicate.

        The result is backed by Parquet, so jobs can scan it repeatedly with column pruning. For a raw dump, only
        the files of matching days are opened, and they are parsed once.
        """
        if not self._is_plain_files("catalogue_rows"):
            return self.read("catalogue_rows")
        return stage(
            landing.read_dump(
                self.spark, f"{self.folder}/catalogue_rows", days, self.source.label
            )
        )

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_table(self.spark, schemas.TABLE_SCHEMAS[name])

    def pages(self) -> DataFrame:
        """Read the record pages, repartitioning if needed so that parsing uses all cores."""
        return repartition_if_small(self.read("product_pages"))

    def items(self) -> DataFrame:
        """Read the published items."""
        return self.read("published_items")

    def searches(self, kind: str) -> DataFrame:
        """Read user search requests of the given kind: ``area``, ``point`` or ``id``."""
        return self.read("searches").where(col("kind") == kind)

    def listing(self, listing_name: str = "current") -> DataFrame:
        """Read the ``current`` or ``previous`` listing of the public bucket."""
        return (
            self.read("bucket_objects")
            .where(col("listing") == listing_name)
            .drop("listing")
        )

    @cached_property
    def platforms(self) -> Platforms:
        """The satellites and their rules."""
        return Platforms.from_table(self.read("platforms"), self.source.label)

    @cached_property
    def bucket_rules(self) -> BucketRules:
        """The rules that map products to datasets."""
        return BucketRules.from_table(self.read("bucket_rules"))

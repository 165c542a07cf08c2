"""Storage for job outputs. The archive is the jobs' only state, and its data is never overwritten."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from swathbook.archive.changed_days import ChangedDays
from swathbook.archive.public import PublicFolder
from swathbook.archive.records import RecordStore
from swathbook.archive.stores import DayStore, IdTables, MonthlyFiles
from swathbook.archive.versions import SnapshotStore
from swathbook.operators.stac import to_published_schema, to_analytics_schema
from swathbook.sources.tables import Tables


@dataclass
class Archive:
    """Job outputs under ``root``, layered on top of the existing days, ID rows and files described by ``tables``."""

    tables: Tables
    root: str

    @cached_property
    def days(self) -> DayStore:
        """Typed products, partitioned by platform and day."""
        return DayStore(
            self.tables.spark, f"{self.root}/days", self.tables.read("day_products")
        )

    @cached_property
    def ids(self) -> IdTables:
        """The ID snapshot from the last sync."""
        return IdTables(
            self.tables.spark, f"{self.root}/ids", self.tables.read("id_snapshot")
        )

    @cached_property
    def changed_days(self) -> ChangedDays:
        """Changed days pending publication."""
        return ChangedDays(self.tables.spark, f"{self.root}/changed_days")

    @cached_property
    def published(self) -> MonthlyFiles:
        """STAC items, partitioned by dataset and month."""
        return MonthlyFiles(
            self.tables.spark, f"{self.root}/published", self.tables.listing()
        )

    @cached_property
    def public(self) -> PublicFolder:
        """Downloadable files for the published months."""
        return PublicFolder(self.tables.spark, self.root)

    def records(self) -> RecordStore:
        """Ingest the pages that have landed since the last call and return the product record store."""
        store = RecordStore(self.tables.spark, f"{self.root}/records")
        store.add(self.tables.read("product_pages"))
        return store

    def files(self) -> DataFrame:
        """List all downloadable files, using the schema of :func:`~swathbook.operators.listings.get_data_files`."""
        earlier_files = self.published.earlier_files()
        return (
            self.public.manifest().select(*earlier_files.columns).union(earlier_files)
        )

    def public_items(self) -> DataFrame:
        """Return the full rows of all downloadable files, with their published column names."""
        return self.public.read().unionByName(
            to_published_schema(self._earlier_items()), allowMissingColumns=True
        )

    def items(self) -> DataFrame:
        """Return all published items, including those that predate this archive, in the analytics schema."""
        return self._earlier_items().unionByName(
            to_analytics_schema(self.published.read()), allowMissingColumns=True
        )

    def _earlier_items(self) -> DataFrame:
        return self.tables.items().join(
            self.published.entries(), list(self.published.keys), "left_anti"
        )

    def superseded_folders(self) -> DataFrame:
        """Return the ``version`` and ``path`` of folders that readers no longer need."""
        stores = (self.days, self.ids, self.published, self.public)
        return reduce(DataFrame.union, (store.superseded_folders() for store in stores))

    def snapshots(self, name: str) -> SnapshotStore:
        """Return the snapshot store for a small output that is always replaced in full, such as the index."""
        return SnapshotStore(self.tables.spark, f"{self.root}/{name}")

    def tags(self) -> DataFrame:
        """Return the union of the registry's tags and any tags saved in this archive."""
        registry_tags = self.tables.read("registry_tags")
        tag_store = self.snapshots("tags")
        return (
            registry_tags.unionByName(tag_store.read()).distinct()
            if tag_store.committed()
            else registry_tags
        )

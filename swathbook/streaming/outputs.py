"""Checkpoint locations and idempotent sinks for streaming queries."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swathbook.archive.versions import VersionStore, version_number
from swathbook.sources.filesystem import FileSystem, literal_path

BATCHES_PER_SNAPSHOT = 64

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class BatchTable:
    """An append-only table of micro-batch output. If a batch is retried, only one of its writes is read."""

    def __init__(self, spark: SparkSession, root: str):
        self._versions = VersionStore(spark, root)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows atomically."""
        version = self._versions.begin(batch_id)
        batch_df.write.parquet(self._versions.folder(version), compression="zstd")
        self._versions.commit(version)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._rows_of(self._batches().values())

    def _batches(self, before: int | None = None) -> dict[int, str]:
        batches = {
            version_number(version): version for version in self._versions.committed()
        }
        return {
            batch_id: version
            for batch_id, version in batches.items()
            if before is None or batch_id < before
        }

    def _rows_of(self, versions: Collection[str]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(
                f"no batch has been written to {self._versions.root}"
            )
        return self._versions.spark.read.parquet(
            *(literal_path(self._versions.folder(name)) for name in versions)
        )


class UpsertTable(BatchTable):
    """A merge-on-read table: each batch writes only its changed keys, and reads use the latest batch per key.

    A full snapshot is written every ``batches_per_snapshot`` batches to bound read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        super().__init__(spark, root)
        self._keys = list(keys)
        self._batches_per_snapshot = batches_per_snapshot

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert ``batch_df``, replacing all existing rows for its keys."""
        batch_df = batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        if self._is_snapshot(batch_id) and self.has_batch_before(batch_id):
            batch_df = self._newest(
                self._since_snapshot(batch_id).unionByName(batch_df)
            )
        super().write(batch_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to the batch id ``before``."""
        return self._newest(self._since_snapshot(before)).drop("_batch")

    def has_batch_before(self, batch_id: int) -> bool:
        """Return whether any batch earlier than ``batch_id`` has been committed."""
        return bool(self._batches(batch_id))

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id % self._batches_per_snapshot == 0

    def _since_snapshot(self, before: int | None) -> DataFrame:
        batches = self._batches(before)
        snapshot_id = max(filter(self._is_snapshot, batches), default=0)
        return self._rows_of(
            [
                version
                for batch_id, version in batches.items()
                if batch_id >= snapshot_id
            ]
        )

    def _newest(self, changelog: DataFrame) -> DataFrame:
        batch_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        )
        return changelog.withColumn("_age", batch_rank).where("_age = 1").drop("_age")


@dataclass(frozen=True)
class Outputs:
    """Output configuration for a set of streams. Restarting with the same ``root`` resumes from their checkpoints.

    Without a ``poll_interval``, a stream processes all available data and then stops.

    A stream's volume is not known in advance, so the caller sets its parallelism: ``shards_per_cell`` tasks per grid
    cell in a spatial join, and ``state_partitions`` for its state (default: the session's shuffle partitions if set,
    otherwise one per core). Both are stored with the checkpoint on the first run and are fixed afterwards.
    """

    spark: SparkSession
    root: str
    poll_interval: timedelta | None = None
    shards_per_cell: int = 4
    state_partitions: int | None = None

    def shards(self, name: str) -> int:
        """Get or initialize a stream's shards per cell. State is keyed by shard, so a new count would lose matches."""
        path = f"{self.root}/checkpoints/{name}.shards"
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            fs.create(path, str(self.shards_per_cell))
        return int(fs.read_text(path))

    def batch_table(self, name: str) -> BatchTable:
        """Return an append-only output table."""
        return BatchTable(self.spark, f"{self.root}/{name}")

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        """Return an output table that is upserted on ``keys``."""
        return UpsertTable(self.spark, f"{self.root}/{name}", keys)

    def start_batches(
        self, stream: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query in update mode. Batches can be retried, so ``handler`` must be idempotent."""
        return self._start(
            stream.writeStream.outputMode("update").foreachBatch(handler), name
        )

    def start_appending(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append each row exactly once to a Parquet table."""
        return self._start(
            stream.writeStream.format("parquet").options(
                path=f"{self.root}/{name}", compression="zstd"
            ),
            name,
        )

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read the committed rows of a table written by :meth:`start_appending`."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        if self.poll_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.poll_interval // timedelta(milliseconds=1)} milliseconds"
            )
        with _override_shuffle_partitions(self.spark, self.state_partitions):
            return writer.start()


StartStreams = Callable[[DataFrame, Outputs], Sequence[StreamingQuery]]


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily set shuffle partitions; a stream keeps its initial count, and the default of 200 is rarely right."""
    previous_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        num_partitions or previous_value or spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_value)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()

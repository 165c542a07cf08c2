"""Materialize intermediate results so that they are computed once and survive executor loss."""

import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swathbook.sources.filesystem import ScratchFolder, literal_path

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024**2

MAX_PUSHDOWN_KEYS = 1_000
MAX_PUSHDOWN_GROUPS = 50

MAX_CONCURRENT_JOBS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="swathbook-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder. The path is deleted when the application exits."""
    return f"{ScratchFolder(spark, get_shared_folder(spark)).path}/{name}"


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back. The files are kept until the application exits.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size statistics, so it
    can broadcast a small result or apply skew join handling to a large one.
    """
    return _write_and_read(
        df, ScratchFolder(df.sparkSession, get_shared_folder(df.sparkSession))
    )


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the files on context exit so that streaming jobs do not accumulate them."""
    folder = ScratchFolder(df.sparkSession, get_shared_folder(df.sparkSession))
    try:
        yield _write_and_read(df, folder)
    finally:
        folder.remove()


def _write_and_read(df: DataFrame, folder: ScratchFolder) -> DataFrame:
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder.path))


def materialize_summary(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a summary with one row per file, day or month, for joining back to the detail rows.

    Within the size limits it becomes a local relation of known size that Spark broadcasts. This avoids shuffling
    the large side, so skew (such as one day with a third of all rows) adds no cost. Larger summaries are staged.
    """
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return stage(summary)
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect a table needed to build a query plan, such as rules or column names. Raise if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``join_keys`` match a row of ``keys_df``, which must already be materialized.

    A small key set is pushed down as a predicate, which unlike a join allows partition and row group pruning.
    """
    key_rows = (
        keys_df.select(*join_keys).dropna().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    )
    values_by_prefix = defaultdict(set)
    for *prefix, last_value in key_rows:
        values_by_prefix[tuple(prefix)].add(last_value)
    if len(key_rows) > MAX_PUSHDOWN_KEYS or len(values_by_prefix) > MAX_PUSHDOWN_GROUPS:
        return df.join(keys_df, list(join_keys), "left_semi")

    def build_predicate(prefix: tuple, last_values: set) -> Column:
        prefix_conditions = (col(key) == value for key, value in zip(join_keys, prefix))
        return reduce(
            and_, prefix_conditions, col(join_keys[-1]).isin(sorted(last_values))
        )

    return df.where(
        reduce(
            or_,
            (build_predicate(*group) for group in values_by_prefix.items()),
            lit(False),
        )
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to spread expensive parsing across all cores, unless the input already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps as concurrent Spark jobs, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

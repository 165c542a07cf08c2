"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

from swathbook.llm.arrays import byte_lengths, slices
from swathbook.operators.staging import stage

DOCUMENT_KEY = ["doc_order", "text_hash"]
NUM_SALTS = 1024
SLICE_BYTES = 2 * 1024**2

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return df.select(struct("*"), *temp_cols.values()).toDF("row", *temp_cols)


def unpack_rows(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``output_cols``, replacing any columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in output_cols else name: col("row")[name]
        for name in names
    } | output_cols
    return df.select(*columns.values()).toDF(*columns)


def pack_with_document_key(docs: DataFrame) -> DataFrame:
    """Pack documents and add the non-null ``DOCUMENT_KEY`` columns, which define their sort order.

    Rows with the same id and text share a key and are treated as one document. Null ids sort last.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return pack_rows(docs, doc_order=sort_key, text_hash=xxhash64("text"))


def with_salt(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Add a ``salt`` column that spreads the rows of a skewed key across ``NUM_SALTS`` buckets."""
    return df.withColumn("salt", pmod(xxhash64(*columns), NUM_SALTS).cast("short"))


def collect_salts() -> Column:
    """Collect each group's distinct salts (at most ``NUM_SALTS``), as required by :func:`join_salted`."""
    return collect_set("salt").alias("salts")


def join_salted(
    salted_df: DataFrame,
    agg_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to their group aggregates, replicating each aggregate once per salt in use.

    This spreads skewed groups across many tasks without replicating the aggregates of single-row groups.
    """
    replicated_df = agg_df.withColumn("salt", explode("salts")).drop("salts")
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def stage_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared staging directory and immediately delete its shuffle files.

    If cleanup were left to the garbage collector, shuffle files from successive steps would build up on executor disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on slices of about ``slice_bytes`` bytes, never splitting a text.

    Invalid UTF-8 bytes, which Spark allows in strings, are replaced with U+FFFD first.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(byte_lengths(texts), slice_bytes):
                yield batch_fn(texts[row_slice])

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda text: text_udf(make_valid_utf8(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used in a higher-order array function."""
    return transform(array(value), lambda x: body(x))[0]

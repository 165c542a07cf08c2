"""Readers that load raw landing files as the ``landed_csv``, ``product_pages`` and ``catalogue_rows`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    unix_millis,
    xxhash64,
)

from swathbook.functions.names import CATALOGUE_LABEL, parse_catalogue_key, uri_to_path
from swathbook.functions.text import regexp_extract_or_null
from swathbook.operators.ordering import first_per_group
from swathbook.operators.staging import materialize_summary
from swathbook.sources.catalogue_csv import (
    find_column_positions,
    parse_lines,
    split_fields,
)
from swathbook.sources.filesystem import literal_path

_PAGE_PATH_PATTERN = r"/(day|id)/([^/]+)/(?:(\d{8})/)?[^/]+\z"
_PAGES_PER_MILLISECOND = 2**20


def list_files(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """List the files under a directory recursively, with ``path``, ``modificationTime``, ``length`` and ``content``.

    Files are only opened if ``content`` is used.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(literal_path(folder))


def _extract_file_key(path: Column | str) -> Column:
    """Extract the trailing ``<platform>/<YYYY>/<MM>/<name>`` from a catalogue file path."""
    return substring_index(path, "/", -4)


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV under a directory as one chunk, with its listed MD5 from an optional ``<name>.md5`` sidecar file.

    ``file_key`` is derived from the scan metadata, so filtering on it prunes files without opening them.
    """
    checksums = list_files(spark, folder, "*.md5").select(
        regexp_replace("path", r"\.md5\z", "").alias("path"),
        lower(regexp_extract_or_null(col("content").cast("string"), r"(\S+)")).alias(
            "listed_md5"
        ),
    )
    return (
        list_files(spark, folder, "*.[cC][sS][vV]")
        .withColumn("file_key", _extract_file_key(uri_to_path("_metadata.file_path")))
        .join(materialize_summary(checksums), "path", "left")
        .select(
            xxhash64("path").alias("piece_id"),
            "file_key",
            "listed_md5",
            col("length").alias("listed_bytes"),
            col("modificationTime").alias("landed_at"),
            col("content").cast("string").alias("csv_text"),
        )
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``day/<platform>/<YYYYMMDD>/*.json`` and ``id/<platform>/*.json`` pages, numbered by modification time."""
    tiebreaker = pmod(xxhash64(_extract_file_key("path")), lit(_PAGES_PER_MILLISECOND))
    pages = list_files(spark, folder, "*.json").where(
        col("path").rlike(_PAGE_PATH_PATTERN)
    )
    return pages.select(
        (unix_millis("modificationTime") * _PAGES_PER_MILLISECOND + tiebreaker).alias(
            "page_id"
        ),
        regexp_extract_or_null("path", _PAGE_PATH_PATTERN, 1).alias("lookup_kind"),
        regexp_extract_or_null("path", _PAGE_PATH_PATTERN, 2).alias("platform"),
        regexp_extract_or_null("path", _PAGE_PATH_PATTERN, 3).alias("sensing_day"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("json_text"),
    )


def read_dump(
    spark: SparkSession,
    folder: str,
    days: Column | None = None,
    label: str = CATALOGUE_LABEL,
) -> DataFrame:
    """Read an extracted catalogue dump, parsing each line against its own file's header.

    Files are split across tasks, so they can be any size, but multiline quoted fields are not supported.
    A file without an Id column, such as a saved error page, yields at least one row flagged ``no_id_column``.
    ``days`` is an optional predicate on each file name's ``platform`` and ``sensing_day``; only matches are opened.
    """
    raw_lines = spark.read.text(
        literal_path(folder), recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    raw_lines = raw_lines.withColumn(
        "file_key", _extract_file_key("_metadata.file_path")
    )
    if days is not None:
        raw_lines = raw_lines.withColumns(parse_catalogue_key("file_key", label)).where(
            days
        )
    # Within a block, line ids follow file order and are deterministic across task retries.
    line_id = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    lines = raw_lines.select(
        line_id.alias("line_id"), "file_key", col("value").alias("line")
    )
    headers = first_per_group(
        lines.where("line_id.block = 0"), ["file_key"], ["line_id"]
    ).select(
        "file_key",
        col("line").alias("header"),
        find_column_positions(split_fields(col("line"))).alias("positions"),
    )
    flagged = lines.join(
        materialize_summary(
            headers.withColumn("no_id_column", get("positions", 0) < 0)
        ),
        "file_key",
    )
    return parse_lines(
        flagged.where("no_id_column OR line NOT IN (header, '')").drop("header")
    )

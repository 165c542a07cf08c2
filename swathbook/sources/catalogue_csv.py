"""Parse and validate catalogue CSVs that arrive in chunks, each with its own header.

Spark's CSV reader uses a single header per scan and misaligns files with a different column order,
so lines are split with column expressions and mapped using their own chunk's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    collect_set,
    concat,
    get,
    isnotnull,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from swathbook.functions.text import non_empty
from swathbook.operators.columns import evaluate_once
from swathbook.schemas import CSV_COLUMNS

_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_LINE_END = r"(?:\r?\n|\z)"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"(?=;|{_LINE_END})|(?:[^;\r\n]+|\r(?!\n))*+)'
_LINE = rf'((?>[^"\r\n]*)|{_FIELD}(?:;{_FIELD})*+){_LINE_END}'
# The closing quote may be missing at the end of a truncated line.
_SEPARATOR_AND_FIELD = rf';("{_INSIDE_QUOTES}"?(?=;|\z)|[^;]*+)'
_QUOTED_FIELD = rf'\A"({_INSIDE_QUOTES})"?\z'


def split_fields(line: Column) -> Column:
    """Split a ``;``-delimited line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        return when(field.rlike(_QUOTED_FIELD), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(";"), line), lit(_SEPARATOR_AND_FIELD))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ";")
    )


def find_column_positions(header: Column) -> Column:
    """Return the zero-based index of each catalogue column in the header, or -1 if it is missing."""
    expected_names = array(*map(lit, CSV_COLUMNS))
    return transform(
        expected_names, lambda name: array_position(header, name).cast("int") - 1
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` and ``positions`` with the catalogue's string columns. Only empty or missing fields are null."""
    columns = {
        name: non_empty(get("fields", get("positions", index)))
        for index, name in enumerate(CSV_COLUMNS.values())
    }
    fields = evaluate_once(split_fields(col("line")))
    return (
        lines.withColumn("fields", fields)
        .withColumns(columns)
        .drop("line", "positions", "fields")
    )


def _parse_header() -> Column:
    return split_fields(regexp_extract("csv_text", rf"(?s)\A(.*?){_LINE_END}", 1))


def explode_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per data line, with ``file_key`` and a ``line_id`` for ordering within a file."""
    lines = (
        chunks.withColumn("header", _parse_header())
        .withColumn("positions", find_column_positions(col("header")))
        .select(
            "file_key",
            "piece_id",
            "positions",
            posexplode(regexp_extract_all("csv_text", lit(_LINE))).alias(
                "line_no", "line"
            ),
        )
        .where("line_no > 0 AND line != ''")
    )
    return parse_lines(
        lines.select(
            struct("piece_id", "line_no").alias("line_id"),
            "file_key",
            "positions",
            "line",
        )
    )


def validate_chunks(chunks: DataFrame) -> DataFrame:
    """Validate each chunk, adding ``actual_md5``, ``actual_bytes``, ``md5_status`` and ``has_id_column``.

    ``refusal`` holds the rejection reason, or null if the chunk is valid.
    """
    expected_md5 = non_empty(col("listed_md5"))
    md5_status = (
        when(expected_md5.isNull(), "unchecked")
        .when(expected_md5 == col("actual_md5"), "ok")
        .otherwise("mismatch")
    )
    rejection_reason = when(col("md5_status") == "mismatch", "bad_md5").when(
        ~col("has_id_column"), "no_id_column"
    )
    return (
        chunks.withColumns(
            {
                "actual_md5": md5("csv_text"),
                "actual_bytes": octet_length("csv_text").cast("bigint"),
            }
        )
        .withColumns(
            {
                "md5_status": md5_status,
                "has_id_column": array_contains(_parse_header(), "Id"),
            }
        )
        .withColumn("refusal", rejection_reason)
    )


def file_provenance_aggregates() -> list[Column]:
    """Return aggregates over a file's chunks for the day manifest: the listed MD5s and the latest arrival time."""
    return [
        sort_array(collect_set(non_empty("listed_md5"))).alias("source_md5s"),
        F.max("landed_at").alias("source_modified"),
    ]


def get_rejected_files(validated_chunks: DataFrame) -> DataFrame:
    """Return ``file_key`` and ``refusal`` for each file with a rejected chunk.

    An MD5 mismatch takes precedence over a missing Id column.
    """
    rejected_chunks = validated_chunks.where(isnotnull("refusal"))
    return rejected_chunks.groupBy("file_key").agg(F.min("refusal").alias("refusal"))

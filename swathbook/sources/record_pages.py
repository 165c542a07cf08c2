"""Parsing of product record pages, the raw ``{"value": [...]}`` JSON responses from the record service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from swathbook.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_json_elements,
    tag_numbers,
)
from swathbook.functions.names import is_uuid
from swathbook.operators.columns import evaluate_once
from swathbook.operators.ordering import first_per_group

# Scalars are read as strings and cast later, so a type mismatch in one field does not affect the others. Arrays
# remain JSON strings because they are stored whole, including unknown keys.
RECORD_FIELDS_DDL = """
    Id string, Name string, ContentType string, ContentLength string, OriginDate string, PublicationDate string,
    ModificationDate string, EvictionDate string, Online string, S3Path string,
    ContentDate struct<Start: string, End: string>, Footprint string,
    GeoFootprint struct<type: string, coordinates: string>,
    Checksum string, Attributes string, Assets string, Locations string"""


def _parse_page(json_text: Column, element_type: str) -> Column:
    """Parse a page wrapped in an envelope whose trailing sentinel field is only set if the page is complete JSON."""
    envelope = concat(lit('{"page":'), json_text, lit(',"complete":true}'))
    schema = (
        f"page struct<value: array<{element_type}>>, complete boolean, flawed string"
    )
    return from_json(
        envelope, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"}
    )


def _with_elements(pages: DataFrame, fields_ddl: str) -> DataFrame:
    """Add ``elements``, which is null for unreadable pages. Only malformed pages fall back to per-element parsing."""
    json_text = col("json_text")
    parsed = col("whole")
    as_strings = _parse_page(json_text, "string")
    fallback = when(
        as_strings["complete"],
        parse_json_elements(as_strings["page"]["value"], fields_ddl),
    )
    elements = when(
        parsed["complete"] & parsed["flawed"].isNull(), parsed["page"]["value"]
    ).otherwise(fallback)
    return pages.withColumn(
        "whole", _parse_page(json_text, f"struct<{fields_ddl}>")
    ).withColumn("elements", elements)


def filter_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages without a parsable record array, such as truncated or error responses."""
    flagged = _with_elements(pages, "Id string").withColumn(
        "unreadable", evaluate_once(isnull("elements"))
    )
    return flagged.where("unreadable").select(*pages.columns)


def parse_page_records(
    pages: DataFrame, fields_ddl: str = RECORD_FIELDS_DDL, exact_numbers: bool = True
) -> DataFrame:
    """Return one row per record with an id: ``id``, the ``record`` struct, its ``element`` index and page metadata.

    For faster parsing, jobs that need only a few simple fields can list them in ``fields_ddl`` and disable
    ``exact_numbers`` (see :mod:`swathbook.functions.json_text`).
    """
    if exact_numbers:
        pages = pages.withColumn("json_text", tag_numbers("json_text"))
    # With a non-outer explode, Spark would parse each page a second time just to check for an empty array.
    return (
        _with_elements(pages, fields_ddl)
        .select(
            "page_id",
            "lookup_kind",
            "platform",
            posexplode_outer("elements").alias("element", "record"),
        )
        .withColumn("id", col("record.Id"))
        .where(isnotnull("id"))
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the latest record for each id, preferring day scans over lookups by id."""
    lookup_kind = col("lookup_kind")
    valid_records = records.where(
        (lookup_kind == "day") | ((lookup_kind == "id") & is_uuid("id"))
    )
    return first_per_group(
        valid_records,
        ["id"],
        [(lookup_kind == "day").desc(), desc("page_id"), desc("element")],
    )


def parse_deduplicated_records(
    pages: DataFrame, fields_ddl: str = RECORD_FIELDS_DDL, exact_numbers: bool = True
) -> DataFrame:
    """Return one record per id by applying :func:`parse_page_records`, then :func:`deduplicate_records`."""
    return deduplicate_records(parse_page_records(pages, fields_ddl, exact_numbers))

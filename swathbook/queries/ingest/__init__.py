"""Queries for ingesting catalogue CSVs and record pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, size

from swathbook.functions.names import CSV_EXTENSION_PATTERN
from swathbook.operators import attributes, catalogue, products
from swathbook.operators.staging import materialize_summary, repartition_if_small, stage
from swathbook.queries import create_archive
from swathbook.schemas import CSV_COLUMNS, DAY_KEYS
from swathbook.sources import catalogue_csv, record_pages
from swathbook.sources.tables import Tables

PIVOT_PREVIEW = (
    attributes.AttributeColumn("productType", "product_type", "string"),
    attributes.AttributeColumn("origin", "origin", "string"),
    attributes.AttributeColumn("orbitNumber", "orbit_number", "bigint"),
    attributes.AttributeColumn("datatakeID", "datatake_id", "bigint"),
    attributes.AttributeColumn("cloudCover", "cloud_cover", "double"),
    attributes.AttributeColumn("processingDate", "processing_date", "timestamp"),
    attributes.AttributeColumn("sliceProductFlag", "slice_product_flag", "boolean"),
    attributes.AttributeColumn("online", "attr_online", "boolean"),
)


def landed_piece_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed CSV chunk's MD5 and header, and write rejected chunks to ``refused_pieces``."""
    archive = create_archive(spark, folder)
    chunks = archive.tables.read("landed_csv").where(
        col("file_key").rlike(CSV_EXTENSION_PATTERN)
    )
    report_columns = (
        "piece_id",
        "file_key",
        "actual_md5",
        "actual_bytes",
        "md5_status",
        "has_id_column",
    )
    validated = stage(
        catalogue_csv.validate_chunks(chunks).select(*report_columns, "refusal")
    )
    archive.snapshots("refused_pieces").replace(validated.where(isnotnull("refusal")))
    report = validated.drop("refusal").join(
        materialize_summary(catalogue_csv.get_rejected_files(validated)),
        "file_key",
        "left",
    )
    return report.select(*report_columns, isnull("refusal").alias("file_accepted"))


def catalogue_key_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the key of each catalogue file in the landed data or the dump."""
    tables = Tables(spark, folder)
    keys = (
        tables.read("landed_csv")
        .select("file_key")
        .union(tables.read("catalogue_rows").select("file_key"))
    )
    return catalogue.parse_file_keys(keys, tables.platforms)


def _get_landed_files(tables: Tables) -> DataFrame:
    """Return the current landed files; ``lacks_id`` is true if any chunk header has no Id, otherwise null."""
    chunks = tables.read("landed_csv")
    files_without_id = (
        catalogue_csv.validate_chunks(chunks)
        .where(~col("has_id_column"))
        .select("file_key", lit(True).alias("lacks_id"))
    )
    return materialize_summary(
        catalogue.get_current_files(chunks, tables.platforms).join(
            files_without_id.distinct(), "file_key", "left"
        )
    )


def _get_landed_rows(tables: Tables, files: DataFrame) -> DataFrame:
    lines = catalogue_csv.explode_lines(repartition_if_small(tables.read("landed_csv")))
    return catalogue.get_listed_rows(
        lines, files.where(isnull("lacks_id")), tables.platforms
    )


def catalogue_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current landed files' listed rows as strings. Record files with no Id column in ``files_without_id``."""
    archive = create_archive(spark, folder)
    files = _get_landed_files(archive.tables)
    archive.snapshots("files_without_id").replace(
        files.where("lacks_id").select("file_key")
    )
    return _get_landed_rows(archive.tables, files).select(
        "file_key", *CSV_COLUMNS.values()
    )


def csv_only_products(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the dump's listed rows to typed products without a record lookup."""
    tables = Tables(spark, folder)
    return products.build_csv_products(
        catalogue.get_current_listing(tables.read("catalogue_rows"), tables.platforms)
    ).select(
        *DAY_KEYS,
        "id",
        "name",
        "content_start",
        "content_end",
        "ingestion_date",
        "modification_date",
        "has_bad_time",
        "content_length",
        "checksum_md5",
        "checksum_blake3",
        "s3_path",
    )


def product_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per product record. List pages with no records in ``unreadable_pages``."""
    archive = create_archive(spark, folder)
    pages = archive.tables.pages()
    archive.snapshots("unreadable_pages").replace(
        record_pages.filter_unreadable_pages(pages)
    )
    return products.build_record_products(
        record_pages.parse_deduplicated_records(pages, exact_numbers=False)
    ).select(
        "id",
        "page_id",
        "name",
        "content_type",
        "content_length",
        "online",
        "content_start",
        "content_end",
        "origin_date",
        "publication_date",
        "modification_date",
        "checksum_md5",
        "checksum_blake3",
        "quicklook_url",
        "s3_path",
    )


def two_source_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landed product's record came from a day scan or an ID lookup, or is missing."""
    tables = Tables(spark, folder)
    records = record_pages.parse_deduplicated_records(
        tables.pages(), "Id string", exact_numbers=False
    )
    return products.get_lookup_sources(
        _get_landed_rows(tables, _get_landed_files(tables)), records
    )


def raw_record_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's checksums, attributes, assets and locations as compact JSON."""
    records = record_pages.parse_deduplicated_records(Tables(spark, folder).pages())
    return products.build_record_products(records).select(
        "id", "checksum_json", "attributes_json", "assets_json", "locations_json"
    )


def footprint_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed product's geometry, bounding box and footprint source."""
    tables = Tables(spark, folder)
    record_schema = "Id string, Footprint string, GeoFootprint struct<type: string, coordinates: string>"
    records = record_pages.parse_deduplicated_records(
        tables.pages(), record_schema, exact_numbers=False
    )
    joined = products.with_records(
        _get_landed_rows(tables, _get_landed_files(tables)), records
    )
    return products.with_footprints(joined).select(
        "file_key",
        "id",
        "taken_from",
        "geometry_type",
        F.hex("geometry").alias("wkb_hex"),
        "bbox.*",
    )


def _read_attributes(tables: Tables) -> DataFrame:
    records = record_pages.parse_deduplicated_records(
        tables.pages(), "Id string, Attributes string"
    )
    return attributes.with_attributes(records).select(
        "id", "platform", "attributes", "attribute_types"
    )


def attribute_type_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column name and data type of each attribute, per platform."""
    return attributes.build_type_registry(_read_attributes(Tables(spark, folder)))


def attribute_values_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product attribute, cast to the type registered for its platform."""
    return attributes.explode_typed_attributes(
        stage(_read_attributes(Tables(spark, folder)))
    )


def attribute_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot attributes into typed columns, write them to ``attributes`` and return a preview of common ones."""
    archive = create_archive(spark, folder)
    records = stage(_read_attributes(archive.tables))
    columns = attributes.plan_columns(attributes.collect_attribute_types(records))
    pivoted = records.select("id", *attributes.project_attributes(columns))
    archive.snapshots("attributes").replace(pivoted)
    attribute_count = greatest(size("attributes"), lit(0)).cast("bigint")
    return records.select(
        "id",
        attribute_count.alias("attribute_count"),
        *attributes.project_attributes(PIVOT_PREVIEW),
    )


def misfiled_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find product names that the dump lists under multiple satellites or days."""
    tables = Tables(spark, folder)
    return catalogue.find_misfiled_products(
        tables.read("catalogue_rows"), tables.platforms
    )


def catalogue_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dump's listed rows and the rows dropped by each rule."""
    tables = Tables(spark, folder)
    return catalogue.build_drop_report(tables.read("catalogue_rows"), tables.platforms)

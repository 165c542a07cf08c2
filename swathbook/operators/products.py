"""Build typed product rows from catalogue CSV rows and product records.

Both sources are first flattened to the same string columns. After the join, each value is taken from one source
and converted once. Building the expressions takes thousands of JVM calls, so they are cached.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    trim,
    when,
)

from swathbook.functions import wkb
from swathbook.functions.footprints import (
    bounds,
    geography_wkt,
    geojson_footprint,
    wkt_footprint,
)
from swathbook.functions.json_text import (
    compact_json,
    find_first,
    parse_object_array,
    strip_number_tags,
)
from swathbook.functions.names import first_s3_uri, is_uuid
from swathbook.functions.text import case_when, lookup_value
from swathbook.functions.times import month_of_day, parse_time
from swathbook.operators.attributes import with_attributes
from swathbook.operators.ordering import with_row_number, with_range_slices
from swathbook.operators.staging import materialize_summary
from swathbook.schemas import DAY_KEYS, FILE_KEYS, PRODUCT_COLUMNS
from swathbook.sources.rules import BucketRules, Platforms

CHECKSUM_COLUMNS = {"MD5": "checksum_md5", "BLAKE3": "checksum_blake3"}


def _is_algorithm(text: Column, algorithm: str) -> Column:
    return text.rlike(rf"(?i)\A{algorithm}\z")


@cache
def _csv_column_exprs() -> dict[str, Column]:
    passthrough = (
        "name",
        "content_start",
        "content_end",
        "content_length",
        "ingestion_date",
        "modification_date",
    )
    return {
        **{name: col(name) for name in passthrough},
        **{
            column: when(
                _is_algorithm(col("checksum_algorithm"), algorithm),
                col("checksum_value"),
            )
            for algorithm, column in CHECKSUM_COLUMNS.items()
        },
        "s3_path": first_s3_uri(col("s3_path")),
    }


@cache
def _record_column_exprs() -> dict[str, Column]:
    checksums = parse_object_array(
        col("record.Checksum"), "Value string, Algorithm string"
    )
    assets = parse_object_array(
        col("record.Assets"), "Type string, DownloadLink string"
    )

    def get_checksum(algorithm: str) -> Column:
        return find_first(
            checksums, lambda entry: _is_algorithm(entry["Algorithm"], algorithm)
        )["Value"]

    return {
        "name": strip_number_tags(col("record.Name")),
        "content_start": col("record.ContentDate.Start"),
        "content_end": col("record.ContentDate.End"),
        "content_type": strip_number_tags(col("record.ContentType")),
        "content_length": col("record.ContentLength"),
        "origin_date": col("record.OriginDate"),
        "publication_date": col("record.PublicationDate"),
        "modification_date": col("record.ModificationDate"),
        "eviction_date": col("record.EvictionDate"),
        "online": col("record.Online").try_cast("boolean"),
        "s3_path": first_s3_uri(col("record.S3Path")),
        **{
            column: get_checksum(algorithm)
            for algorithm, column in CHECKSUM_COLUMNS.items()
        },
        "quicklook_url": find_first(assets, lambda asset: asset["Type"] == "QUICKLOOK")[
            "DownloadLink"
        ],
        "checksum_json": coalesce(compact_json(col("record.Checksum")), lit("[]")),
        "attributes_json": compact_json(col("record.Attributes")),
        "assets_json": compact_json(col("record.Assets")),
        "locations_json": compact_json(col("record.Locations")),
    }


def _with_typed_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add ``exprs``, converting ``content_length`` and timestamps. ``has_bad_time`` flags unparseable timestamps."""
    raw_time_cols = {
        name: f"_{name}_text"
        for name in exprs
        if PRODUCT_COLUMNS.get(name) == "timestamp"
    }
    parse_failures = (
        isnull(name) & (trim(raw_col) != "") for name, raw_col in raw_time_cols.items()
    )
    return (
        df.withColumns(
            {raw_time_cols.get(name, name): expr for name, expr in exprs.items()}
        )
        .withColumns(
            {name: parse_time(raw_col) for name, raw_col in raw_time_cols.items()}
        )
        .withColumns(
            {
                "content_length": col("content_length").try_cast("bigint"),
                "has_bad_time": coalesce(reduce(or_, parse_failures), lit(False)),
            }
        )
        .drop(*raw_time_cols.values())
    )


def build_csv_products(listed: DataFrame) -> DataFrame:
    """Convert listed rows to typed products using only the CSV columns."""
    return _with_typed_columns(listed, _csv_column_exprs())


def build_record_products(records: DataFrame) -> DataFrame:
    """Convert records to typed products, keeping their arrays as compact JSON."""
    return _with_typed_columns(records, _record_column_exprs())


def with_records(
    listed: DataFrame, records: DataFrame, needs_lookup: Column | None = None
) -> DataFrame:
    """Add each row's ``record``, which is null if its id has no match or ``needs_lookup`` does not hold."""
    joined = listed.join(records.select("id", "record"), "id", "left")
    return (
        joined
        if needs_lookup is None
        else joined.withColumn("record", when(needs_lookup, col("record")))
    )


def get_lookup_sources(listed: DataFrame, records: DataFrame) -> DataFrame:
    """Return the lookup kind and page that supplied each listed row's record, or the reason it has none."""
    found_by = coalesce(
        "lookup_kind", when(is_uuid("id"), "missing").otherwise("invalid_id")
    )
    joined = listed.join(records.select("id", "lookup_kind", "page_id"), "id", "left")
    return joined.select("file_key", "id", found_by.alias("found_by"), "page_id")


@cache
def _footprint_candidates() -> tuple[Column, Column]:
    """Return the GeoJSON footprint and the two WKT fallbacks, which are parsed only when it is null."""
    from_geojson = geojson_footprint(
        col("record.GeoFootprint.type"),
        strip_number_tags(col("record.GeoFootprint.coordinates")),
    )
    wkt_strings = array(geography_wkt(col("record.Footprint")), "bbox_wkt")
    return from_geojson, when(
        isnull("_from_geojson"), transform(wkt_strings, wkt_footprint)
    )


def with_footprints(df: DataFrame) -> DataFrame:
    """Add ``geometry`` and ``bbox`` from each row's first well-formed footprint. Requires a ``record`` column.

    ``taken_from`` names the source, in priority order: the record's GeoJSON, its WKT, the CSV's box, or none.
    """
    from_geojson, from_wkt = _footprint_candidates()
    sources = {
        "geojson": col("_from_geojson"),
        "wkt": get("_from_texts", 0),
        "csv": get("_from_texts", 1),
    }
    geometry_type = col("_footprint.type")
    return (
        df.withColumn("_from_geojson", from_geojson)
        .withColumn("_from_texts", from_wkt)
        .withColumn("_footprint", coalesce(*sources.values()))
        .withColumns(
            {
                "taken_from": case_when(
                    ((isnotnull(expr), name) for name, expr in sources.items()), "none"
                ),
                "geometry_type": geometry_type,
                "geometry": wkb.to_wkb(
                    lookup_value(geometry_type, wkb.TYPE_NUMBERS), "_footprint.outline"
                ),
                "bbox": bounds(col("_footprint.outline")),
            }
        )
        .drop("_from_geojson", "_from_texts", "_footprint")
    )


def build_products(df: DataFrame) -> DataFrame:
    """Build complete products from listed rows and their ``record``, falling back to CSV values if it is null.

    In addition to the stored columns, the result has the two attribute maps and the ``has_bad_time`` flag.
    """
    has_record = isnotnull("record")
    csv_exprs = _csv_column_exprs()
    record_exprs = _record_column_exprs()
    exprs = csv_exprs | record_exprs
    for name in csv_exprs.keys() & record_exprs.keys():
        exprs[name] = when(has_record, record_exprs[name]).otherwise(csv_exprs[name])
    exprs |= {
        "odata_found": has_record,
        "s3_path": first_s3_uri(col("record.S3Path"), col("s3_path")),
    }
    return _with_typed_columns(with_attributes(with_footprints(df)), exprs).select(
        *DAY_KEYS,
        "generation",
        col("file_key").alias("source_key"),
        *PRODUCT_COLUMNS,
        "attributes",
        "attribute_types",
        "geometry",
        "bbox",
        "has_bad_time",
    )


def count_rows_by_generation(products: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each stored platform, day and generation."""
    return products.groupBy(*DAY_KEYS, "generation").agg(count("*").alias("row_count"))


def get_latest_generations(products: DataFrame) -> DataFrame:
    """Return the latest ``generation`` of each stored day, with its ``row_count``."""
    latest = F.max(struct("generation", "row_count")).alias("newest")
    return (
        count_rows_by_generation(products)
        .groupBy(*DAY_KEYS)
        .agg(latest)
        .select(*DAY_KEYS, "newest.*")
    )


def filter_latest_generation(products: DataFrame) -> DataFrame:
    """Keep only the rows of each day's latest generation, so that a regenerated day is not counted twice."""
    latest = products.groupBy(*DAY_KEYS).agg(F.max("generation").alias("generation"))
    return products.join(
        materialize_summary(latest), [*DAY_KEYS, "generation"], "left_semi"
    )


def filter_publishable(products: DataFrame, platforms: Platforms) -> DataFrame:
    """Keep products that have a known platform and a name that is not excluded, and add their ``mission``."""
    return products.where(platforms.is_known() & ~platforms.is_excluded()).withColumn(
        "mission", platforms.mission()
    )


def with_file_keys(products: DataFrame, rules: BucketRules) -> DataFrame:
    """Add the ``dataset`` and ``file_month`` of the monthly file that each publishable product belongs in."""
    dataset = concat("mission", lit("-"), rules.bucket(col("product_type")))
    return products.withColumns(
        {"dataset": dataset, "file_month": month_of_day("sensing_day")}
    )


def day_sort_order(
    start_col: str = "content_start", name_col: str = "name", id_col: str = "id"
) -> list[Column]:
    """Return the sort order of products within a day: sensing start (nulls last), then name, then id."""
    return [isnull(start_col), col(start_col), coalesce(name_col, lit("")), col(id_col)]


def compute_row_positions(products: DataFrame) -> DataFrame:
    """Compute each product's ``day_position`` in its day and ``month_position`` in its monthly file.

    A monthly file is the concatenation of its days, so both positions share one sort order, and a single range
    partitioning on it splits even the largest day into evenly sized slices.
    """
    order = [col("sensing_day"), col("platform"), *day_sort_order()]
    df = with_range_slices(
        products.select(*DAY_KEYS, *FILE_KEYS, "id", "name", "content_start"),
        order,
        "slice",
    )
    df = with_row_number(df, DAY_KEYS, day_sort_order(), col("slice"), "day_position")
    df = with_row_number(df, FILE_KEYS, order, col("slice"), "month_position")
    return df.select(*DAY_KEYS, "id", *FILE_KEYS, "day_position", "month_position")

"""Convert stored products to STAC items in a single projection, with properties grouped by STAC extension.

The expressions expect the columns of :data:`swathbook.schemas.STORED_PRODUCTS_SCHEMA` plus ``mission``.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_replace,
    rint,
    split,
    startswith,
    struct,
    substr,
    substring,
    timestamp_micros,
    trim,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

from swathbook import schemas
from swathbook.functions.names import item_id, to_s3_uri
from swathbook.functions.text import (
    regexp_extract_or_null,
    case_when,
    lookup_value,
    non_empty,
)
from swathbook.operators.columns import conform_to_schema
from swathbook.operators.staging import materialize_summary
from swathbook.sources.rules import Platforms, Source

Fields = dict[str, Column]

STAC_VERSION = "1.1.0"

RADAR = "sentinel-1"
OPTICAL = "sentinel-2"
OCEAN_LAND = "sentinel-3"
ATMOSPHERE = "sentinel-5p"

# JSON Schema URLs of the STAC extensions that items use.
EXTENSION_SCHEMAS = {
    "eo": "https://stac-extensions.github.io/eo/v2.0.0/schema.json",
    "eopf": "https://cs-si.github.io/eopf-stac-extension/v1.2.0/schema.json",
    "file": "https://stac-extensions.github.io/file/v2.1.0/schema.json",
    "grid": "https://stac-extensions.github.io/grid/v1.1.0/schema.json",
    "processing": "https://stac-extensions.github.io/processing/v1.2.0/schema.json",
    "product": "https://stac-extensions.github.io/product/v1.0.0/schema.json",
    "sar": "https://stac-extensions.github.io/sar/v1.3.0/schema.json",
    "sat": "https://stac-extensions.github.io/sat/v1.1.0/schema.json",
    "timestamps": "https://stac-extensions.github.io/timestamps/v1.1.0/schema.json",
}
COMMON_EXTENSIONS = ("eopf", "file", "processing", "product", "sat", "timestamps")
MISSION_EXTENSIONS = {
    RADAR: ("sar",),
    OPTICAL: ("eo", "grid"),
    OCEAN_LAND: ("eo",),
    ATMOSPHERE: (),
}

# Mission-specific properties, which are omitted from other missions' files.
MISSION_PROPERTIES = {
    RADAR: (
        "sar:instrument_mode",
        "sar:frequency_band",
        "sar:center_frequency",
        "sar:observation_direction",
        "sar:polarizations",
        "sar:beam_ids",
        "sat:anx_datetime",
        "eopf:datatake_id",
        "eopf:instrument_configuration_id",
    ),
    OPTICAL: (
        "eo:cloud_cover",
        "grid:code",
        "gsd",
        "eopf:datatake_id",
        "eopf:datastrip_id",
        "eopf:instrument_mode",
    ),
    OCEAN_LAND: ("eo:cloud_cover",),
    ATMOSPHERE: (),
}

# Maps each mission's timeliness codes to the promised delivery latency, as an ISO 8601 duration.
TIMELINESS = {
    RADAR: {"NRT-3h": "PT3H", "Fast-24h": "PT24H"},
    OPTICAL: {"NRT": "PT24H"},
    OCEAN_LAND: {"NR": "PT3H", "NT": "P1M", "ST": "PT48H"},
    ATMOSPHERE: {"OFFL": "PT12H", "NRTI": "PT3H"},
}

# Components of collection IDs. Radar patterns are checked against the product type in order; the first match wins.
RADAR_COLLECTIONS = {
    "%GRD%": "grd",
    "WV_SLC%": "slc-wv",
    "%SLC%": "slc",
    "WV_OCN%": "ocn-wv",
    "%OCN%": "ocn",
    "%ETA%": "etad",
}
OPTICAL_COLLECTIONS = {"S2MSI1C": "l1c", "S2MSI2A": "l2a"}
OCEAN_LAND_INSTRUMENTS = {"OL": "olci", "SL": "sl", "SR": "sr", "SY": "syn"}
OCEAN_LAND_TIMELINESS = {"NR": "nrt", "NT": "ntc", "ST": "stc"}
ATMOSPHERE_LEVELS = {"L1B_": "l1", "L2__": "l2"}

C_BAND_GHZ = 5.405
OPTICAL_GSD_METRES = 10

# Sentinel value for "never expires": much later dates overflow readers that use nanosecond timestamps.
LATEST_EXPIRY = "2262-01-01T00:00:00Z"

_ASSET_FIELDS_DDL = "href: string, title: string, type: string, roles: array<string>"
_ASSETS_TYPE = f"struct<product: struct<{_ASSET_FIELDS_DDL}, `file:size`: bigint>, thumbnail: struct<{_ASSET_FIELDS_DDL}>>"
_LINKS_TYPE = "array<struct<rel: string, type: string, title: string, href: string>>"


def _case_by_mission(
    values_by_mission: Mapping[str, object], default: object = None
) -> Column:
    return case_when(
        (
            (col("mission") == mission, value)
            for mission, value in values_by_mission.items()
        ),
        default,
    )


def _literal_array(*values: str) -> Column:
    return array(*map(lit, values))


def _literal_struct(*fields: Column | str) -> Column:
    return struct(*map(lit, fields))


def _is_optical_image() -> Column:
    return startswith("product_type", lit("S2MSI"))


@cache
def core_fields() -> Fields:
    """Return the core fields of every STAC item, including ID, footprint and timestamps."""
    extensions = {
        mission: _literal_array(
            *sorted(
                EXTENSION_SCHEMAS[name]
                for name in (*COMMON_EXTENSIONS, *mission_extensions)
            )
        )
        for mission, mission_extensions in MISSION_EXTENSIONS.items()
    }
    latest_expiry = lit(LATEST_EXPIRY).cast("timestamp")
    return {
        "type": lit("Feature"),
        "stac_version": lit(STAC_VERSION),
        "stac_extensions": _case_by_mission(
            extensions,
            _literal_array(*sorted(map(EXTENSION_SCHEMAS.get, COMMON_EXTENSIONS))),
        ),
        "id": item_id("name"),
        "geometry": col("geometry"),
        "bbox": col("bbox"),
        "datetime": col("content_start"),
        "start_datetime": col("content_start"),
        "end_datetime": col("content_end"),
        "created": col("origin_date"),
        "published": col("publication_date"),
        "updated": col("modification_date"),
        "expires": when(
            isnotnull("eviction_date"), least("eviction_date", latest_expiry)
        ),
    }


def platform_fields(platforms: Platforms) -> Fields:
    """Return the platform, instrument and orbit fields."""
    constellation = lower("platform_short_name")
    platform = non_empty(
        concat(constellation, lower(coalesce("platform_serial_identifier", lit(""))))
    )
    is_synergy = startswith("product_type", lit("SY_"))
    instruments = {
        RADAR: _literal_array("sar"),
        OPTICAL: _literal_array("msi"),
        OCEAN_LAND: when(is_synergy, _literal_array("olci", "slstr")).otherwise(
            array(lower("instrument_short_name"))
        ),
        ATMOSPHERE: _literal_array("tropomi"),
    }
    return {
        "constellation": constellation,
        "platform": platform,
        "instruments": _case_by_mission(instruments),
        "sat:platform_international_designator": platforms.designator(platform),
        "sat:orbit_state": lower("orbit_direction"),
        "sat:absolute_orbit": col("orbit_number"),
        "sat:relative_orbit": col("relative_orbit_number"),
        "sat:orbit_cycle": col("cycle_number"),
    }


@cache
def product_fields() -> Fields:
    """Return the product type and timeliness (promised latency after sensing) fields."""
    timeliness_codes = {
        RADAR: col("timeliness"),
        OPTICAL: when(_is_optical_image(), "NRT"),
        OCEAN_LAND: col("timeliness"),
        ATMOSPHERE: col("processing_mode"),
    }
    duration = _case_by_mission(
        {
            mission: lookup_value(code, TIMELINESS[mission])
            for mission, code in timeliness_codes.items()
        }
    )
    return {
        "product:type": regexp_replace("product_type", r"-COG\z", ""),
        "product:timeliness": duration,
        "product:timeliness_category": when(
            isnotnull(duration), _case_by_mission(timeliness_codes)
        ),
    }


@cache
def processing_fields() -> Fields:
    """Return the processing level, timestamp, facility, version and software fields."""
    product_type = col("product_type")
    raw_version = col("processor_version")
    levels = {
        RADAR: when(product_type.contains("ETA"), "1").otherwise(
            regexp_extract_or_null(product_type, r"_(\d)S")
        ),
        OPTICAL: regexp_extract_or_null(product_type, r"MSI(\d)"),
        OCEAN_LAND: regexp_extract_or_null(product_type, r"\A[A-Z]{2}_(\d)_"),
        ATMOSPHERE: regexp_extract_or_null(product_type, r"\AL(\d)"),
    }
    normalized_versions = {
        RADAR: regexp_replace(raw_version, r"\A0(?=\d\d\.)", ""),
        ATMOSPHERE: regexp_replace(raw_version, r"\A(\d\d)(\d\d)(\d\d)\z", "$1.$2.$3"),
    }
    version = _case_by_mission(normalized_versions, raw_version)
    facility = coalesce("processing_center", _case_by_mission({OPTICAL: col("origin")}))
    has_software_info = isnotnull("processor_name") & isnotnull(raw_version)
    return {
        "processing:level": concat(lit("L"), _case_by_mission(levels)),
        "processing:datetime": col("processing_date"),
        "processing:facility": when(~facility.isin("", "[]"), facility),
        "processing:version": version,
        "processing:software": when(
            has_software_info, create_map("processor_name", version)
        ),
    }


@cache
def radar_fields() -> Fields:
    """Return the SAR fields, including mode, polarisations and beams, plus the ascending node crossing time."""
    has_mode = isnotnull("operational_mode")
    swath = col("swath_identifier")
    has_beams = swath.rlike(r"\d") & ~coalesce("product_type", lit("")).rlike("GRD|RAW")
    micros_since_anx = try_multiply(
        rint("start_time_from_ascending_node").try_cast("bigint"), lit(1000)
    )
    fields = {
        "sar:instrument_mode": col("operational_mode"),
        "sar:frequency_band": when(has_mode, "C"),
        "sar:center_frequency": when(has_mode, C_BAND_GHZ),
        "sar:observation_direction": when(has_mode, "right"),
        "sar:polarizations": split("polarisation_channels", "&"),
        "sar:beam_ids": when(has_beams, split(lower(trim(swath)), "[ ,]+")),
        "sat:anx_datetime": timestamp_micros(
            try_subtract(unix_micros("content_start"), micros_since_anx)
        ),
    }
    return {name: _case_by_mission({RADAR: value}) for name, value in fields.items()}


@cache
def optical_fields() -> Fields:
    """Return the cloud cover, MGRS tile and ground sample distance fields."""
    cloud_cover = col("cloud_cover")
    # Scale first to round the binary value; round(x, 2) uses the decimal representation and turns 1.005 into 1.01.
    rounded_cloud_cover = F.round(cloud_cover * 100) / 100
    return {
        "eo:cloud_cover": _case_by_mission(
            {OPTICAL: rounded_cloud_cover, OCEAN_LAND: cloud_cover}
        ),
        "grid:code": _case_by_mission({OPTICAL: concat(lit("MGRS-"), "tile_id")}),
        "gsd": _case_by_mission(
            {OPTICAL: when(_is_optical_image(), OPTICAL_GSD_METRES)}
        ),
    }


@cache
def acquisition_fields() -> Fields:
    """Return the EOPF fields that describe a product's source datatake."""
    return {
        "eopf:origin_datetime": col("origin_date"),
        "eopf:datatake_id": _case_by_mission(
            {RADAR: col("datatake_id").cast("string"), OPTICAL: col("product_group_id")}
        ),
        "eopf:instrument_configuration_id": _case_by_mission(
            {RADAR: col("instrument_configuration_id")}
        ),
        "eopf:datastrip_id": _case_by_mission({OPTICAL: col("datastrip_id")}),
        "eopf:instrument_mode": _case_by_mission({OPTICAL: col("operational_mode")}),
    }


def asset_fields(record_service_url: str = Source.record_url) -> Fields:
    """Return the product and quicklook assets and the link to the source record."""
    product = _literal_struct(
        to_s3_uri("s3_path"),
        "Product",
        "application/x-directory",
        _literal_array("data"),
        col("content_length"),
    )
    thumbnail = _literal_struct(
        col("quicklook_url"), "Quicklook", "image/jpeg", _literal_array("thumbnail")
    )
    record_url = concat(lit(f"{record_service_url}/Products("), "id", lit(")"))
    via_link = _literal_struct("via", "application/json", "Source record", record_url)
    return {
        "assets": _literal_struct(
            product, when(isnotnull("quicklook_url"), thumbnail)
        ).cast(_ASSETS_TYPE),
        "links": F.filter(
            array(via_link).cast(_LINKS_TYPE), lambda link: isnotnull(link["href"])
        ),
    }


@cache
def source_fields() -> Fields:
    """Return the columns with no STAC equivalent, preserved under the ``source:`` prefix to avoid data loss."""
    passthrough_columns = (
        "id",
        "name",
        *schemas.DAY_KEYS,
        "odata_found",
        "online",
        "ingestion_date",
        "checksum_md5",
        "checksum_blake3",
    )
    json_fields = ("attributes", "assets", "locations")
    return {f"source:{name}": col(name) for name in passthrough_columns} | {
        f"source:{name}": col(f"{name}_json") for name in json_fields
    }


@cache
def _derive_collection() -> Column:
    product_type = col("product_type")

    def slugify_type_suffix(start_pos: int) -> Column:
        return lower(
            regexp_replace(
                btrim(substr(product_type, lit(start_pos)), lit("_")), "_+", "-"
            )
        )

    def concat_with_hyphens(first: Column, *rest: Column) -> Column:
        return concat(first, *(concat(lit("-"), part) for part in rest))

    suffixes = {
        RADAR: case_when(
            (product_type.like(pattern), suffix)
            for pattern, suffix in RADAR_COLLECTIONS.items()
        ),
        OPTICAL: lookup_value(product_type, OPTICAL_COLLECTIONS),
        OCEAN_LAND: concat_with_hyphens(
            lookup_value(substring(product_type, 1, 2), OCEAN_LAND_INSTRUMENTS),
            regexp_extract_or_null(product_type, r"\A.._(\d)_"),
            slugify_type_suffix(len("OL_1_") + 1),
            lookup_value(col("timeliness"), OCEAN_LAND_TIMELINESS),
        ),
        ATMOSPHERE: concat_with_hyphens(
            lookup_value(substring(product_type, 1, 4), ATMOSPHERE_LEVELS),
            slugify_type_suffix(len("L1B_") + 1),
            lower("processing_mode"),
        ),
    }
    return concat_with_hyphens(col("mission"), _case_by_mission(suffixes))


def with_collections(products: DataFrame, upstream_collections: DataFrame) -> DataFrame:
    """Add the fine-grained ``collection``. If it does not exist upstream, use the dataset and set ``fallback``."""
    known_collections = materialize_summary(
        upstream_collections.select(col("collection").alias("_known"))
    )
    return (
        products.withColumn("_derived", _derive_collection())
        .join(known_collections, col("_derived") == col("_known"), "left")
        .withColumns(
            {"collection": coalesce("_known", "dataset"), "fallback": isnull("_known")}
        )
        .drop("_derived", "_known")
    )


def select_fields(products: DataFrame, fields: Fields) -> DataFrame:
    """Select the given field expressions, using their keys as column names."""
    return products.select(*fields.values()).toDF(*fields)


def item_fields(platforms: Platforms, record_service_url: str) -> Fields:
    """Return all STAC item fields. Properties that do not apply to a row's mission are null."""
    return {
        **{name: col(name) for name in ("mission", *schemas.FILE_KEYS, "collection")},
        **core_fields(),
        **platform_fields(platforms),
        **product_fields(),
        **processing_fields(),
        **radar_fields(),
        **optical_fields(),
        **acquisition_fields(),
        **asset_fields(record_service_url),
        **source_fields(),
    }


def build_stac_items(
    products: DataFrame, fields: Fields, upstream_collections: DataFrame
) -> DataFrame:
    """Project products to the given :func:`item_fields`. Requires ``mission``, ``dataset`` and ``file_month``.

    The output schema is the same regardless of which source columns are present.
    """
    return select_fields(
        with_collections(
            conform_to_schema(products, schemas.STORED_PRODUCTS_SCHEMA),
            upstream_collections,
        ),
        fields,
    )


def get_other_mission_properties(mission: str) -> set[str]:
    """Return the properties that apply only to other missions, or an empty set for an unknown mission."""
    properties = MISSION_PROPERTIES.get(mission)
    return (
        set()
        if properties is None
        else {
            name for names in MISSION_PROPERTIES.values() for name in names
        }.difference(properties)
    )


def filter_mission_fields(fields: Fields, mission: str) -> Fields:
    """Return the fields for one mission's files, excluding ``mission`` and properties specific to other missions."""
    excluded_fields = {"mission", *get_other_mission_properties(mission)}
    return {
        name: value for name, value in fields.items() if name not in excluded_fields
    }


def published_name(column: str) -> str:
    """Map a ``published_items`` column name to its STAC property name, such as ``eo:cloud_cover``."""
    extension, _, field_name = column.partition("_")
    if column == "odata_found":
        return "source:odata_found"
    return (
        f"{extension}:{field_name}"
        if extension in EXTENSION_SCHEMAS and column not in schemas.FILE_KEYS
        else column
    )


def to_published_schema(items: DataFrame) -> DataFrame:
    """Rename ``published_items`` columns to match the published files; the inverse of :func:`to_analytics_schema`."""
    product = struct(
        "assets.product.href", col("assets.product.file_size").alias("file:size")
    )
    return items.withColumn("assets", struct(product.alias("product"))).toDF(
        *map(published_name, items.columns)
    )


def to_analytics_schema(items: DataFrame) -> DataFrame:
    """Convert STAC items to the ``published_items`` schema used by :mod:`swathbook.analytics`."""
    items = conform_to_schema(items, f"assets {_ASSETS_TYPE}")
    product = struct(
        "assets.product.href", col("assets.product.file:size").alias("file_size")
    )
    renamed = items.withColumn(
        "assets", struct(product.alias("product"))
    ).withColumnsRenamed(
        {name: name.replace(":", "_") for name in items.columns}
        | {"source:odata_found": "odata_found"}
    )
    return conform_to_schema(renamed, schemas.TABLE_SCHEMAS["published_items"])
